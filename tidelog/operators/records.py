"""Row-preserving projections over decoded messages and raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions import envelope
from tidelog.schemas import RAW_RECORD
from tidelog.operators.rows import good_records


def decode_topic(topic: DataFrame) -> DataFrame:
    """Every record with its partition and offset, nine typed envelope
    columns, ``is_bad`` and ``corrupt``."""
    return envelope.decode(topic, "value", keep=["kafka_partition", "kafka_offset"])


def raw_project(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decodable envelopes renamed and reordered into the raw table's nine
    columns; values are untouched."""
    good = good_records(decoded) if "is_bad" in decoded.columns else decoded
    return good.select(*envelope.raw_columns(keep))


def decode_to_raw(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to raw-table rows; undecodable records give no row."""
    return envelope.decode_raw(topic, "value", keep)


def with_processing_time(df: DataFrame, name: str = "proctime") -> DataFrame:
    """Add the wall-clock time at which the (micro-)batch is processed. All
    rows of one batch share the value."""
    return df.withColumn(name, F.current_timestamp())


class SchemaMismatch(ValueError):
    """The input cannot be bound by name to the target record."""


def conform(df: DataFrame, record: T.StructType = RAW_RECORD) -> DataFrame:
    """Bind columns by name to a typed record, in the record's field order.

    Names and types are checked against the input schema before anything
    runs: a missing field or a field of another type raises instead of
    becoming a column of NULLs. Extra input columns are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in record.fields:
        if field.name not in have:
            problems.append(f"missing field {field.name!r}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"field {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in record.fields])
