"""Order events: the typed 17-column view of gateway log lines.

Each log type carries the order fields under its own keys. The mapping is a
default that callers may replace by passing their own ``FieldMap``: for each
output column, the source per log type is either a payload key or the key of
the first result row (``t1``) of an acknowledgement.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import loglines
from tidelog.schemas import ORDER_EVENT_NAMES, RAW_NAMES


@dataclass(frozen=True)
class FieldSource:
    log_type: str
    key: str
    first_result_row: bool = False


@dataclass(frozen=True)
class FieldMap:
    columns: dict[str, list[FieldSource]] = field(default_factory=dict)


# Where each order-event column is read from, per log type: requests
# (recv), acknowledgements (send, first t1 result row) and fills (pub1).
DEFAULT_FIELDS = FieldMap(
    {
        "seat": [],
        "market": [FieldSource("recv", "625"), FieldSource("pub1", "STKBD")],
        "cap_acc": [
            FieldSource("recv", "8920"),
            FieldSource("send", "8920", first_result_row=True),
            FieldSource("pub1", "CUACCT_CODE"),
        ],
        "suborderno": [
            FieldSource("send", "9107", first_result_row=True),
            FieldSource("pub1", "SUB_ORDER_SN"),
        ],
        "wt_pnum": [
            FieldSource("send", "66", first_result_row=True),
            FieldSource("pub1", "ORDER_BSN"),
        ],
        "contract_num": [FieldSource("pub1", "ORDER_ID")],
    }
)


def _field_column(sources: list[FieldSource]) -> Column:
    expr = None
    for src in sources:
        if src.first_result_row:
            value = F.get(F.col("t1"), 0).getItem(src.key)
        else:
            value = F.col("fields").getItem(src.key)
        cond = F.col("log_type") == F.lit(src.log_type)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def order_events(
    raw: DataFrame, keep: list[str] | None = None, fields: FieldMap = DEFAULT_FIELDS
) -> DataFrame:
    """One order event per raw row: raw columns except ``log``, then the
    line time (epoch ms, UTC+8), log type, message id and the mapped order
    fields. Lines without a header give NULLs. ``keep`` columns go first."""
    front = list(keep or [])
    parsed = loglines.parse_lines(raw.select(*front, *RAW_NAMES))
    cols = [F.col(c) for c in front]
    cols += [F.col(c) for c in RAW_NAMES if c != "log"]
    cols += [
        F.col("time_ms").alias("time"),
        F.col("log_type"),
        F.col("message_id").alias("qd_number"),
    ]
    for name in ["seat", "market", "cap_acc", "suborderno", "wt_pnum", "contract_num"]:
        cols.append(_field_column(fields.columns.get(name, [])).alias(name))
    out = parsed.select(*cols)
    return out.select(*front, *ORDER_EVENT_NAMES)


def to_stored(events: DataFrame) -> DataFrame:
    """Order events as they are stored in folders by topic."""
    return events.withColumn("topic_is_empty", F.when(F.col("topic") == "", F.lit(True)))


def from_stored(stored: DataFrame) -> DataFrame:
    """Stored order events with an empty topic apart from a null one. The folder
    that both share is read on its own, so a filter on ``topic`` still decides
    which of the other folders are opened."""
    empty = F.when(F.col("topic_is_empty"), F.lit(""))
    shared = stored.where("topic IS NULL").withColumn("topic", empty)
    return stored.where("topic IS NOT NULL").unionByName(shared).drop("topic_is_empty")


def send_result_rows(lines: DataFrame) -> DataFrame:
    """One row per result row of acknowledgement lines, numbered from 0.
    ``lines`` are parsed unique lines with ``log_type``, ``message_id``
    and ``t1``."""
    sends = lines.where((F.col("log_type") == "send") & F.col("fields").isNotNull())
    exploded = sends.select(
        "source_host",
        "file_path",
        "position",
        "message_id",
        F.posexplode("t1").alias("row_no", "row"),
    )
    return exploded.select(
        "source_host",
        "file_path",
        "position",
        "message_id",
        F.col("row_no").cast("int").alias("row_no"),
        F.col("row").getItem("9107").alias("suborderno"),
        F.col("row").getItem("66").alias("wt_pnum"),
        F.col("row").getItem("8920").alias("cap_acc"),
    )


def request_notional(lines: DataFrame) -> DataFrame:
    """Quantity and price of order requests as decimals, and their product."""
    recv = lines.where((F.col("log_type") == "recv") & F.col("fields").isNotNull())
    qty = loglines.decimal_text(F.col("fields").getItem("38"), 18, 3)
    price = loglines.decimal_text(F.col("fields").getItem("44"), 18, 3)
    out = recv.select(
        "source_host", "file_path", "position", "message_id",
        qty.alias("qty"), price.alias("price"),
    )
    return out.withColumn(
        "notional", (F.col("qty") * F.col("price")).cast("decimal(38,6)")
    )
