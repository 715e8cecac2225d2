"""From raw documents to token ids for training, in five stages.

Each stage gets all documents that the one before it kept and returns the
columns of ``documents``, except the last, which returns token ids. Stages are
written as Parquet under the session's checkpoint folder and read again, so a
lost executor repeats no earlier stage.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import language, mixing, pieces, repeats, simhash
from tidelog.session import cut_lineage
from tidelog.sources.tables import read_table, table_path


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable) -> Callable:
    """Extra columns of the documents pass a stage under names that no operator
    uses, so a column such as ``score`` comes out as it went in."""

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        inside = [c if c in DOCUMENT else f"extra_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*inside), tables_dir).select(*inside).toDF(*docs.columns)

    return run


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Texts that are
    null or have no letter go; if no document has a label, all go."""
    model = language.fit_languages(docs, F.col("doc_id"))
    return language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNKNOWN)


@keeps_columns
def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.
    Repeated rows are one document. Documents without an id stay. Texts that
    share an id are judged each by its own fingerprint."""
    printed = cut_lineage(simhash.fingerprints(docs, shingle=4, keep=True), "fingerprints")
    prints = printed.select(F.col("doc_id").alias("id"), "bits")
    others = prints.join(simhash.near_groups(prints, distance=4), "bits").where("id != component_id").select(F.col("id").alias("doc_id"), "bits")
    # With the join's keys among its own, the last step needs no exchange.
    return printed.join(others, ["doc_id", "bits"], "left_anti").dropDuplicates(["doc_id", "bits", "text"])


@keeps_columns
def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that stand earlier. A character
    of which only some bytes are left goes too. ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(docs, length=100, characters=True)
    cut = cut.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


@keeps_columns
def target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2, 1 in turn
    and none gives more than twice its words. Documents without words go."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, limit=2.0)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with its id and source."""
    rows = docs.select("doc_id", "source", "text")
    return pieces.encode_texts(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=False)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_similar),
    ("repeated passages", without_repeats),
    ("mixing", target_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
