"""The operators of this package applied to whole tables.

Every function takes the session and the folder that holds the tables, one
Parquet file or folder for each, and returns a DataFrame. Tokenizer files lie
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import language, mixing, near_vectors, neighbours, pieces, private_data, repeats, sharding, simhash, tokens, urls
from tidelog.sources.tables import read_table, table_path

SHARDS = [f"shard-{i:03d}" for i in range(128)]
RULES = [
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]
TOKEN_LIMIT = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by
    20, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(_table(spark, tables_dir, "documents").select("doc_id", "source"), ["doc_id"], SHARDS)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, in groups."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.95)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose fingerprints differ in at most 4 bits, in groups."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, distance=4)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to
    exactly its text."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(documents, _tokenizer("piece_bpe_32k.model"), keep=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    the rest, by a checksum of the id, is held out."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_languages(documents.where(~held_out), F.col("doc_id"))
    documents = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(documents, model, keep=False)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which are over the limit."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(documents, _tokenizer("byte_bpe_50k.json"), keep=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that stand earlier in the
    corpus: their size, what was removed and a digest of what is left."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return repeats.remove_repeats(documents, length=100).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by host rules and the URL vocabulary."""
    return urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), RULES).drop("url")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document: sources weigh 5, 2, 1 in
    turn and give 150 % of all words, at most twice what each has."""
    plan = mixing.mix_plan(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, limit=2.0)
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how many identifiers of each kind, a
    digest of the places of those in plain sight, and the places of all."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    plain = F.filter("found", lambda x: ~x["disguised"])
    return private_data.mark_private(documents, keep=False).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in private_data.KINDS], F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
