"""Text that only looks like JSON, a number or a blank-padded value."""

from pyspark.sql import functions as F

from tidelog.functions import envelope, loglines
from tidelog.operators import topic_profiles


def test_only_a_sole_object_is_decodable(spark):
    # Made-up messages: one good envelope, the others with a tail that ends in a brace.
    values = ['{"LOG":"a"}', '{"LOG":"a"} junk }', '{"LOG":"a"}{"LOG":"b"}', '{"LOG":"a"},{"LOG":"b"}', '{"LOG":"a"}}', "[{}]", "5", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r.is_bad for r in envelope.decode(df).collect()] == [False] + [True] * 7
    fields = df.select(loglines.payload_fields(F.col("value")).alias("f")).collect()
    assert [r.f for r in fields][:5] == [{"LOG": "a"}, None, None, None, None]


def test_numbers_end_with_their_last_digit_and_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("\t7 ",)], "t string")
    got = df.select(envelope.strict_long(F.col("t")).alias("n"), loglines.decimal_text(F.col("t")).cast("int").alias("d")).collect()
    assert [(r.n, r.d) for r in got] == [(7, 7), (None, 7), (None, 7)]


def test_a_repeated_unknown_key_counts_once_per_record(spark):
    df = spark.createDataFrame([('{"x":"1","x":"2"}',)], "value string").withColumn("kafka_ts", F.current_timestamp())
    assert [r.records for r in topic_profiles.unknown_envelope_keys(df).collect()] == [1]
