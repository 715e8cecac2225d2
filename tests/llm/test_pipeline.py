"""The stages from documents to token ids, each on its own and as a chain, on
texts of random words made up here."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tidelog.llm import simhash

EXTRA = ["score", "lang_pred", "bits", "kept", "removed", "row", "value", "size", "copies"]  # names that stages use inside
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(300)] for lang, letters in (("en", "aeinorsth"), ("ru", "аеинорст"))}
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randint(20, 60))), lang) for i in range(120) for lang in [("en", "ru")[i % 2]]]
    rows += [(200 + i, rows[i][1] + (" more" if i % 2 else ""), "en") for i in range(20)]
    rows += [(300, None, None), (301, "", "en"), (302, "12 !", None), (303, rows[1][1], None), (304, " ".join(draw.choices(words["en"], k=30000)), "en")]
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or ""), *EXTRA) for i, t, lang in rows], COLUMNS).cache()


def stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        yield docs


def test_extra_columns_pass_every_stage(spark, docs):
    sizes = []
    for got in stages(spark, docs):
        assert got.schema.names == docs.schema.names
        assert [tuple(r) for r in got.select(*EXTRA).distinct().collect()] == [tuple(EXTRA)]
        sizes.append(got.count())
    assert sizes[0] == docs.count() - 3 and sizes[1] < sizes[0] and sizes[2] == sizes[1]


def test_texts_without_letters_go_first(spark, docs):
    got = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {r.doc_id for r in docs.collect()} - got == {300, 301, 302}


def test_each_group_keeps_one_text(spark):
    """Two groups share an id: it stands for the second text of each."""
    draw = random.Random(6)
    a, b = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(2))
    rows = [(0, a), (1, a + " end"), (1, b), (2, b + " end")]
    got = corpus_pipeline.one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, got.collect())) == [(0, a), (1, b)]


def test_fingerprint_keys_stay_off_the_driver(spark, docs, monkeypatch):
    """A fingerprint has many keys, which together may not fit a broadcast."""
    plans, label = [], simhash.component_labels

    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return label(links)

    monkeypatch.setattr(simhash, "component_labels", seen)
    corpus_pipeline.one_of_similar(spark, docs, "")
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_mix_repeats_rows_by_source(spark, docs):
    got = corpus_pipeline.target_weights(spark, docs, "")
    words = lambda rows: {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    have, taken = words(docs.where("text is not null")), words(got)
    assert taken["s0"] > have["s0"] and all(taken[s] <= 2.05 * have[s] for s in taken)


def test_chain_gives_the_ids_of_what_is_left(spark, docs):
    for left in stages(spark, docs):
        pass
    ids = corpus_pipeline.token_ids(spark, left, "")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted((r.doc_id, *r.token_ids) for r in ids.collect()) == sorted((r.doc_id, *model.encode(r.text)) for r in left.collect())


def test_no_documents(spark, docs):
    for left in stages(spark, docs.limit(0)):
        assert left.count() == 0
