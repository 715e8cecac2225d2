"""Operators for training data against brute force, the tokenizers' own
libraries and held-out labels, on small rows made up here: texts of random
words, with nulls, empty texts, copies and clashing column names."""

import itertools
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest
import sentencepiece

import corpus_pipeline
from tidelog.llm import language, mixing, near_vectors, neighbours, pieces, repeats, sharding, simhash, tokens, urls
from tidelog.llm.arrow import returning_memory

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(30)
    texts = [text(draw.randint(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[2] + passage, passage + text(9), passage, text(4000)]
    texts += [None, None, "", " \n\t", "12 34 !", "a" * 700, "ab" * 300, "ÄÖÜ straße naïve 漢字 😀 " * 9, "x<|endoftext|> y", "  two  spaces \n\n"]
    return [(i * 3, t, "en", f"s{i % 4}" if i % 7 else None, 0, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_repeats_match_brute_force(docs, rows, none):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in got} == want
    assert all(r.row == "extra" for r in got) and sum(n for _, n in want.values()) > 1000
    assert repeats.remove_repeats(none).count() == 0


def test_phrases_waiting_across_batches_are_compared(docs, rows, spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        few = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert few == {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}


@pytest.mark.parametrize("parts, batch", [(1, 1000), (3, 1000), (1, 1)])
def test_repeated_rows_keep_their_text(spark, parts, batch):
    draw = random.Random(6)
    a, b, c = ("".join(draw.choices("abcdefgh ", k=n)) for n in (900, 500, 300))
    made = [(7, a), (7, a), (7, a), (None, b), (None, b), (8, a[200:] + c), (8, a[200:] + c), (9, b + b), (9, b + b), (6, c + "z" + c), (6, c + "z" + c)]
    want = {(7, a), (None, b), (8, ""), (9, ""), (6, c + "z")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = repeats.remove_repeats(spark.createDataFrame(made, "doc_id long, text string").repartition(parts)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(made) and {(r.doc_id, bytes(r.kept).decode()) for r in got} == want


def test_fingerprints_and_groups_match_brute_force(docs, rows, none):
    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:  # smallest id within reach
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_masks_cover_all_small_differences():
    draw, masks = random.Random(1), simhash.covering_masks(4)
    for _ in range(20_000):
        bits = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not m & bits for m in masks)


def test_fingerprint_tiles_lose_no_link(spark):
    nodes = [(i, i ^ (i >> 1)) for i in range(300)]  # neighbours in Gray code differ in one bit
    links = simhash.near_links(spark.createDataFrame(nodes, "id long, bits long"), 4, tile=16)
    label = {i: i for i, _ in nodes}
    for _ in range(9):
        for a, b in [(r.src, r.dst) for r in links.collect()]:
            label[a] = label[b] = min(label[a], label[b])
    assert set(label.values()) == {0}


def test_fingerprint_keys_are_not_sent_through_the_driver(spark, scratch):
    spark.range(1000).selectExpr("id", "xxhash64(id) AS bits").write.parquet(f"{scratch}/nodes")
    # The file is small enough to broadcast; its rows times 31 keys may not be.
    links = simhash.near_links(spark.read.parquet(f"{scratch}/nodes"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_token_counts_match_the_library(docs, rows, none):
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    got = tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json"))
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == want
    assert tokens.count_tokens(none, tokenizer("byte_bpe_50k.json")).count() == 0


def test_pieces_match_the_library_and_decode(docs, rows, none):
    file = tokenizer("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = pieces.encode_texts(docs, file)
    got = encoded.collect()
    assert {r.doc_id: r.token_ids for r in got} == {i: own.encode(t or "") for i, t, *_ in rows}
    assert all(r.round_trip for r in got)
    assert all(r.decoded == (r.text or "") for r in pieces.decode_ids(encoded, file).collect())
    assert pieces.encode_texts(none, file).count() == 0


def test_tasks_return_free_memory():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def run(batches):
        blocks = [b"x" * 60_000 for _ in range(5000)]
        held.append(blocks[-1])  # all others become free below it
        yield from batches

    held = []
    before = resident()
    assert list(returning_memory(run)(iter([1, 2]))) == [1, 2]
    assert resident() < before + 100


def test_words_with_equal_first_letters_share_work(monkeypatch):
    class Counted(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return super().get(key)

    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    monkeypatch.setattr(pieces, "REMEMBERED", 40)
    words = [f"onth{a}{b}" for a in "aeinorst" for b in "aeinorst"]
    codec.ids = Counted(codec.ids)
    alone = [i for w in words for i in codec.stream(pieces.SPACE + w)]
    each, codec.ids.asked = codec.ids.asked, 0
    assert codec.encode(" ".join(words)).tolist() == alone == codec.model.encode(" ".join(words))
    assert codec.ids.asked < each / 2
    codec.ids.asked = 0
    codec.encode(" ".join(words[:10]))  # no longer among the latest 40
    assert not codec.ids.asked


def unigram_model(pieces_):
    """A model file with made-up pieces and scores, written field by field."""
    field = lambda number, data: bytes([number << 3 | 2, len(data)]) + data
    entry = lambda name, score, kind: field(1, field(1, name.encode()) + b"\x15" + struct.pack("<f", score) + bytes([3 << 3, kind]))
    return entry("<unk>", 0, 2) + b"".join(entry(n, s, 1) for n, s in pieces_.items()) + field(2, b"\x18\x01") + field(3, field(1, b"identity"))


@pytest.mark.parametrize("digits", [0, 1, 9])  # rounded scores make ties
def test_unigram_pieces_match_the_library(digits):
    draw = random.Random(digits)
    names = {"".join(draw.choices("abcde▁", k=draw.randint(1, 5))) for _ in range(300)} - {"d"} | set("abc▁")
    model = unigram_model({n: round(-3 - len(n) * draw.uniform(0.5, 2), digits) for n in sorted(names)})
    own, codec = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    for n in [*range(1, 60), 400, 5000, 20_000]:
        text = "".join(draw.choices("abcde xä", weights=[9, 9, 9, 3, 9, 5, 1, 1], k=n))
        assert codec.encode(text).tolist() == own.encode(text)


def test_streaming_commits_equal_the_whole_path():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    text = codec.model.normalize("".join(random.Random(5).choices("aehnorst", k=4000)))
    stream = codec.stream(text)
    assert [next(stream), *stream] == codec.model.encode(text[1:])


def test_languages_are_told_apart(spark, none):
    draw = random.Random(2)
    common = {"en": "the and of with that this", "de": "der und die mit nicht das", "fr": "les dans une pour est des", "es": "los para una con está por"}
    made = [(i, " ".join(draw.choices(common[name].split(), k=12)), name) for i in range(200) for name in [list(common)[i % 4]]]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 120"), table.doc_id)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None)], table.schema)
    got = {r.doc_id: r for r in language.identify_languages(table.union(odd), model).collect()}
    assert sum(got[i].lang_pred == name for i, _, name in made if i >= 120) >= 76
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language.fit_languages(none, none.doc_id)
    assert {r.lang_pred for r in language.identify_languages(table, empty).collect()} == {"und"}


def test_mix_comes_near_its_targets(docs, rows, none):
    plan = mixing.mix_plan(docs, block=8).collect()
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in rows}
    assert {r.id: r.size for r in plan} == sizes
    assert all(0 <= r.copies <= 2 for r in plan)
    taken, target = {}, {r.source: r.target for r in plan}
    for r in plan:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # Documents are taken whole, so one that outweighs its source leaves up to half its words.
    most = {s: max(r.size for r in plan if r.source == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= (most[s] / 2 if most[s] > 1000 else 0.05 * target[s] + 5) for s in target)
    again = {r.id: r.copies for r in mixing.mix_plan(docs.repartition(5), block=8).collect()}
    assert again == {r.id: r.copies for r in plan}
    assert mixing.mix(docs, block=8).count() == sum(again.values())
    assert mixing.mix_plan(none).count() == 0


def test_targets_share_the_excess():
    got = mixing.source_targets({"b": 100, "a": 10, None: 50}, (5, 2, 1), 1.5, 2.0)
    assert got == pytest.approx({"a": 20, "b": 220 * 2 / 3, None: 220 / 3})


def test_flight_keeps_both_totals():
    draw = np.random.default_rng(0)
    size = np.sort(draw.integers(1, 900, 500))[::-1].astype(float)
    out = mixing.balance(np.full(500, 0.3), size, draw)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(150) and out @ size == pytest.approx(0.3 * size.sum())


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    x = draw.standard_normal((700, 24))
    x[100:160] = x[7] + 0.05 * draw.standard_normal((60, 24))
    x[200:210] = x[8]
    made = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    return x, spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")


def test_vector_links_match_brute_force(vectors, spark):
    x, table = vectors
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table, tile=64).collect()}
    assert [got[i].n_links for i in range(700)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == 7 for i in range(100, 160)) and all(got[i].component_id == 8 for i in range(200, 210))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], table.schema)).count() == 0


def test_ascii_texts_are_cut_and_counted_as_others():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    counter = tokens.TokenCounter(definition, tokens.whole_tokens(library))
    pairs = ["".join(pair) for pair in itertools.product(map(chr, range(128)), repeat=2)]
    assert [counter.ascii_words(p) for p in pairs] == [counter.any_words(p) for p in pairs]
    odd = ["", " ", "we'll  see\x1c 12ab", "qzxv qzxv  qzxvé", "\r\n\t x", "½ 中文 <|endoftext|>zzqj", *pairs[::50]]
    assert counter.count(odd) == [len(library.encode(text, add_special_tokens=False).ids) for text in odd]


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_tiles_compare_each_pair_of_a_cell_once(parts):
    draw = np.random.default_rng(parts)
    part, home, seen = draw.integers(0, parts, 40), draw.random(40) < 0.6, np.zeros((40, 40), int)
    for low, high in itertools.combinations(range(parts), 2):
        rows = np.array(sorted(np.flatnonzero((part == low) | (part == high)), key=lambda i: (part[i], not home[i])))
        for a, last_a, b, last_b in near_vectors._spans(low, high, parts, part[rows], home[rows]):
            for i, j in itertools.product(range(a, last_a), range(b, last_b)):
                seen[rows[i], rows[j]] += i < j
    assert (seen + seen.T == ((home[:, None] | home) & ~np.eye(40, dtype=bool))).all()


def test_long_vectors_are_copied_into_two_subspaces():
    join = near_vectors._Join({}, 0.95)
    assert len(join.leads(pa.array([[1.0] * 768]))[0][0]) == 2


def test_links_of_a_large_group_of_near_vectors():
    draw = np.random.default_rng(3)
    x = np.concatenate([1 + 0.01 * draw.standard_normal((1500, 24)), -1 + 0.01 * draw.standard_normal((2, 24))])
    rows = pa.RecordBatch.from_pydict({
        "id": np.arange(1502)[::-1], "n": np.ones(1502, int), "vector": x.tolist(), "nth": np.full(1502, 24 * near_vectors._SIZE),
        "cell": np.zeros(1502, int), "low": np.zeros(1502, int), "high": np.ones(1502, int), "parts": np.full(1502, 2),
        "part": np.arange(1502) // 751, "home": np.ones(1502, bool)})
    (found,) = near_vectors._Join({}, 0.95).compare(iter([rows]))
    got = {i: (label, links) for i, label, links in zip(*found.to_pydict().values())}
    assert got == {i: (2, 1499) for i in range(2, 1502)} | {0: (0, 1), 1: (0, 1)}


def test_vectors_of_every_size_take_part(spark):
    draw = np.random.default_rng(9)
    made = {i: draw.standard_normal(40 if i % 3 else 20) for i in range(90)}
    made |= {i: made[i - 90] + 0.01 for i in range(90, 120)} | {200: np.ones(1), 201: np.ones(1) * 3}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in made.items()], "vec_id long, embedding array<double>").repartition(2)
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    want = {i: sum(cosine(v, w) for w in made.values()) - 1 for i, v in made.items()}
    assert {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(table).collect()} == want and want[0] == want[1] == want[200] == 1
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, table, k=3).collect()}
    best = {i: sorted((j for j, w in made.items() if j != i and len(w) == len(v)), key=lambda j: -(made[j] @ v))[:3] for i, v in made.items()}
    assert got == {(i, j) for i, found in best.items() for j in found}


def test_neighbours_have_high_recall(vectors, spark):
    x, table = vectors
    index = neighbours.CollisionIndex(x, float(np.linalg.norm(x, axis=1).max()))
    hits = 0
    for i, (found, _) in zip(range(0, 700, 20), index.nearest(x[::20], 21)):
        best = np.argsort(-(x @ x[i]))[:21]
        hits += len(set(best) & set(found.tolist())) / 21
    assert hits / 35 >= 0.9
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, block=200).collect()
    assert len(got) == 35 * 5 and all(r.query_id != r.vec_id and r.score == pytest.approx(x[r.query_id] @ x[r.vec_id]) for r in got)
    nothing = spark.createDataFrame([], table.schema)
    assert neighbours.nearest_neighbours(nothing, table).count() == neighbours.nearest_neighbours(table, nothing).count() == 0


def test_rows_that_share_an_id_are_one_vector(spark):
    made = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [5.0, -9.0]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (None, None)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>").repartition(3)
    got = near_vectors.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, True)]
    got = neighbours.nearest_neighbours(table, table, k=5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]


def test_ties_leave_a_block_in_order_of_rows():
    index = neighbours.CollisionIndex(np.ones((3000, 8)), 8**0.5)
    (found, score), = index.nearest(np.ones((1, 8)), 21)
    assert found.tolist() == list(range(21)) and set(score) == {8.0}


def test_suffixes_are_sorted_by_their_bytes():
    data = np.frombuffer(b"abcabd\0\0abcab\0\0\0", np.uint8)
    start, context = np.array([0, 3, 8, 5, 13, 0]), np.array([1, 1, 1, 1, 1, 2])
    order, equal = repeats._suffix_order(data, start, context, 3)
    assert order.tolist() == [4, 0, 2, 1, 3, 5] and equal.tolist() == [False, True, False, False, False]


@pytest.mark.parametrize("uneven", ["one", "all"])
def test_recall_holds_for_vectors_of_uneven_length(spark, uneven):
    draw = np.random.default_rng(8)
    x = draw.standard_normal((8000, 48))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x *= np.exp(0.5 * draw.standard_normal((8000, 1))) if uneven == "all" else np.where(np.arange(8000) == 5, 10, 1)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 200 = 0"), k=20).collect()
    best = {i: set([j for j in np.argsort(-(x @ x[i])) if j != i][:20]) for i in range(0, 8000, 200)}
    assert len(got) == 800 and sum(r.vec_id in best[r.query_id] for r in got) >= 0.9 * 800


def test_shards_are_even_and_stable(docs, none):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 5003), sharding.slot_owners(names[:-1], 5003)
    counts = [before.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 5003
    placed = sharding.place(docs, ["doc_id"], names, 5003)
    assert placed.count() == docs.count() and {r.shard for r in placed.collect()} <= set(names)
    assert sharding.place(none, ["doc_id"], names, 5003).count() == 0


def test_urls_by_rules_then_vocabulary(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/")]
    want = {
        "http://A.example.NET/en/1": ("allow", "example.net/en/"), "http://example.net/de": ("block", "net/"),
        "http://notnet/x": ("allow", None), "http://net?q": ("allow", None), "http://xxx.org/": ("block", None),
        "http://xxxl.org/": ("allow", None), "http://a.org/casino/poker": ("block", None),
        "http://a.org/casino/casino": ("allow", None), "example.net/x": ("allow", None), None: ("allow", None), "": ("allow", None),
    }
    pages = spark.createDataFrame([(u, "mine") for u in want], "url string, host string")
    got = urls.judge_urls(pages, rules)
    assert {r.url: (r.verdict, r.rule) for r in got.collect()} == want
    assert {r.host for r in got.where("url like '%NET%'").collect()} == {"a.example.net"}


def test_vocabulary_knows_each_kind_of_site():
    judge = urls.UrlFilter([], urls.STRICT, urls.SOFT, urls.SOFT_LIMIT).judge
    blocked = ["bingo-bets.org", "discount-meds.org", "adult-webcams.org", "spam-backlinks.org", "banner-ads.org", "adserver.a.org"]
    allowed = ["a.org/free/parking", "a.org/track/7", "cheap-hotels.org", "a.org/win-win", "a.org/teen-novels", "adsorption.org/better"]
    assert [judge(f"http://{u}")[3] for u in blocked + allowed] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_vocabulary_sees_the_whole_url():
    judge = urls.UrlFilter([urls.Rule("allow", "b.org")], ["xxx"], [], 2).judge
    found = ["http://a.org/?q=xxx", "http://a.org/#xxx", "www.xxx.com/1", "HTTP://XXX.org", "http://b.org/?xxx", "a.org/1", None]
    assert [judge(u)[3] for u in found] == ["block"] * 4 + ["allow"] * 3
    assert judge("www.xxx.com/1")[:3] == ("", "", None)


def test_texts_that_share_an_id_are_judged_alone(spark):
    draw = random.Random(7)
    made, want = [], []
    for i in range(0, 80, 10):
        a, b = (" ".join("".join(draw.choices("aeinorst", k=6)) for _ in range(60)) for _ in range(2))
        made += [(i, a), (i + 1, a), (i + 1, b), (i + 1, b), (None, a)]
        want += [(i, a), (i + 1, b), (None, a)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = corpus_pipeline.one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_only_cut_characters_go_with_repeats(spark):
    # Made up for the test: U+FFFD stands for a character that was lost before.
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh", k=150))
    # The first bytes of the characters around the passage differ or agree, so cuts fall inside them.
    made = [(1, "é" + passage + "😀"), (2, "x\ufffdy ĩ" + passage + "😁 z\ufffd"), (3, "\ufffd")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in made], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got == {1: (made[0][1], 152), 2: ("x\ufffdy  z\ufffd", 7), 3: ("\ufffd", 1)}
