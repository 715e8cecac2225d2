"""Personal data in texts. All addresses and numbers here are made up for the
tests; the card number is a well-known test number."""

import random
import re

import pytest

from tidelog.llm import private_data
from tidelog.llm.private_data import KINDS, find_private

CARD = "4111 1111 1111 1111"


def plain_matches(text):
    """The same identifiers by plain patterns, as their definition reads."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        values = [int(d) for d in reversed(digits(m))]
        if 14 <= len(values) <= 19 and (sum(values[::2]) + sum(2 * v // 10 + 2 * v % 10 for v in values[1::2])) % 10 == 0:
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_plain_identifiers_equal_the_patterns():
    draw = random.Random(5)
    parts = ["a", "@", ".", "1", "25", "+", " ", "-", "(", "b@c.de", CARD, "\n", "0012", "٣", "é"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert find_private(text)[0] == plain_matches(text), text


@pytest.mark.parametrize("kind, text", [
    ("email", "write to <john (at) example (dot) com> now"),
    ("email", "<john at example dot com>"),
    ("email", "é <john.doe [at] mail.example.com>"),
    ("email", "<ｊｏｈｎ＠ｅｘａｍｐｌｅ．ｃｏｍ>"),
    ("email", "<jоhn@exаmple.com>"),  # two Cyrillic letters
    ("phone", "call <plus four nine one seven two five five five one two three four> please"),
    ("phone", "<+49 one seven two five five five 1234> ok"),
    ("phone", "<+٤٩ ١٧٢ ٥٥٥١٢٣٤> x"),
    ("card", "<4111​1111​1111​1111>"),
    ("ip", "host <one nine two dot one six eight dot one dot one>."),
])
def test_disguises_map_back_to_the_source(kind, text):
    start, end = text.index("<"), text.rindex(">") - 1
    source = text[:start] + text[start + 1 : end + 1] + text[end + 2 :]
    base, hidden = find_private(source)
    assert base == [] and hidden == [(start, end, KINDS.index(kind))]


@pytest.mark.parametrize("text", [
    "meet me at example.com", "look at the dot com boom", "one two three", "point at a dot on the map", "un, dos, tres", "at 10.30 on 1.2.2024",
    "version 1.2.3", "4111 1111 1111 1112", "+1 23", "300.1.1.1", "",
])
def test_clean_texts_stay_clean(text):
    assert find_private(text) == ([], [])


def test_a_number_in_plain_sight_keeps_its_span():
    base, hidden = find_private("+1 (848) 555-1373 one two")
    assert base == [(0, 17, 3)] and hidden == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "one ", "+1" + " " * 50, "at ", "( at", "a dot ", "a@", "1 "])
def test_time_grows_with_the_text_alone(unit):
    """Half a million characters without an identifier; with backtracking over
    them, this would take minutes."""
    find_private(unit * (500_000 // len(unit)))


def test_table_with_odd_rows(spark):
    rows = [(1, None, "mine"), (2, "", "mine"), (3, "😀 a@b.de, 10.0.0.1", "mine"), (3, "😀 a@b.de, 10.0.0.1", "mine"), (4, "a (at) b.de " * 40_000, "mine")]
    table = spark.createDataFrame(rows, "id int, text string, found string")
    got = private_data.mark_private(table).collect()
    assert sorted((r.id, len(r.found)) for r in got) == [(1, 0), (2, 0), (3, 2), (3, 2), (4, 40_000)]
    assert [tuple(s) for s in next(r for r in got if r.id == 3).found] == [(2, 8, "email", False), (10, 18, "ip", False)]
    assert private_data.mark_private(table.limit(0), keep=False).columns == ["id", "found"]
