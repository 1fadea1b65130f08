"""Spelling variants against comparing all words, on words made up for these tests."""

from __future__ import annotations

import random

from carefold.llm import spelling


def edits(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_words() -> dict[str, int]:
    rnd = random.Random(3)
    words = {"".join(rnd.choice(("en", "er", "th", "a", "é", "ß", "st")) for _ in range(rnd.randint(3, 5))) for _ in range(500)}
    words |= {"street", "streets", "steet", "steett", "teerst", "street😀", "strEet", "x" * 300, "x" * 299, "abcdef", "abcdeg"}
    return {w: rnd.choice((1, 4, 5, 6, 30, 200)) for w in sorted(words)} | {"street": 900, "steet": 25, "steett": 5, "abcdef": 5, "abcdeg": 5}


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    counts = made_up_words()
    rows = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "clash")] * 9 + [("", "clash")] * 9
    words = spark.createDataFrame(rows, "word string, form string")
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 5}
    near = {w: [v for v in known if edits(w, v)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: f for w, f in form.items() if known[f] >= 5 * known[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert root("steett") == "street" and form["steett"] == "steet"
    for size in (spelling.CELL, 40):  # one part, then many
        monkeypatch.setattr(spelling, "CELL", size)
        found = [tuple(r) for r in spelling.spelling_variants(words, min_length=5).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert spelling.spelling_variants(words.limit(0)).count() == 0
