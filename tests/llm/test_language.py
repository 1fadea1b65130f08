"""Language prediction on sentences made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carefold.llm.language import DEPTH, PIECE, code_lengths, coding_tables, languages, trained

WORDS = {
    "en": "the house of that was and with for people this have from they would there what about which when your".split(),
    "de": "das haus und der die nicht mit auf eine wurde werden über können schon durch zwischen straße für ist".split(),
    "fr": "la maison les dans une que pour avec être cette mais nous vous leur après très où était plus été".split(),
}


def sentence(lang: str, n: int, rnd: random.Random) -> str:
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    rows = [(i, lang, sentence(lang, 30, rnd), "x") for i, lang in enumerate(list(WORDS) * 40)]
    copies = [(1000 + i, "de", rows[0][2], "x") for i in range(200)]  # one English text, wrongly labelled again and again
    odd = [(None, "en", "no id", "x"), (2000, None, "no label", "x"), (2001, "es", None, "x"), (2002, "it", "", "x")]
    return trained(spark.createDataFrame(rows + copies + odd, "doc_id long, lang string, text string, lang_pred string"))


def test_held_out_texts_are_recognised(spark, model):
    assert sorted(model) == ["de", "en", "fr"]
    rnd = random.Random(2)
    texts = {i: (lang, sentence(lang, 5 + i % 9, rnd)) for i, lang in enumerate(list(WORDS) * 100)}
    rows = [(i, text, "clash", 0.5) for i, (_, text) in texts.items()]
    found = languages(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double"), model).collect()
    right = sum(r.lang_pred == texts[r.doc_id][0] for r in found)
    assert len(found) == 300 and right >= 294 and all(0 < r.score <= 1 for r in found)


def test_odd_texts_and_tables(spark, model):
    rows = [(1, None), (1, ""), (None, "12 + 3 !"), (4, "è"), (5, "the house " * 150_000), (6, "中文字")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in languages(documents, model).collect()]
    assert [r[:2] for r in found[:3]] == [(1, "und"), (1, "und"), (None, "und")]
    assert found[3][1] == "fr" and found[4][1] == "en" and found[5][1] in WORDS
    assert languages(documents.limit(0), model).count() == 0
    nothing = trained(documents.selectExpr("doc_id", "text", "'en' AS lang").limit(0))
    assert nothing == {} and {r.lang_pred for r in languages(documents, nothing).collect()} == {"und"}


def plain_bits(text: bytes, counts: dict) -> float:
    """The code length by walking the contexts of one text, byte by byte."""
    seen: dict[bytes, dict[int, int]] = {}
    for order, context, symbol, n in zip(*(counts[c].tolist() for c in ("order", "context", "symbol", "n"))):
        seen.setdefault(context.to_bytes(order, "big"), {})[symbol] = n

    def chance(context: bytes, symbol: int | None) -> np.ndarray:
        below = chance(context[1:], None) if context else np.full(256, 1 / 256)
        if context not in seen:
            return below
        n = np.zeros(256)
        n[list(seen[context])] = list(seen[context].values())
        rest = np.where(n > 0, 0, below)
        return (n + len(seen[context]) * rest / rest.sum()) / (n.sum() + len(seen[context]))

    padded = bytes(DEPTH) + text
    return -sum(np.log2(chance(padded[i : i + DEPTH], None)[padded[i + DEPTH]]) for i in range(len(text)))


def test_code_lengths_equal_a_walk_over_the_contexts(model):
    texts = ["the house über", "", "x", "Été 中"]
    tables = [coding_tables(c) for c in model.values()]
    assert all(np.allclose(np.exp2(-bits[1:].astype(float)).sum(1), 1, atol=1e-4) for _, bits in tables)
    expected = [[plain_bits(t.encode(), c) for c in model.values()] for t in texts]
    assert np.allclose(code_lengths(texts, tables), expected, rtol=1e-4)
    long = "la maison " * (PIECE // 8)
    parts = code_lengths([long, "x"], tables)
    assert np.allclose(parts[1], expected[2], rtol=1e-4) and np.allclose(parts[0] / len(long), code_lengths([long[:100_000]], tables)[0] / 100_000, rtol=1e-2)
