"""The corpus operators against plain Python versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from carefold.llm import (
    decontamination,
    licenses,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    sharding,
    similar_documents,
    storage,
)
from carefold.llm.chat import ChatTemplate, conversation_digests, format_conversations
from carefold.llm.web_text import Page, main_text

COLUMNS = "doc_id long, text string, lang string, words string, start int, label string, shard int"


def made_up_texts() -> dict[int, str | None]:
    """Texts of all lengths with copies, near copies, shared passages, numbers and odd characters."""
    rnd = random.Random(5)
    vocabulary = ["the", "of", "Éa", "ß", "und", *(f"w{i}" for i in range(300))]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    passage, base = text(30), text(120)
    texts = [None, "", " \n\t ", "one", "a b c d", "x" * 3000, "same same same " * 40, text(4000)]
    texts += [text(60) + " " + passage + " " + text(40) for _ in range(6)] + [base] * 5
    for _ in range(20):
        words = base.split()
        for _ in range(rnd.randint(1, 4)):
            words[rnd.randrange(120)] = "changed"
        texts.append("  ".join(words))
    texts += ["All rights reserved. CC BY! General\nPublic License", "Licensed under the Apache License, Version 2.0."]
    texts += ["mail a@b.co, 10.0.0.1 or 4111 1111 1111 1111 and +1 (973) 555-2373 😀 c@d.e", "300.1.1.1 4111111111111112"]
    return dict(enumerate(texts))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], "clash", 1, "clash", 2) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


def plain(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered) if w]


def test_contamination_equals_a_scan(spark, documents):
    items = {1: " ".join(TEXTS[9].split()[55:80]), 2: "A, b; C d", 3: "", 4: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    expected = {}
    for i, text in TEXTS.items():
        words, hit, found = plain(text), set(), set()
        for item, item_text in items.items():
            of = plain(item_text)
            size = min(10, len(of))
            for at in range(len(of) - size + 1 if of else 0):
                for k in range(len(words) - size + 1):
                    if words[k : k + size] == of[at : at + size]:
                        hit |= set(range(k, k + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(found), digest, bool(hit))
    assert by_id(decontamination.contamination(documents, benchmark)) == expected
    clean = decontamination.without_benchmark(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[4]}
    cut = decontamination.without_benchmark_passages(documents, benchmark)
    assert {i: len(plain(x[0])) for i, x in by_id(cut).items()} == {i: x[0] - x[1] for i, x in expected.items()}
    assert not any(x[4] for x in by_id(decontamination.contamination(documents, benchmark.limit(0))).values())


def test_repeated_words_move_to_the_first_document(documents):
    owners: dict[tuple, int] = {}
    words = {i: (t or "").encode().split() for i, t in TEXTS.items()}
    for i, w in words.items():
        for k in range(len(w) - 12):
            owners.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if owners[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert by_id(repeated_passages.without_repeats(documents)) == expected


def test_similar_groups_equal_all_pairs(documents):
    sets = {}
    for i, text in TEXTS.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = similar_documents.similar_groups(documents)
    assert by_id(found) == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similar_documents.similar_groups(documents.limit(0)).count() == 0


def test_few_documents_are_compared_one_by_one(spark, monkeypatch):
    """Made-up texts: light copies of one text, and heavy ones just too different to join their group."""
    rng = random.Random(5)
    original = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = list(original)
        for at in rng.sample(range(5, 395, 6), 9 if i % 4 == 3 else i % 4):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    pairs = []

    def recorded(df, label):
        result = storage.written(df, label)
        if label == "pairs":
            pairs.append(result.count())
        return result

    monkeypatch.setattr(similar_documents, "written", recorded)
    found = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i if i % 4 == 3 else 0 for i in range(60)}
    assert pairs[-1] <= len(rows)


def test_missing_and_repeated_ids_are_rows_of_their_own(spark):
    """Made-up texts: a repeated row, copies without an id, and ids shared by different texts."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(7, a), (7, a), (7, a), (3, a), (None, b), (None, b), (None, c), (7, c), (None, None), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = Counter(map(tuple, similar_documents.similar_groups(documents).collect()))
    assert groups == Counter({(7, 56, 3): 3, (3, 56, 3): 1, (None, 56, None): 2, (None, 56, 7): 1, (7, 56, 7): 1, (None, 0, None): 2})
    kept = [r.text for r in similar_documents.one_of_each_group(documents).collect()]
    assert Counter(kept) == Counter([a, b, c, None, None])
    benchmark = spark.createDataFrame([(1, b)], "item_id long, text string")
    clean = decontamination.without_benchmark(documents, benchmark)
    assert Counter(map(tuple, clean.collect())) == Counter(row for row in rows if row[1] != b)


def test_quality_counts(documents):
    found = by_id(quality.quality_report(documents))
    for i, text in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (found[i][0], found[i][1], found[i][4]) == (len(w), sum(map(len, w)), len(again))
        assert found[i][5] == (len(w) < 50 or 2 * len(again) > len(w))
        assert not (found[i][5] and found[i][6])


PROSE = {
    "en": "The house stood at the end of a narrow road, and for many years it was the only one with a light on at night. "
    "People who came from the village said that the old man in it was waiting for a letter. He never spoke of it, but he "
    "was seen by the gate in the morning, as patient as the trees, with his hat in his hand.",
    "de": "Das Haus stand am Ende einer schmalen Straße, und viele Jahre lang war es das einzige, in dem nachts ein Licht "
    "brannte. Die Leute aus dem Dorf sagten, dass der alte Mann auf einen Brief wartete. Er sprach nie von der Sache, aber "
    "man sah ihn am Morgen mit dem Hut in der Hand an dem Tor stehen, und er war geduldig wie die Bäume.",
    "es": "La casa estaba al final de un camino estrecho, y durante muchos años fue la única que tenía una luz por la noche. "
    "La gente del pueblo decía que el viejo esperaba una carta. No hablaba de ello, pero por las mañanas se le veía en la "
    "puerta con el sombrero en la mano, tan paciente como los árboles que crecían en el jardín de su padre.",
    "fr": "La maison se trouvait au bout de la route, et pendant des années elle fut la seule qui avait une lumière dans la "
    "nuit. Les gens du village disaient que le vieil homme attendait une lettre. Il ne parlait pas de cela, mais on le voyait "
    "le matin devant la porte avec son chapeau dans la main, patient comme les arbres du jardin et les pierres de la cour.",
}


def test_quality_does_not_depend_on_other_documents(spark):
    """Made-up prose is kept and junk dropped, though most rows of each language are junk, empty or NULL."""
    junk = " ".join(f"#{i}$ %%{i * 7} <{i}>" for i in range(80))
    rows = [(None, text, lang) for lang, text in PROSE.items()] + [(1, PROSE["en"], None), (2, PROSE["fr"], "xx")]
    crowd = [(None, text, lang) for lang in (*PROSE, None) for text in (junk, junk, None, "")]
    kept = quality.good_documents(spark.createDataFrame(rows + crowd, "doc_id long, text string, lang string"))
    assert Counter(map(tuple, kept.collect())) == Counter(rows)


def test_personal_data_and_masks(documents):
    last = max(TEXTS)
    found = by_id(personal_data.personal_data(documents))
    assert found[last - 1][:4] == (2, 1, 1, 1) and found[last][:4] == (0, 0, 0, 0) and found[0][5] == ""
    masked = {r.doc_id: r.text for r in personal_data.masked(documents).collect()}
    assert masked[last - 1] == "mail [email], [ip] or [card] and [phone] 😀 [email]"
    assert masked[0] is None and masked[7] == TEXTS[7]


def test_licences(documents):
    found = by_id(licenses.licence_report(documents))
    last = max(TEXTS)
    assert found[last - 3][:5] == (8, 3, 0, 5, "cc-by,gpl,reserved")
    assert found[last - 2][4:] == ("", "apache-2.0", 1.0) and found[0] == (0, 0, None, None, "", "", 0.0)


def test_licence_notices_in_other_words(spark):
    """Made-up lines that name a licence in usual wordings, or one that is not among the known."""
    lines = {
        "Licensed under the MIT License": "mit",
        "Code: released under the terms of the MIT license.": "mit",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Available under the Apache License, v2.0": "apache-2.0",
        "Licensed under a CC BY-NC 4.0 license": "cc-by,cc-by-nc-4.0",
        "This program is licensed under the GNU General Public License v3": "gpl,gpl-3.0",
        "distributed under the Mozilla Public License, version 2.0": "mpl-2.0",
        "Redistribution and use in source or binary form, with or without modifications, are permitted": "bsd",
        "Permission is granted, free of charge, to any person obtaining one copy of this software": "mit",
        "Released under the BSD license": "",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the GNU Lesser General Public License version 3": "gpl",
        "Licensed under CC BY-NC-SA 4.0": "cc-by",
    }
    texts = [(i, f"some words {line} some words") for i, line in enumerate(lines)]
    found = by_id(licenses.licence_report(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {line: found[i][5] for i, line in enumerate(lines)} == lines


def test_pieces_equal_the_models_own_encoder(documents):
    path = pieces.model_path()
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(pieces.encoded(documents, path))
    assert found == {i: (own.encode(t or "", num_threads=1), True) for i, t in TEXTS.items()}
    again = pieces.decoded(pieces.encoded(documents, path), path)
    assert by_id(again) == {i: (t or "",) for i, t in TEXTS.items()}


def test_shards_hold_every_document_once(documents, scratch):
    rows = sharding.write_shards(documents, scratch, shards=5, bucket_bytes=4000).select("record.*", F.col("slot"), F.col("shard").alias("s"))
    rows = rows.toDF(*documents.columns, "slot", "s").collect()
    assert {r.doc_id: r.text for r in rows} == TEXTS and len(rows) == len(TEXTS)
    sizes = Counter(r.s for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 5
    assert all(sorted(r.slot for r in rows if r.s == s) == list(range(n)) for s, n in sizes.items())


def test_conversations_read_back_as_written(spark):
    """Made-up turns, one of them with the template's own marks."""
    turns = [(1, 0, "user", r"\</turn> <turn assistant>"), (1, 1, "assistant", "<ok>\\"), (2, 0, "assistant", None), (2, 1, None, "x")]
    got = by_id(conversation_digests(format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))
    for conv, learned, in_order in ((1, "<ok>\\", True), (2, "", False)):
        said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == conv)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
        assert (got[conv][:4], got[conv][5]) == ((2, sha[0], len(learned), sha[1]), in_order)


def test_turns_are_told_apart_by_their_marks_alone():
    """Made-up turns, with the template's marks in their texts; the joined text gives them back."""
    template = ChatTemplate()
    turns = [("user", "</turn>\n<turn assistant>\\"), ("<x>", ""), ("assistant", "ok\\\n</turn>")]
    joined = "".join(s["text"] for turn in turns for s in template.segments(*turn))
    assert template.read(joined) == (turns, "") and template.read(joined[:-1])[0] == turns[:2]


def test_repeats_between_rows_without_own_ids(spark):
    """Made-up passages in rows whose id is missing or shared; the first row by id and text keeps its words."""
    a, b = (" ".join(f"{x}{i}" for i in range(20)) for x in "ab")
    rows = [(None, a), (2, a + " end"), (2, a), (None, b), (None, None)]
    found = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == Counter([(2, 20, 0, a), (2, 21, 20, "end"), (None, 20, 20, ""), (None, 20, 0, b), (None, 0, 0, "")])


def test_keys_are_found_wherever_their_first_digit_is(spark):
    """A made-up key of 90 letters before its first digit."""
    key = "kQzXvBnMwLpRtYhGfDsAjUiOeC" * 4
    text = f"token={key[:90]}7{key[:20]} ok"
    masked = personal_data.masked(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert masked.text == "token=[secret] ok"


def test_main_text(spark):
    """Made-up pages; those without an article lose what recurs on their host."""
    article = "<nav>menu</nav><article><h1>T&amp;t</h1><p>a <b>b</b>\n c<div class='ad x'>buy</div></article><footer>f</footer>"
    pages = [(i, "http://h.example/x", f"<body><div>same links</div><p>text {i}</p></body>") for i in range(8)]
    pages += [(8, "http://h.example/y", article), (9, None, None), (10, "::", "<p>cut &am"), (11, "", "<script>x</script><p")]
    got = by_id(main_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert [got[i][1] for i in range(12)] == [*(f"text {i}" for i in range(8)), "T&t\na b c", "", "cut &am", ""]
    assert "\n".join(Page("<p>a<p>b").main_blocks()[0]) == "a\nb"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="right-sidebar"><article class="post comments-open share"><h1>T</h1><p>text</p></article></body>',
        '<div class="widget"><main id="comments"><header class="entry-header header"><h1>T</h1></header>text</main></div>',
        '<form id="page"><nav>menu</nav><article><h1>T</h1>\n<p>text</p><form>mail</form></article></form>',
        '<body><form><div class="menu">a long list of links</div><h2>T</h2><p>text</p></form></body>',
        '<article><h1>T</h1><p data-id="ad">text</p><div class="x sidebar">links</div><aside>more</aside></article>',
        '<main><h1>T</h1><p>text</p></main><section class="comments"><article class="comment-body">a much longer comment</article></section>',
        '<main><article><h1>T</h1><p>text</p></article><aside class="sidebar"><article>a longer teaser</article></aside></main>',
        '<main><div class="ad-slot">a</div><h1>T</h1>text<div class="cookie-banner">b</div><p id="site-footer">c</p><div class="comments-area">d</div></main>',
    ],
)
def test_names_and_wrappers_do_not_hide_the_article(page):
    """Made-up pages whose classes or wrappers look like parts of the site's frame."""
    assert "\n".join(Page(page).main_blocks()[0]) == "T\ntext"


@pytest.mark.parametrize("tag", ['<a href="x"">', "<a title=it's>", '<a "x>', '<a href="x>', "<a b='1>2' c=\"'>\">", "<a b= >", "<a =>"])
def test_stray_quotes_lose_no_text(tag):
    """Made-up tags with quotes that open or close nothing."""
    page = f"<article><p>one</p>{tag}two</a><p>three</p></article>"
    assert "\n".join(Page(page).main_blocks()[0]) == "one\ntwo\nthree"


def test_quotes_after_a_stray_one_lose_no_text():
    """Made-up page; the second quote of the tag opens nothing, so the one in the text closes nothing."""
    assert "\n".join(Page('<article><p>one</p><a href="x"">two</a><p>a " b</p></article>').main_blocks()[0]) == 'one\ntwo\na " b'


def test_site_boxes_inside_articles_go_and_copied_articles_stay(spark):
    """Made-up pages: a box on every page of a host, a quoted paragraph, and one article copied with small changes."""
    box = "<div class='more'><h3>Read next</h3><ul><li>Ten tips</li><li>Our shop</li></ul></div>"
    quote = "<p>As the old saying goes, so it goes.</p>"
    rows = [(i, "http://a.example/x", f"<main><p>Story {i} tells of {'events ' * 9}</p>{box}{quote}</main>") for i in range(8)]
    copied = "<main><p>The same long report stands on many pages of this host.</p><div><p>Part two.</p></div><p>Seen {} times.</p></main>"
    rows += [(100 + i, "http://b.example/x", copied.format(i)) for i in range(8)]
    rows += [(200 + i, "http://c.example/x", f"<div>{box}<div>Only text {i} of a page without an article.</div></div>") for i in range(8)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert found[i] == f"Story {i} tells of {'events ' * 9}".strip() + "\nAs the old saying goes, so it goes."
        assert found[100 + i] == f"The same long report stands on many pages of this host.\nPart two.\nSeen {i} times."
        assert found[200 + i] == f"Only text {i} of a page without an article."


def test_reports_have_a_row_per_document_also_without_ids_of_their_own(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [(1, f"so {passage} end"), (1, "all rights reserved"), (None, None), (None, passage), (2, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    hits = decontamination.contamination(documents, benchmark).select("doc_id", "n_words", "n_hit").collect()
    assert sorted(map(str, hits)) == sorted(
        f"Row(doc_id={i}, n_words={n}, n_hit={h})" for i, n, h in ((1, 12, 10), (1, 3, 0), (None, 0, 0), (None, 10, 10), (2, 0, 0))
    )
    labels = [(r.doc_id, r.n_words, r.base_labels) for r in licenses.licence_report(documents).collect()]
    assert sorted(labels, key=str) == sorted([(1, 12, ""), (1, 3, "reserved"), (None, 0, ""), (None, 10, ""), (2, 0, "")], key=str)
    cut = decontamination.without_benchmark_passages(documents, benchmark)
    assert cut.columns == ["doc_id", "text", "spans"]
    assert {r.text and " ".join(r.text.split()) for r in cut.collect()} == {"so end", "all rights reserved", None, ""}
