"""Quality rules for documents: plain counts, then divergence from the language's usual text.

Every document's mix of character classes and its mix of common words are
compared with fixed references for its language by Jensen-Shannon distance, so a
verdict never depends on which other documents are there.  Text made of symbols, capitals or lists strays far from either
mix; ordinary prose stays close whatever it is about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.llm.expressions import covered_words, let, spaced_words
from carefold.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_DISTANCE = 0.42  # of characters and words together

SYMBOLS = r"[#*$%&|<>]"

# Other character classes by pattern; what is in none counts as ordinary letters and spaces.
CHARACTER_CLASSES = {
    "capitals": r"[A-Z]",
    "marks": r"[.,;:!?'\"()\-]",
    "digits and signs": r"[0-9=+/\\\[\]{}@^_~`]",
}

# The most common words of each language; a language not listed, or none, is judged by its characters alone.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it was on are as with be by at this from",
    "es": "de la que el en y a los se del las un por con no una su para es lo",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}

# Usual shares in prose: the median over distinct documents of fifty words or more. Symbols, then the
# character classes above, and each of the common words; what is left of 1 is the rest.
USUAL_CHARACTERS = {
    "de": (0.0, 0.0122, 0.0215, 0.0),
    "en": (0.0, 0.0139, 0.0237, 0.0),
    "es": (0.0, 0.0120, 0.0229, 0.0),
    "fr": (0.0, 0.0104, 0.0238, 0.0),
}
USUAL_COMMON = {
    "de": (
        0.0481, 0.0243, 0.0196, 0.0144, 0.0122, 0.0097, 0.0079, 0.0076, 0.0061, 0.0060,
        0.0050, 0.0048, 0.0047, 0.0037, 0.0037, 0.0032, 0.0029, 0.0029, 0.0030, 0.0021,
    ),
    "en": (
        0.0484, 0.0248, 0.0200, 0.0147, 0.0098, 0.0117, 0.0085, 0.0076, 0.0059, 0.0062,
        0.0053, 0.0050, 0.0032, 0.0038, 0.0043, 0.0035, 0.0031, 0.0028, 0.0029, 0.0021,
    ),
    "es": (
        0.0492, 0.0246, 0.0187, 0.0134, 0.0116, 0.0096, 0.0000, 0.0083, 0.0069, 0.0056,
        0.0063, 0.0051, 0.0050, 0.0046, 0.0036, 0.0036, 0.0030, 0.0032, 0.0026, 0.0016,
    ),
    "fr": (
        0.0487, 0.0258, 0.0189, 0.0136, 0.0115, 0.0102, 0.0088, 0.0078, 0.0064, 0.0057,
        0.0052, 0.0045, 0.0047, 0.0037, 0.0037, 0.0028, 0.0030, 0.0027, 0.0027, 0.0021,
    ),
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word run that the text holds twice or more."""

    def places(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("start"))))
        again = let(
            ordered,
            lambda xs: F.filter(
                xs, lambda x, i: (x["run"] == F.get(xs, i - 1)["run"]) | (x["run"] == F.get(xs, i + 1)["run"])
            ),
        )
        return F.transform(again, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("length")))

    runs = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1,
        F.greatest(F.lit(0), F.size(words) - 2),
    )
    return let(
        runs,
        lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered_words(places(r))),
    )


def measures(text: Column, language: Column) -> Column:
    """All that the rules look at, from one pass over a text; NULL is an empty text.

    ``n_dup_lines`` are lines holding a word that equal an earlier line,
    ``n_repeat_words`` the words in any three-word run found twice or more,
    ``characters`` the characters by class and ``common`` the occurrences of each
    of the language's common words, with the rest last in both.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    classes = [F.regexp_count(text, F.lit(p)) for p in (SYMBOLS, *CHARACTER_CLASSES.values())]
    every_common_word = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    by_language = F.create_map(*[F.lit(x) for pair in COMMON_WORDS.items() for x in pair])
    common = F.split(F.coalesce(F.try_element_at(by_language, language), F.lit("")), " ")

    def occurrences(words: Column) -> Column:
        return let(
            F.filter(words, lambda w: w.isin(every_common_word)),
            lambda found: F.transform(common, lambda c: F.size(found) - F.size(F.array_remove(found, c))),
        )

    return let(
        spaced_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            with_rest(F.array(*classes), F.char_length(text)).alias("characters"),
            with_rest(occurrences(words), F.size(words)).alias("common"),
        ),
    )


def with_rest(counts: Column, total: Column) -> Column:
    """A histogram with what its bins leave of ``total`` in one more bin."""
    return let(counts, lambda c: F.concat(c, F.array(total - F.aggregate(c, F.lit(0), lambda a, x: a + x))))


def jensen_shannon_distance(a: Column, b: Column) -> Column:
    """Between two mixes (shares of the same bins): 0 if they are the same, 1 with nothing in common."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    parts = F.zip_with(a, b, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda x, y: x + y)))


def shares(counts: Column) -> Column:
    """A histogram's bins as shares of its total; all 0 for an empty one."""
    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return let(total, lambda n: F.transform(counts, lambda c: F.when(n > 0, c / n).otherwise(F.lit(0.0))))


def usual_mix(language: Column, references: dict[str, tuple], other: tuple) -> Column:
    """The reference of a language with its rest as last bin; ``other`` for a language without one."""

    def mix(reference: tuple) -> Column:
        return F.array(*[F.lit(float(x)) for x in (*reference, 1 - sum(reference))])

    by_language = F.create_map(*[x for name, reference in references.items() for x in (F.lit(name), mix(reference))])
    return F.coalesce(F.try_element_at(by_language, language), mix(other))


def judgement(text: Column, language: Column, min_words: int = MIN_WORDS) -> Column:
    """The counts, distance and verdict of one text, as a struct; see ``quality_report``."""
    any_language = tuple(sum(x) / len(USUAL_CHARACTERS) for x in zip(*USUAL_CHARACTERS.values()))
    usual_characters = usual_mix(language, USUAL_CHARACTERS, any_language)
    usual_common = usual_mix(language, USUAL_COMMON, (0.0,))

    def judged(m: Column) -> Column:
        distance = jensen_shannon_distance(shares(m["characters"]), usual_characters) + jensen_shannon_distance(
            shares(m["common"]), usual_common
        )
        failed = (m["n_words"] < min_words) | (m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])
        return let(
            F.struct(failed.alias("failed"), distance.alias("distance")),
            lambda v: F.struct(
                m["n_words"].alias("n_words"),
                m["word_chars"].alias("word_chars"),
                F.get(m["characters"], F.lit(0)).cast("long").alias("n_symbols"),
                m["n_dup_lines"].alias("n_dup_lines"),
                m["n_repeat_words"].alias("n_repeat_words"),
                v["failed"].alias("base_failed"),
                (~v["failed"] & (v["distance"] <= MAX_DISTANCE)).alias("kept"),
                v["distance"].alias("distance"),
            ),
        )

    return let(measures(text, language), judged)


def quality_report(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The counts, distance and verdict of each document, one row per document.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with more
    than half of their words in repeated runs.  Of the others those are kept whose
    characters and common words together stray no further than ``MAX_DISTANCE``
    from their language's usual mix.
    """
    judged = judgement(F.col("text"), F.col("lang"), min_words)
    return documents.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns as they were; each row is judged by its own text."""
    return documents.where(judgement(F.col("text"), F.col("lang"))["kept"])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality report of every document of ``tables``."""
    return quality_report(read_table(spark, tables, "documents"))
