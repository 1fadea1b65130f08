"""Small building blocks shared by the corpus operators, all built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_ALPHANUMERIC_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def spaced_words(text: Column) -> Column:
    """The words of a text between ASCII white space, unchanged; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case.

    ``lower`` is many times faster than ``translate`` and does the same where
    every character is ASCII, that is, takes one byte.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; none for NULL."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC), "")


def word_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every run of as many consecutive words as one of ``lengths`` says, one row each.

    ``texts`` has a column ``words``; its other columns are kept.  Added are
    ``start`` (words from 0), ``length`` and ``window_hash``.  One more row per
    text, with ``start`` -1 and no hash, stands for the text itself, so that a
    left join on the hash still knows the texts without a match.  The words stay
    at hand for ``same_words`` but are not copied unless a later step asks.
    """
    last = F.greatest(F.lit(-1), F.size("words") - min(lengths))
    sized = texts.withColumn("start", F.explode(F.sequence(F.lit(-1), last)))
    if len(lengths) == 1:
        sized = sized.withColumn("length", F.lit(lengths[0]))
    else:
        every = F.array(*[F.lit(k) for k in sorted(lengths)])
        sized = sized.withColumn("length", F.explode(F.when(F.col("start") < 0, F.array(F.lit(0))).otherwise(every)))
        sized = sized.where(F.col("start") + F.col("length") <= F.size("words"))
    window = F.xxhash64(F.slice("words", F.greatest(F.lit(1), F.col("start") + 1), F.col("length")))
    return sized.withColumn("window_hash", F.when(F.col("start") >= 0, window))


def window_text() -> Column:
    """The words of a row of ``word_windows``, each followed by one space."""
    first = F.greatest(F.lit(1), F.col("start") + 1)
    return F.concat(F.array_join(F.slice("words", first, F.col("length")), " "), F.lit(" "))


def same_words(other_text: str) -> Column:
    """Whether a window's words are those in ``other_text``, made by ``window_text``.

    Windows of as many words are equal when one begins with the other.  Said
    this way the planner joins on the hash alone and compares words only for hits.
    """
    return F.startswith(window_text(), F.col(other_text))


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the ``spans`` (array of struct<start, length>)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(F.sort_array(spans), start, add)["n"]
