"""Search for licence notices in documents by diagonal voting.

Every run of a few words of every document is joined to the places where it
stands in the notice templates.  Place in document minus place in template is
the diagonal: the words of one copied notice all vote for the same one.
Neighbouring diagonals are merged, since an added or missing word moves the
rest of a notice by one.  A voted span counts when few of its words must be added,
removed or changed to give the template, and the licence's name is not one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carefold.llm.expressions import let, plain_words, same_words, window_text, word_windows
from carefold.llm.storage import report_per_row
from carefold.sources.tables import read_table

# Phrases that count wherever all their words stand in a row.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}

# Notices that may be copied with small changes.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2 0", "under the apache license 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by-nc-4.0": [
        "licensed under cc by nc 4 0",
        "licensed under a creative commons attribution noncommercial 4 0 international license",
    ],
    "gpl-3.0": [
        "licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
        " public license as published by the free software foundation either version 3 of the license",
    ],
    "mit": [
        "under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mpl-2.0": [
        "subject to the terms of the mozilla public license v 2 0",
        "under the mozilla public license version 2 0",
    ],
}

# What tells a licence from its neighbours: a notice that has it in its template must have it in the text.
NAMES = {
    "apache-2.0": r"\bapache (software )?(license )?(version |v )?v?2\b",
    "cc-by-nc-4.0": r"\b(by nc|attribution non ?commercial) v?4\b",
    "gpl-3.0": r"(?<!lesser |affero )\bgeneral public license .*\bv?3\b",
    "mit": r"\bmit license\b",
    "mpl-2.0": r"\bmozilla public license (version |v )?v?2\b",
}

NOTICE_GRAM = 3
PHRASE_GRAM = 2
DRIFT = 2  # words by which neighbouring diagonals may differ
LEAST_SHARE = 0.7  # of a notice's words that need no edit


def word_marks(words: Column) -> Column:
    """A text with one character for each word, chosen by its hash: an edited word is an edited character."""

    def mark(word: Column) -> Column:
        return F.decode(F.unhex(F.hex(0x3400 + F.pmod(F.xxhash64(word), F.lit(40_000)))), "UTF-16BE")

    return F.array_join(F.transform(words, mark), "")


def unedited_share(span: Column, notice: Column, n_words: Column) -> Column:
    """The share of a notice's ``n_words`` that need no edit, at the best place in ``span``; both by ``word_marks``."""
    starts, longer = range(1, 2 * DRIFT + 2), range(-DRIFT, DRIFT + 1)

    def edits(marks: Column) -> Column:
        return F.least(*[F.levenshtein(F.substr(marks, F.lit(i), n_words + k), notice) for i in starts for k in longer])

    return F.greatest(F.lit(0.0), 1 - let(span, edits) / n_words)


def template_grams(spark: SparkSession, phrases: dict = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """Each word gram of the templates with its place; as large as the templates, whatever the input."""
    rows = [(label, text, True) for label, texts in phrases.items() for text in texts]
    rows += [(label, text, False) for label, texts in notices.items() for text in texts]
    templates = spark.createDataFrame(rows, "label string, template string, exact boolean").withColumn(
        "words", plain_words(F.col("template"))
    )
    exact, loose = templates.where("exact"), templates.where("NOT exact")
    grams = word_windows(exact, [PHRASE_GRAM]).unionByName(word_windows(loose, [NOTICE_GRAM]))
    return grams.where("start >= 0").select(
        "label",
        "template",
        "exact",
        F.col("length").alias("known_length"),
        F.col("window_hash").alias("known_hash"),
        window_text().alias("window_words"),
        F.col("start").alias("template_start"),
        (F.size("words") - F.col("length") + 1).alias("template_grams"),
        F.size("words").alias("template_words"),
        word_marks(F.col("words")).alias("template_marks"),
    )


def licence_spans(documents: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """Places of licence notices: ``doc_id``, ``label``, ``exact``, ``start`` (word, from 0), ``score``.

    A phrase counts with all of its words in a row, a notice with ``LEAST_SHARE``
    of its words unedited and its licence's name; ``score`` is that share.  One more row
    per document, without a label, holds its ``n_words``.
    """
    windows = word_windows(
        documents.select("doc_id", plain_words(F.col("text")).alias("words")), [PHRASE_GRAM, NOTICE_GRAM]
    )
    same_gram = (
        (F.col("length") == F.col("known_length"))
        & (F.col("window_hash") == F.col("known_hash"))
        & same_words("window_words")
    )
    template = ["doc_id", "label", "template", "exact", "template_grams", "template_words", "template_marks"]
    diagonal = F.col("start") - F.col("template_start")
    first = F.greatest(F.lit(0), diagonal - DRIFT)
    around = F.array_join(F.slice("words", first + 1, F.col("template_words") + 2 * DRIFT), " ")
    by_label = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    name = F.coalesce(F.try_element_at(by_label, F.col("label")), F.lit(""))
    named = ~F.rlike("template", name) | F.rlike("span", name)
    unedited = unedited_share(word_marks(F.split("span", " ")), F.col("template_marks"), F.col("template_words"))
    votes = (
        windows.join(F.broadcast(template_grams(documents.sparkSession, phrases, notices)), same_gram, "left")
        .where(F.col("label").isNotNull() | (F.col("start") < 0))
        .select(
            *template,
            diagonal.alias("diagonal"),
            "template_start",
            F.when(~F.col("exact"), around).alias("span"),
            F.when(F.col("label").isNull(), F.size("words").cast("long")).alias("n_words"),
        )
        .groupBy(*template, "diagonal")
        .agg(F.size(F.collect_set("template_start")).alias("grams"), F.max("span").alias("span"), F.max("n_words").alias("n_words"))
        .withColumn("score", F.when(F.col("exact"), F.col("grams") / F.col("template_grams")).when(named, unedited))
        .where(F.col("label").isNull() | (F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)))
    )
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    return (
        votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(by_diagonal))
        .groupBy(*template, "run")
        .agg(
            F.min("diagonal").alias("start"),
            F.max("score").alias("score"),
            F.max("n_words").alias("n_words"),
        )
        .select("doc_id", "label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), "score", "n_words")
    )


def licence_report(documents: DataFrame, phrases: dict = PHRASES, notices: dict = NOTICES) -> DataFrame:
    """The licences named in each document, one row per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of the exact
    phrases, ``labels`` and ``score`` (the best span's, 0 for none) of notices too.
    A NULL or empty text has no words and no labels.
    """
    phrase = F.col("exact")

    def joined_labels(which):
        return F.array_join(F.sort_array(F.collect_set(which)), ",")

    def report(rows: DataFrame) -> DataFrame:
        return licence_spans(rows, phrases, notices).groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.count_if(phrase).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).alias("last_word"),
            joined_labels(F.when(phrase, F.col("label"))).alias("base_labels"),
            joined_labels(F.col("label")).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
        )

    return report_per_row(documents, report)


def documents_with_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence report of every document of ``tables``."""
    return licence_report(read_table(spark, tables, "documents"))
