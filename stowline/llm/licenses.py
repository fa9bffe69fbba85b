"""Licence notices inside texts, found by votes of word pairs.

Every pair of neighbouring words in a text is joined to the pairs of known notices, which
are a table: openings of well-known ones, or whole notices of your own, for which longer
runs of words than pairs can be chosen.
A match says where the notice would have to begin (its diagonal). Matches of one
notice are grouped by diagonal; neighbouring diagonals are merged, because a word
put in or left out shifts the rest; and the span is accepted if enough of the
notice's pairs stand in it. The short phrases that name a licence must match whole,
on one diagonal.

Everything is DataFrame expressions. A text is known by its digest, so copies are
scanned alike and each row gets its own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.llm.stored import stored

#: Names that count wherever their words stand consecutively: label and words.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: Openings of well-known licence notices: label and words.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "this work is licensed under a creative commons attribution"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: Share of a notice's word pairs that must stand in its span.
ENOUGH = 0.7
#: Words put in or left out in one place that a span bridges.
GAP = 3
#: Runs of words in notices that are sent whole to every task; more are shuffled.
MOST_SENT = 500_000
#: Separators: ASCII characters other than letters and digits.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

RESULT = ("n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _words() -> Column:
    return F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), NO_WORD), lambda w: w != "")


def well_known_notices(spark: SparkSession) -> DataFrame:
    """``label`` and ``text`` of the openings in ``NOTICES``."""
    return spark.createDataFrame(NOTICES, "label string, text string")


def _templates(notices: DataFrame, run: int) -> DataFrame:
    """One row for each run of words in each phrase and notice."""
    phrases = notices.sparkSession.createDataFrame(PHRASES, "label string, text string").withColumn("phrase", F.lit(True))
    both = phrases.unionByName(notices.select("label", "text", F.lit(False).alias("phrase"))).distinct()
    size = F.when(F.col("phrase"), 2).otherwise(run)
    words = both.select(F.xxhash64("phrase", "label", "text").alias("template"), "label", "phrase", _words().alias("words"))
    placed = words.select("template", "label", "phrase", (F.size("words") - size + 1).alias("pairs"), "words", F.posexplode("words").alias("at", "word"))
    pair = F.when(F.col("phrase"), _run("at", 2)).otherwise(_run("at", run))
    rows = placed.where("at < pairs").select("template", "label", "phrase", "pairs", "at", pair.alias("pair")).withColumn("hash", F.xxhash64("pair"))
    rows = stored(rows, "licence-templates")
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def _run(place: str, run: int) -> Column:
    """The ``run`` words from ``place`` on, in lower case."""
    return F.lower(F.concat_ws(" ", "word", *(F.get("words", F.col(place) + i) for i in range(1, run))))


def licence_findings(docs: DataFrame, notices: DataFrame | None = None, run: int = 2) -> DataFrame:
    """Each distinct text's accepted spans: ``content``, ``label``, ``phrase``, ``start``, ``stop`` (words) and ``score``.

    ``notices`` has ``label`` and ``text``, those of fewer than ``run`` words aside: that many
    words of a notice vote together. Phrases always go by pairs.
    """
    notices = well_known_notices(docs.sparkSession) if notices is None else notices
    words = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"), _words().alias("words"))
    placed = words.select("content", "words", F.posexplode("words").alias("place", "word"))
    found = _run("place", 2) if run == 2 else F.explode(F.array_distinct(F.array(_run("place", 2), _run("place", run))))
    pairs = placed.select("content", "place", found.alias("found"))
    votes = (pairs.join(_templates(notices, run), (F.xxhash64("found") == F.col("hash")) & (F.col("found") == F.col("pair")))
             .select("content", "template", "label", "phrase", "pairs", "at", "place").distinct()
             .withColumn("diagonal", F.col("place") - F.col("at")))
    votes = stored(votes, "licence-votes")  # few rows, counted in two ways
    whole = (votes.where("phrase").groupBy("content", "template", "label", "pairs", "diagonal").agg(F.count("*").alias("n"))
             .where("n = pairs").select("content", "label", F.lit(True).alias("phrase"), F.col("diagonal").alias("start"),
                                        (F.col("diagonal") + F.col("pairs") + 1).alias("stop"), F.lit(1.0).alias("score")))
    # One row a diagonal, then runs of diagonals that lie close together.
    diagonals = (votes.where("not phrase").groupBy("content", "template", "label", "pairs", "diagonal")
                 .agg(F.collect_set("at").alias("ats"), F.min("place").alias("start"), F.max("place").alias("stop")))
    order = Window.partitionBy("content", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > GAP, F.lit(True))
    runs = diagonals.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(order))
    found = (runs.groupBy("content", "template", "label", "pairs", "run")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("n"), F.min("start").alias("start"), F.max("stop").alias("stop"))
             .withColumn("score", F.col("n") / F.col("pairs")).where(F.col("score") >= ENOUGH))
    return whole.unionByName(found.select("content", "label", F.lit(False).alias("phrase"), "start", (F.col("stop") + run).alias("stop"), "score"))


def scan_licences(docs: DataFrame, notices: DataFrame | None = None, run: int = 2) -> DataFrame:
    """``doc_id``, ``n_words`` and what ``licence_findings`` says of the text, for every row.

    ``n_base`` counts the phrases' places, ``first_word`` and ``last_word`` are the
    smallest and largest of them (NULL if none), ``base_labels`` and ``labels`` (notices
    included) are sorted and joined by commas, ``score`` is the best span's share of
    matched pairs. NULL and empty texts have no words and no findings.
    """
    base = F.col("phrase")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    by_text = licence_findings(docs, notices, run).groupBy("content").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("score").alias("score"))
    rows = docs.select("doc_id", F.size(_words()).cast("long").alias("n_words"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return rows.join(by_text, "content", "left").na.fill(none).select("doc_id", "n_words", *(F.col(c).cast("long") if c.endswith("word") else F.col(c) for c in RESULT))
