"""Find licence names and notices in texts.

A notice is a sequence of words with a key phrase that must stand whole; of the other words some may
differ.  The index holds, for every word of the notices, where it stands in each.  A
text's words that occur in the index are kept with their places.  The two rarest words of a notice's key
phrase, rare as measured over all texts, are looked up first.  Where both stand as far apart as in the
notice, the other words' postings are laid beside them, the key phrase is verified and the share
of the notice that is there is weighed by rarity.

So a common word such as "mit", German for "with", costs next to nothing: "license" must stand beside it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_SHARE = 0.6
LOOKED_UP = 2
SHORT_WORD = 3


@dataclass(frozen=True)
class Notice:
    """A licence's wording; ``key`` is the part that must stand whole, the wording itself unless given."""
    label: str
    wording: str
    key: str = ""

    @property
    def words(self) -> list[tuple[str, int, bool]]:
        """(word, place, belongs to the key) of the words worth an entry: short ones only in the key."""
        words, key = self.wording.split(), (self.key or self.wording).split()
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        found = [(w, i, first <= i < first + len(key)) for i, w in enumerate(words)]
        return [(w, i, in_key) for w, i, in_key in found if in_key or len(w) > SHORT_WORD]


NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

# Names with a version or variant, and how the licences' own notices begin.
NOTICES = (
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution"),
    Notice("mpl", "mozilla public license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation", "gnu general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files", "hereby granted free"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met", "binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted", "hereby granted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released"),
)


def postings(notices: Sequence[Notice], texts: int, texts_with: Mapping[str, int]) -> list[tuple]:
    """The index: (notice, word, place, in key, looked up first, share of the notice's weight)."""
    rows = []
    for number, notice in enumerate(notices):
        weight = {w: math.log((texts + 1) / (texts_with.get(w, 0) + 0.5)) for w, _, _ in notice.words}
        total = sum(weight[w] for w, _, _ in notice.words)
        key = sorted((place for _, place, in_key in notice.words if in_key), key=lambda p: (-weight[notice.wording.split()[p]], p))
        rows += [(number, w, place, in_key, place in key[:LOOKED_UP], weight[w] / total) for w, place, in_key in notice.words]
    return rows


def scan_licenses(docs: DataFrame, names: Sequence[Notice] = NAMES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text).

    Columns: ``doc_id``; ``n_words``; ``n_base``, how often one of ``names`` stands in the text; ``first_word`` and
    ``last_word``, where the first and last of these begin (NULL if there are none); ``base_labels``, their
    labels; ``labels``, those and the labels of ``notices``; ``score``, the greatest share of a wording
    found, 0 without one.  Words are letters and digits, A-Z lower-cased.  NULL texts count as empty.
    Repeated rows and NULL ids are answered like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    every = [*names, *notices]
    known = sorted({w for notice in every for w, _, _ in notice.words})
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    worded = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    hits = F.transform("words", lambda word, i: F.when(word.isin(known), F.struct(word.alias("word"), i.alias("at"))))
    texts = worded.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                          F.filter(hits, lambda hit: hit.isNotNull()).alias("hits")).checkpoint()

    counts = texts.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    index = postings(every, texts.count(), {r[0]: r[1] for r in counts.collect()})  # as many rows as the notices have words
    index = spark.createDataFrame(index, "notice int, word string, place int, in_key boolean, first boolean, share double")
    places = texts.select("row", F.inline("hits"))
    spot = ["row", "notice", "start"]
    laid = places.join(index, "word").withColumn("start", F.col("at") - F.col("place"))

    needed = [(n, min(LOOKED_UP, keys), keys, notice.label, n < len(names)) for n, notice in enumerate(every)
              for keys in [sum(in_key for _, _, in_key in notice.words)]]
    needed = spark.createDataFrame(needed, "notice int, look_ups int, keys int, label string, is_name boolean")
    candidates = laid.where("first").groupBy(*spot).count().join(needed, "notice").where(F.col("count") == F.col("look_ups"))
    found = laid.join(candidates.select(*spot), spot, "left_semi").groupBy(*spot).agg(
        F.sum("share").alias("share"), F.count_if("in_key").alias("in_key")).join(needed, "notice").where(
        (F.col("in_key") == F.col("keys")) & (F.col("share") >= LEAST_SHARE))

    name = lambda column: F.when(F.col("is_name"), F.col(column))
    listed = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    summary = found.groupBy("row").agg(
        F.count_if("is_name").alias("n_base"), F.min(name("start")).cast("long").alias("first_word"),
        F.max(name("start")).cast("long").alias("last_word"), listed(name("label")).alias("base_labels"),
        listed("label").alias("labels"), F.least(F.max("share"), F.lit(1.0)).alias("score"))
    return texts.select("row", "doc_id", "n_words").join(summary, "row", "left").drop("row").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
