"""Tell a text's language by ranking its letter sequences.

A language's profile is the list of its most frequent letter sequences, most
frequent first.  A text gets such a list too, and the language whose profile
has the text's sequences least out of place is its language.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OTHER_THAN_LETTERS = re.compile(r"[\W\d_]+")  # but for number signs such as ² and ½
SPACE = ord(" ")
PROFILE_LENGTH = 400
CHARACTERS_AT_ONCE = 1 << 20
UNDETERMINED = "und"


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64)


def sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """All one- to three-character sequences within a text's words, each word edged with spaces, and their counts.

    A sequence is one number, 21 bits a character.
    """
    letters = OTHER_THAN_LETTERS.sub(" ", (text or "").lower()).strip()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    joined = f" {letters} " if any(map(str.isalpha, letters)) else ""
    for start in range(0, len(joined), CHARACTERS_AT_ONCE):
        part = joined[start:start + CHARACTERS_AT_ONCE + 2]
        one = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.int64)
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        one = one[:CHARACTERS_AT_ONCE]
        found.append(np.unique(np.concatenate([
            one[one != SPACE], two[:CHARACTERS_AT_ONCE], three[(three >> 21 & 0x1FFFFF) != SPACE]]), return_counts=True))
    return found[-1] if len(found) <= 2 else summed(*map(np.concatenate, zip(*found)))


def ranked(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent sequences; of equally frequent ones the smaller number comes first."""
    return keys[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"], batch["text"]):
            texts[lang.as_py()].append(text.as_py() or "")
        for lang, own in texts.items():
            keys, counts = sequences(" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "sequence", "n"])


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Each language's most frequent sequences, most frequent first, from all rows of ``docs`` (lang, text).

    Rows without a language are left out.  The driver gets ``PROFILE_LENGTH`` rows a language.
    """
    counted = docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(
        count_by_language, "lang string, sequence long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    top = counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n")).withColumn("place", place).where(
        F.col("place") <= PROFILE_LENGTH)
    rows = sorted(map(tuple, top.select("lang", "place", "sequence").collect()))
    return {lang: np.array([r[2] for r in own]) for lang, own in groupby(rows, itemgetter(0))}


def out_of_place(own: np.ndarray, profile: np.ndarray) -> int:
    """Summed distance of each sequence's rank to its rank in the profile, or the profile's full length if it lacks it."""
    order = np.argsort(profile)
    at = order[np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)]
    return int(np.where(profile[at] == own, np.abs(at - np.arange(len(own))), PROFILE_LENGTH).sum())


def nearest(text: str | None, profiles: dict[str, np.ndarray]) -> tuple[str, float]:
    """The language with the least out-of-place distance, and 1 minus that distance's share of the greatest one.

    Of equally near languages the first in the alphabet is taken.
    """
    own = ranked(*sequences(text))
    if not len(own) or not profiles:
        return UNDETERMINED, 0.0
    distance, lang = min((out_of_place(own, profile), lang) for lang, profile in profiles.items())
    return lang, 1 - distance / (len(own) * PROFILE_LENGTH)


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    A quarter of the ids is held out: profiles are learned from the other
    rows that have a language.  NULL texts and texts without a letter are
    ``und`` with score 0, and so is every text if there is nothing to learn
    from.  Rows with a NULL id are predicted but not learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [nearest(t.as_py(), profiles) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*")


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
