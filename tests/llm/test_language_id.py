import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import language_id
from paddock.llm.language_id import (
    PROFILE_LENGTH, identify_languages, learn_profiles, out_of_place, run_languages, sequences)


def plain_sequences(text):
    found = Counter()
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        edged = f" {word} "
        found.update(edged[i:i + n] for n in (1, 2, 3) for i in range(len(edged) - n + 1))
    del found[" "]
    return found


def key(sequence):
    return sum(ord(c) << 21 * i for i, c in enumerate(reversed(sequence)))


@pytest.mark.parametrize("at_once", [1, 3, 7, 1 << 20])
def test_sequences(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", at_once)
    for text in (None, "", "12 _ !", "a", "Ab, 1b_b!", "Éa 日本 🙂 x", "the cat sat on the mat"):
        got = dict(zip(*(x.tolist() for x in sequences(text))))
        assert got == {key(s): n for s, n in plain_sequences(text).items()}


def test_profiles_count_all_texts(spark):
    rows = [("x", "abc abd"), ("x", "abc"), ("y", "zz"), (None, "qq"), ("x", None)]
    counts = plain_sequences("abc abd abc")
    want = sorted(map(key, counts), key=lambda k: (-{key(s): n for s, n in counts.items()}[k], k))[:PROFILE_LENGTH]
    profiles = learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles["x"].tolist() == want and set(profiles) == {"x", "y"}


def test_distance():
    assert out_of_place(np.array([5, 9, 7]), np.array([9, 5])) == 1 + 1 + PROFILE_LENGTH


def test_odd_rows(spark):
    texts = ["the cat and the hat", "der hund und die katze", None, "", "12 !? ² ½", "the " * 50_000, "THE AND"]
    rows = [(i, t, "en" if i % 2 == 0 else "de", 0.5) for i, t in enumerate(texts)] + [(None, "der und die", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    out = identify_languages(docs).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    assert {r.doc_id for r in out if r.lang_pred == "und"} == {2, 3, 4}
    assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in out)
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = run_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held)
