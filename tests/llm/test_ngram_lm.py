import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paddock.llm.ngram_lm import DISCOUNT, STEP, EliasFano, run_scores, score_documents


@pytest.mark.parametrize("top,n", [(1, 1), (5, 5), (300, 40), (1 << 20, 5000), (1 << 63, 3000), (1 << 40, 1)])
def test_elias_fano_finds_what_it_holds(tmp_path, top, n):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, np.uint64))
    EliasFano.write(str(tmp_path / "x"), values)
    level = EliasFano(str(tmp_path / "x"))
    assert (level.find(values) == np.arange(len(values))).all()
    other = np.concatenate([rng.integers(0, top, 2000, np.uint64), values + np.uint64(1), np.array([0, 2 ** 64 - 1], np.uint64)])
    at = np.minimum(np.searchsorted(values, other), len(values) - 1)
    assert (level.find(other) == np.where(values[at] == other, at, -1)).all()


def plain_scores(rows):
    """The model spelled out over dictionaries."""
    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    held = [i is None or zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    learned = [tokens(t) for (_, t), h in zip(rows, held) if not h]
    count = Counter(w for t in learned for w in t)
    seen = Counter(((a,), b) for t in learned for a, b in zip(["\r", *t], t)) + Counter(((a, b), c) for t in learned for a, b, c in zip(["\r", *t], t, t[1:]))
    total, kinds = Counter(), Counter()
    for (context, _), n in seen.items():
        total[context] += n
        kinds[context] += 1
    n = sum(count.values())
    for (i, text), h in zip(rows, held):
        own, base, score = tokens(text), 0.0, 0.0
        for k, word in enumerate(own):
            p = (count[word] + 1) / (n + len(count) + 1)
            base += math.log10(p)
            before = ["\r", *own][:k + 1]
            for context in (tuple(before[-1:]), tuple(before[-2:]) if k else None):
                if total[context]:
                    p = max(0, seen[context, word] - DISCOUNT) / total[context] + DISCOUNT * kinds[context] / total[context] * p
            score += math.log10(p)
        yield i, h, len(own), sum(count[w] > 0 for w in own), n, base, score


def compare(got, want):
    key = lambda r: (str(r[0]), *r[2:4], r[5])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and a[6] == pytest.approx(b[6], abs=1e-6 + STEP * a[2])  # half a step for each part


@pytest.mark.parametrize("shard_bytes", [64, 1 << 24])
def test_odd_rows(spark, shard_bytes):
    texts = [None, "", " \t", "a", "A b a b c", "the cat sat on the mat", "The cat\nsat on\xa0the hat", "é É", "w " * 50_000, "the the the"]
    rows = [(i, texts[i % 10]) for i in range(40)] + [(None, "a cat only here"), (5, "the cat sat on the mat")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    compare(score_documents(docs, shard_bytes).collect(), plain_scores(rows))
    nothing = docs.where("doc_id IS NULL")
    assert [(r.n_known, r.train_tokens, r.score) for r in score_documents(nothing).collect()] == [(0, 0, 0.0)]
    assert score_documents(docs.limit(0)).count() == 0


def test_whole_table(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    got = run_scores(spark, tiny).collect()
    compare(got, plain_scores(rows))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
