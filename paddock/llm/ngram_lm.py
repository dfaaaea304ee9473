"""Score texts with a language model of up to three words held in a compact trie.

The trie has two levels: contexts of one or two words, and the words seen after each.  Both are
rising sequences of numbers stored by Elias-Fano: the upper bits as a bit
vector of gaps, the lower ones as they are.  A word's place in the second
level is its context's number followed by its own hash, so it is found by a
successor search within its context.  Smoothed probabilities lie beside it in
16 bits each.

Tasks build the trie in shards, each for a range of context hashes, as files
in the shared checkpoint folder; scoring tasks map those into memory, where
the operating system shares and drops pages as needed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import run_id, shared_folder

BEGIN, END = (xxhash.xxh64_intdigest(mark) for mark in (b"\r", b"\n"))  # white space is never in a word
DISCOUNT = 0.75
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # an odd number that spreads bits
TEXTS_AT_ONCE = 2000
STEP = 2.0 ** -11  # of a stored base-10 logarithm
SHARD_BYTES = 16 << 20


class EliasFano:
    """A rising sequence of distinct unsigned numbers in files that are mapped into memory."""

    def __init__(self, path: str):
        self.upper, self.zeros, self.lower = (np.load(f"{path}-{part}.npy", mmap_mode="r") for part in ("upper", "zeros", "lower"))
        self.shift = np.uint64(8 * self.lower.shape[1])

    @staticmethod
    def write(path: str, values: np.ndarray) -> None:
        bits = int(values[-1]).bit_length() - len(values).bit_length()
        width = min(7, max(0, -(-bits // 8)))
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        gaps = np.zeros(-(-(len(values) + int(high[-1]) + 2) // 64) * 64, bool)
        gaps[high + np.arange(len(values))] = True
        upper = np.packbits(gaps, bitorder="little").view("<u8")
        zeros = np.cumsum(64 - np.bitwise_count(upper).astype(np.int64)) - 64 + np.bitwise_count(upper)
        save(path, upper=upper, zeros=zeros, lower=values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])

    def before(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have smaller upper bits: those in front of the gap that ends the last smaller ones."""
        gap = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, gap, side="right") - 1
        free, left, bit = ~self.upper[word], gap - self.zeros[word], np.zeros(len(gap), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            part = free & np.uint64((1 << half) - 1)
            here = np.bitwise_count(part).astype(np.int64)
            beyond = left >= here
            left, bit = left - np.where(beyond, here, 0), bit + np.where(beyond, half, 0)
            free = np.where(beyond, free >> np.uint64(half), part)
        return np.where(high > 0, 64 * word + bit - gap, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each number, -1 for those not in the sequence: a search for its successor among equal upper bits."""
        high = (values >> self.shift).astype(np.int64)
        last = len(self.upper) * 64 - len(self.lower) - 1
        inside = high < last
        high = np.where(inside, high, 0)
        first, end = self.before(high), self.before(high + 1)
        stop, wanted = end, values & ((np.uint64(1) << self.shift) - np.uint64(1))
        while (open_ := first < end).any():
            middle = (first + end) // 2
            less = open_ & (self.low(middle) < wanted)
            first, end = np.where(less, middle + 1, first), np.where(open_ & ~less, middle, end)
        return np.where(inside & (first < stop) & (self.low(first) == wanted), first, -1)

    def low(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros((len(places), 8), np.uint8)
        found[:, :self.lower.shape[1]] = self.lower[np.minimum(places, len(self.lower) - 1)]
        return found.view("<u8")[:, 0]


def save(path: str, **arrays: np.ndarray) -> None:
    """Write arrays so that a repeated attempt of a task replaces whole files."""
    for name, array in arrays.items():
        own = f"{path}-{name}.{uuid.uuid4().hex}.tmp"
        with open(own, "wb") as f:
            np.save(f, array)
        os.replace(own, f"{path}-{name}.npy")


def stored(probability: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(probability) / STEP), 65535).astype(np.uint16)


def restored(logs: np.ndarray) -> np.ndarray:
    return 10.0 ** (-STEP * logs)


def hashes(text: str | None) -> list[int]:
    """A begin mark, the words' hashes and an end mark.  Only A-Z are lower-cased, only ASCII white space parts words."""
    return [BEGIN, *map(xxhash.xxh64_intdigest, (text or "").encode().lower().split()), END]


def single(tokens: np.ndarray) -> np.ndarray:
    """One-word contexts: even numbers."""
    return tokens & ~np.uint64(1)


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two-word contexts: odd numbers."""
    return first * PAIR_FACTOR + second | np.uint64(1)


def shard_of(contexts: np.ndarray, shards: int) -> np.ndarray:
    return ((contexts >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def summed(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    first = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])]))
    return contexts[first], words[first], np.add.reduceat(counts[order], first)


def count_followers(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of words after each context, packed into one row for each shard and part of a batch; words by the upper half of their hash."""
    for batch in (batch.slice(k, TEXTS_AT_ONCE) for batch in batches for k in range(0, len(batch), TEXTS_AT_ONCE)):
        texts = [np.array(hashes(t.as_py()), np.uint64) for t in batch["text"]]
        ends = np.full(len(texts), END, np.uint64)
        contexts = np.concatenate([single(np.concatenate([*(t[:-1] for t in texts), ends])), *(paired(t[:-2], t[1:-1]) for t in texts)])
        words = np.concatenate([*(t[1:] for t in texts), ends, *(t[2:] for t in texts)]) >> np.uint64(32)
        contexts, words, counts = summed(contexts, words.astype(np.uint32), np.ones(len(words), np.int64))
        shard = shard_of(contexts, shards)
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        full = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in full], pa.int32()), *(
                pa.array([column[rows].tobytes() for _, rows in full], pa.binary())
                for column in (contexts, words, counts.astype(np.uint32)))], ["shard", "contexts", "words", "counts"])


def build_shard(pairs: pa.Table, folder: str) -> pa.Table:
    """Write one shard's two levels; (shard, tokens, types) of it, not counting the begin mark."""
    shard = pairs["shard"][0].as_py()
    contexts, words, counts = summed(*(
        np.frombuffer(b"".join(pairs[name].to_pylist()), kind)
        for name, kind in (("contexts", np.uint64), ("words", np.uint32), ("counts", np.uint32))))
    start = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
    total, children = np.add.reduceat(counts.astype(np.int64), start), np.diff(start, append=len(contexts))
    number = np.repeat(np.arange(len(start), dtype=np.uint64), children)
    path = f"{folder}/{shard}"
    EliasFano.write(f"{path}-contexts", contexts[start])
    EliasFano.write(f"{path}-pairs", number << np.uint64(32) | words)
    save(path, totals=total.astype(np.uint32 if total.max() < 1 << 32 else np.uint64), unseen=stored(DISCOUNT * children / total),
         seen=stored((counts - DISCOUNT) / np.repeat(total, children)))
    real = (contexts[start] & np.uint64(1) == 0) & (contexts[start] != single(np.uint64(BEGIN)))
    return pa.table({"shard": pa.array([shard], pa.int32()), "tokens": [int(total[real].sum())], "types": [int(real.sum())]})


class Shard:
    def __init__(self, path: str):
        self.contexts, self.pairs = EliasFano(f"{path}-contexts"), EliasFano(f"{path}-pairs")
        self.totals, self.unseen, self.seen = (np.load(f"{path}-{n}.npy", mmap_mode="r") for n in ("totals", "unseen", "seen"))


open_shard = lru_cache(maxsize=1024)(lambda path: Shard(path))


def look_up(contexts: np.ndarray, words: np.ndarray, folder: str, shards: dict[int, tuple[int, int]], n_shards: int) -> tuple[np.ndarray, ...]:
    """For each context and the word after it: the context's count, the mass it sets free and the word's share.

    Texts repeat themselves, so each context, and each word after it, is searched for once.
    """
    contexts, which = np.unique(contexts, return_inverse=True)
    pairs, back = np.unique(which.astype(np.uint64) << np.uint64(32) | words >> np.uint64(32), return_inverse=True)
    of = (pairs >> np.uint64(32)).astype(np.int64)
    count, place, free, seen = np.zeros(len(contexts), np.int64), np.full(len(contexts), -1), np.ones(len(contexts)), np.zeros(len(pairs))
    shard = shard_of(contexts, n_shards)  # rises with the contexts, and so with the pairs
    for k in np.intersect1d(shard, list(shards)).tolist():
        level, at = open_shard(f"{folder}/{k}"), np.arange(*np.searchsorted(shard, (k, k + 1)))
        found = level.contexts.find(contexts[at])
        at, found = at[found >= 0], found[found >= 0]
        count[at], place[at], free[at] = level.totals[found], found, restored(level.unseen[found])
        own = np.arange(*np.searchsorted(shard[of], (k, k + 1)))
        own = own[place[of[own]] >= 0]
        pair = level.pairs.find(place[of[own]].astype(np.uint64) << np.uint64(32) | pairs[own] & np.uint64(0xFFFFFFFF))
        seen[own[pair >= 0]] = restored(level.seen[pair[pair >= 0]])
    return count[which], free[which], seen[back]


def score_texts(texts: list[str | None], folder: str, shards: dict[int, tuple[int, int]], n_shards: int) -> list[np.ndarray]:
    """Tokens, known tokens, base score and model score of each text; ``shards`` has (tokens, types) by number.

    A word's probability is its discounted share after the two words before it, plus the
    mass set free there times its share after one word, which in turn adds the mass set free
    times its base probability: its count plus one over all counts plus one
    for each type and one for all unknown words.
    """
    parts = [np.array(hashes(t), np.uint64) for t in texts]
    text, tokens = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
    count, free, seen = look_up(single(tokens), np.roll(tokens, -1), folder, shards, n_shards)
    base = (count + 1) / (sum(n for n, _ in shards.values()) + sum(v for _, v in shards.values()) + 1)
    scored = np.flatnonzero(tokens != BEGIN)
    model = seen[scored - 1] + free[scored - 1] * base[scored]
    deep = np.flatnonzero(tokens[scored - 1] != BEGIN)  # with two words or marks before them
    last = scored[deep]
    _, free, seen = look_up(paired(tokens[last - 2], tokens[last - 1]), tokens[last], folder, shards, n_shards)
    model[deep] = seen + free * model[deep]
    return [np.bincount(text[scored], weight, len(parts)) for weight in (
        np.ones(len(scored)), count[scored] > 0, np.log10(base[scored]), np.log10(model))]


def score_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Scores are base-10 logarithms of a text's probability; each text ends with
    an end mark, which counts as a token.  A seventh of the ids is held out
    and not learned from, nor are rows without an id.  NULL counts as empty.
    The checkpoint folder must be mounted as a file system on every machine.
    """
    spark = docs.sparkSession
    shared = urlparse(shared_folder(spark))
    if shared.scheme not in ("", "file"):
        raise ValueError(f"the model's files need a checkpoint folder that is mounted as a file system, not {shared.geturl()}")
    folder = f"{shared.path}/ngrams-{run_id()}"
    os.makedirs(folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(True))
    learned = docs.where(~held_out).select("text")
    n_shards = 1 + (learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    built = learned.mapInArrow(lambda batches: count_followers(batches, n_shards), "shard int, contexts binary, words binary, counts binary")
    sizes = built.groupBy("shard").applyInArrow(lambda pairs: build_shard(pairs, folder), "shard int, tokens long, types long")
    shards = {r["shard"]: (r["tokens"], r["types"]) for r in sizes.collect()}
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [[np.empty(0)] * 4] + [score_texts(batch[k:k + 1000].to_pylist(), folder, shards, n_shards)
                                          for k in range(0, len(batch), 1000)]
            yield pa.StructArray.from_arrays([
                pa.array(np.concatenate(column), kind, safe=False) if kind == pa.float64() else pa.array(np.concatenate(column).astype(np.int64))
                for column, kind in zip(zip(*found), kinds.values())], list(kinds))

    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("s")).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(sum(n for n, _ in shards.values())).cast("long").alias("train_tokens"),
        "s.base_score", "s.score")


def run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
