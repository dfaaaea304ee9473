"""Find documents that contain items of a benchmark.

The items form an inverted index of BM25 weights, and every passage of every
document is a query.  An item is retrieved when the passage has words worth at
least a given share of the item's whole weight.  Items stand in blocks, and
each word's list holds its greatest weight in each block: only blocks whose
greatest weights add up to enough are scored, so nearly all items are skipped
without losing any.  A retrieved item counts as a leak if the passage also has
it word for word in order for the most part: the item as a whole, so that a
changed word costs little, or its question and its answer apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\W_]+")
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
BLOCK_ITEMS = 8
SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
LEAST_HALF = 0.5  # of the word pairs of a question or answer: it is there at all
ITEMS_AT_ONCE = 100_000
LEAK_COLUMNS = {"doc_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64(), "question_overlap": pa.float64(),
                "answer_overlap": pa.float64()}
LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def overlap(part: Sequence[str], passage: Sequence[str], run_words: int = SHINGLE_WORDS) -> float:
    """The share of the part's runs of five words (or its only run, if shorter) that the passage has too."""
    length = min(run_words, len(part))
    runs, other = ({tuple(words[i:i + length]) for i in range(len(words) - length + 1)} for words in (part, passage))
    return len(runs & other) / len(runs)


def is_copied(item: Sequence[str], halves: Sequence[Sequence[str]], passage: Sequence[str]) -> bool:
    """Whether the passage has most runs of the whole item.  A half that repeats itself has few, so each must be there too."""
    return overlap(item, passage) >= LEAST_OVERLAP and all(overlap(half, passage, 2) >= LEAST_HALF for half in halves)


class Postings:
    """For each term a list of places with weights, in two flat arrays."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, n_terms: int, n_places: int):
        self.start = np.searchsorted(terms, np.arange(n_terms + 1))
        self.places, self.weights, self.n_places = places, weights, n_places

    def lists(self, terms: np.ndarray) -> np.ndarray:
        first, length = self.start[terms], self.start[terms + 1] - self.start[terms]
        return np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)

    def add_up(self, at: np.ndarray) -> np.ndarray:
        return np.bincount(self.places[at], self.weights[at], self.n_places)


@dataclass(frozen=True)
class Spread:
    """How a benchmark's words are spread over its items: what an item weighs depends on all of them."""
    items: int
    words: int
    items_with: Mapping[str, int]

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> Spread:
        items = [words for text in texts if (words := words_of(text))]
        return cls(len(items), sum(map(len, items)), Counter(w for words in items for w in set(words)))


def count_spread(benchmark: DataFrame) -> Spread:
    """The spread over all items, counted by Spark; the driver gets one row a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = Spread.of(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"word": [None, "", *part.items_with], "n": [part.items, part.words, *part.items_with.values()]})

    counts = dict(map(tuple, benchmark.select("text").mapInArrow(count, "word string, n long").groupBy("word").sum("n").collect()))
    return Spread(counts.pop(None, 0), counts.pop("", 0), counts)


class BenchmarkIndex:
    """Searches items by passage.  An item's weights add up to 1, so a score is the share of it that a passage has."""

    def __init__(self, items: Sequence[tuple[int, str]], whole: Spread | None = None):
        whole = whole or Spread.of(text for _, text in items)
        self.items = [(i, words) for i, text in items if (words := words_of(text))]
        counts = [Counter(words) for _, words in self.items]
        self.longest = max((len(words) for _, words in self.items), default=0)
        spread = whole.items_with
        self.terms = {word: k for k, word in enumerate({word for c in counts for word in c})}
        mean = whole.words / max(1, whole.items)
        rows = []
        for place, (own, (_, words)) in enumerate(zip(counts, self.items)):
            damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * len(words) / mean)
            weights = [np.log(1 + (whole.items - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (SATURATION + 1) / (n + damping)
                       for w, n in own.items()]
            rows += [(self.terms[w], place, x / sum(weights)) for w, x in zip(own, weights)]
        terms, places, weights = (np.array(c) for c in zip(*sorted(rows))) if rows else (np.empty(0, np.int64),) * 3
        self.exact = Postings(terms, places, weights, len(self.terms), len(self.items))
        lead = np.flatnonzero(np.diff(terms * len(self.items) + places // BLOCK_ITEMS, prepend=-1)) if rows else terms
        greatest = np.maximum.reduceat(weights, lead) if rows else weights
        self.blocks = Postings(terms[lead], places[lead] // BLOCK_ITEMS, greatest, len(self.terms), -(-len(self.items) // BLOCK_ITEMS))

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """(place, score) of every item of which the distinct ``terms`` have at least the share ``threshold``."""
        threshold -= 1e-9
        open_blocks = self.blocks.add_up(self.blocks.lists(terms)) >= threshold
        if not open_blocks.any():
            return []
        at = self.exact.lists(terms)
        scores = self.exact.add_up(at[open_blocks[self.exact.places[at] // BLOCK_ITEMS]])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold)]

    def leaks(self, text: str | None, threshold: float) -> dict[int, tuple[float, float, float]]:
        """Place of each leaked item: its score, and the shares of its question and answer that one passage has.

        Passages are twice as long as the longest item and overlap by half, so one holds any item whole.
        """
        words, found = words_of(text), {}
        ids = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        for start in range(0, max(1, len(words) - self.longest), self.longest or len(words) + 1):
            own = np.unique(ids[start:start + 2 * self.longest])
            hits = self.search(own[own >= 0], threshold)
            for place, score in hits:
                item, passage = self.items[place][1], words[start:start + 2 * self.longest]
                halves = item[:len(item) // 2], item[len(item) // 2:]
                question, answer = (overlap(half, passage) for half in halves)
                if min(question, answer) >= LEAST_OVERLAP or is_copied(item, halves, passage):
                    found[place] = max(found.get(place, (0.0,)), (score, question, answer))
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for every item of ``benchmark`` in a row of ``docs``.

    ``benchmark`` has (item_id, text): a question followed by its answer, the
    two taken to be halves.  It is searched for in parts of ``items_at_once``, so
    each index has a bounded size; scores don't depend on it.  Items without words are never found, nor is
    anything in NULL or empty texts; repeated rows and items are each reported.
    """
    found, whole = docs.sparkSession.createDataFrame([], LEAK_SCHEMA), count_spread(benchmark)
    for part in batched(benchmark.select("item_id", "text").toLocalIterator(), items_at_once):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part], whole))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), index.value.items[place][0], *shares) for doc, text in zip(batch["doc_id"], batch["text"])
                        for place, shares in index.value.leaks(text.as_py(), threshold).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(LEAK_COLUMNS.values())], list(LEAK_COLUMNS))

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, LEAK_SCHEMA))
    return found


def run_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
