"""Count the tokens of whole texts without keeping the tokens.

Tokenizing is the slow part, and natural text repeats its words.  A byte-level
tokenizer never joins a word to the white space after it, so a text may be cut
before white space without changing its tokens.  Each distinct fragment is
encoded once, in batches of about equal bytes, and a text's count is the sum
over its fragments.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode white space.  Python's \s also has the separators 1C-1F, which tokenizers treat as symbols.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
FRAGMENT = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")
SAFE_CUT = re.compile(f"(?<={OTHER})(?={SPACE})")

BATCH_CHARS = 1 << 20
REMEMBERED_FRAGMENTS = 1 << 20


def pieces(text: str, length: int = BATCH_CHARS, safe_cut: re.Pattern = SAFE_CUT) -> Iterator[str]:
    """The text in pieces of about ``length`` characters, each cut at the first safe place after that."""
    start = 0
    while len(text) - start > length and (cut := safe_cut.search(text, start + length)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class FragmentCounter:
    """Counts tokens by fragment and remembers the counts of fragments seen, up to a fixed number."""

    def __init__(self, encode_lengths: Callable[[list[str]], list[int]]):
        self.encode_lengths = encode_lengths
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        fragments = [FRAGMENT.findall(t) for t in texts]
        new = list(set().union(*fragments).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_FRAGMENTS:
            self.known = {}
            new = list(set().union(*fragments))
        self.known.update(zip(new, self.encode_lengths(new)))
        return [sum(map(self.known.__getitem__, f)) for f in fragments]


@lru_cache(maxsize=1)
def counter_for(tokenizer_json: str) -> FragmentCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return FragmentCounter(lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def balanced(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of (row numbers, pieces) with about ``BATCH_CHARS`` characters each."""
    rows, batch, chars = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or ""):
            rows.append(row)
            batch.append(piece)
            chars += len(piece)
            if chars >= BATCH_CHARS:
                yield rows, batch
                rows, batch, chars = [], [], 0
    if rows:
        yield rows, batch


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text as the tokenizer's own encoding gives them, without added special tokens.

    Special strings inside a text count as the tokenizer reads them by
    default.  NULL counts as an empty text.  The tokenizer is a byte-level
    one, whose words begin with their white space; its file is read here and
    travels with the function.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = counter_for(tokenizer_json)
        for texts in batches:
            totals = [0] * len(texts)
            for rows, batch in balanced(texts.to_pylist()):
                for row, n in zip(rows, counter.count(batch)):
                    totals[row] += n
            yield pa.array(totals, pa.int64())

    return lengths(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
