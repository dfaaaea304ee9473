import os
import random

import pytest
from tokenizers import Tokenizer

from paddock.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [None, "", " ", "  ", "a", " a", "a  b", "a \n b", "it's  \t x", "x<|endoftext|> y <|endoftext|>", "a\x1c b\x1f", "é ü　ñ",
       "  x", "ab\r\n\r\ncd", "a" * 3000, "word " * 2000, "日本 語 z\x85q"]


def library_counts(texts):
    return [len(e) for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("batch_chars", [3, 50, 1 << 20])
def test_fragments_and_pieces_add_up_to_the_whole_text(monkeypatch, batch_chars):
    rng = random.Random(1)
    parts = ["a", "Word", "'s", " ", "  ", "\n", "\t", "\x1d", " ", ".", "12", "é", "<|endoftext|>", " ", "́", "\x85"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    monkeypatch.setattr(token_counts, "BATCH_CHARS", batch_chars)
    monkeypatch.setattr(token_counts, "REMEMBERED_FRAGMENTS", 500)
    monkeypatch.setattr(token_counts.pieces, "__defaults__", (batch_chars, token_counts.SAFE_CUT))
    counter = token_counts.counter_for(open(FILE, encoding="utf-8").read())
    totals = [0] * len(texts)
    for rows, batch in token_counts.balanced(texts):
        for row, n in zip(rows, counter.count(batch)):
            totals[row] += n
    assert totals == library_counts(texts)


def test_every_row_is_counted(spark):
    docs = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens long")
    out = token_counts.count_tokens(docs, FILE, 100).collect()
    assert sorted(tuple(r) for r in out) == sorted(
        (i // 2, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(ODD, library_counts(ODD))))
    assert token_counts.count_tokens(docs.limit(0), FILE).count() == 0


def test_whole_table_matches_the_library(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").collect()
    want = dict(zip((r.doc_id for r in rows), library_counts([r.text for r in rows])))
    assert {r.doc_id: r.n_tokens for r in token_counts.run_token_counts(spark, tiny).collect()} == want
