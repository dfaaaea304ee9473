import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from paddock.llm.sentencepiece_codec import (
    TEXTS_AT_ONCE, Codec, encode_documents, read_model, round_trip, run_round_trip, small_batches)

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = ["a", "the", "ing", " ", " ", "  ", "   ", "\n", "\t", "é", "日本", "梦", "🙂", "\x00", "!!", "$$$", "ly", "Straße", "12", "́"]
ODD = [None, "", " ", "     ", "a", " a", "a  ", "\n\n", "🙂🙂 x", "it's  \t x", "x" * 5000, "word and " * 30_000]


def odd_texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(n)]


def ids(codec, text):
    return memoryview(codec.encode(text)).cast("i").tolist() if text else []


def unigram_model(byte_fallback):
    """A small unigram model with made-up scores, written down here rather than trained."""
    model = sentencepiece_model_pb2.ModelProto.FromString(read_model(FILE))
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = byte_fallback
    kept = [p for p in model.pieces if p.type != 6 or byte_fallback][:5000]
    rng = random.Random(9)
    del model.pieces[:]
    model.pieces.extend(kept)
    for p in model.pieces:
        if p.type == 1:
            p.score = -rng.uniform(3, 12)
    for piece in "abcdeghilnorstuy▁":
        if piece not in {p.piece for p in model.pieces}:
            model.pieces.add(piece=piece, score=-rng.uniform(8, 12))
    return model.SerializeToString()


def test_bpe_ids_are_the_librarys():
    library, codec = sentencepiece.SentencePieceProcessor(model_file=FILE), Codec(read_model(FILE))
    for text in odd_texts(3, 6000) + ODD[1:]:
        assert ids(codec, text) == library.encode(text), repr(text)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_ids_score_as_high_as_the_librarys(byte_fallback):
    """Scores, not ids: runs of spaces have several equally good splits, which rounding alone decides between."""
    model = unigram_model(byte_fallback)
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(model)
    for text in odd_texts(3, 4000) + ODD[1:-1]:
        own, other = ids(codec, text), library.encode(text)
        assert codec.decode(own) == codec.decode(other)
        assert sum(map(library.get_score, own)) == pytest.approx(sum(map(library.get_score, other)), rel=1e-5)
        if "  " not in text:
            assert own == other


def test_decoding_any_ids_is_the_librarys():
    library, codec = sentencepiece.SentencePieceProcessor(model_file=FILE), Codec(read_model(FILE))
    for text in odd_texts(4, 500):
        assert codec.decode(library.encode(text)) == text


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate([*ODD, "a▁b"])], "doc_id long, text string, token_ids int")
    out = round_trip(docs, FILE).collect()
    assert len(out) == len(ODD) + 1 and [r.doc_id for r in out if not r.restored] == [len(ODD) // 2]
    assert all(r.n_tokens == len(r.token_ids) for r in out)
    assert encode_documents(docs, FILE).columns == docs.columns
    assert round_trip(docs.limit(0), FILE).count() == 0


def test_few_texts_are_held_at_once(spark):
    texts = pa.array([f"text {i}" for i in range(2 * TEXTS_AT_ONCE + 7)])
    parts = list(small_batches(iter([texts, texts[:0]])))
    assert max(map(len, parts)) <= TEXTS_AT_ONCE and pa.concat_arrays(parts) == texts
    docs = spark.createDataFrame(list(enumerate(texts.to_pylist())), "doc_id long, text string").coalesce(1)
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    out = round_trip(docs, FILE).collect()
    assert len(out) == len(texts) and all(r.restored and r.token_ids == library.encode(f"text {r.doc_id}") for r in out)


def test_whole_table(spark, tiny):
    library = sentencepiece.SentencePieceProcessor(model_file=FILE)
    texts = dict(map(tuple, spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()))
    for r in run_round_trip(spark, tiny).collect():
        assert r.restored and r.token_ids == library.encode(texts[r.doc_id])
