"""Encode texts into the ids of a SentencePiece model, and decode them again.

An Aho-Corasick automaton over the model's pieces reads a word once.  At each
character it yields, by its output links, every piece that ends there, and the
best way to reach that place is kept: a Viterbi search in one pass.

What is best depends on the model.  For a unigram model it is the highest sum
of piece scores.  A BPE model's scores are not to be summed: they order its
merges.  There the best last piece is the one that merging would leave, and
merging leaves two neighbours just if it leaves them when they stand alone,
so a piece is accepted where it can follow the best piece before it.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.token_counts import pieces

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNKNOWN_PENALTY = 10
REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 500  # whose ids a task holds beside each other


def read_pieces(model: bytes):
    """The model's pieces and settings."""
    from sentencepiece import sentencepiece_model_pb2

    return sentencepiece_model_pb2.ModelProto.FromString(model)


class Decoder:
    """Decoder of one model; much smaller than an encoder."""

    def __init__(self, proto):
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not rules.escape_whitespaces or proto.trainer_spec.model_type not in (UNIGRAM, BPE)
                or not kinds <= {NORMAL, UNKNOWN, 3, BYTE}):
            raise ValueError("only unigram and BPE models that keep text as it is, without user-defined pieces, are supported")
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.as_bytes = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        self.as_bytes[self.unknown] = proto.trainer_spec.unk_surface.encode()
        for i in self.byte_ids:
            self.as_bytes[i] = bytes([int(proto.pieces[i].piece[1:-1], 16)])

    def decode(self, ids: list[int] | None) -> str:
        return b"".join(map(self.as_bytes.__getitem__, ids or ())).decode(errors="replace")[1:]


class Codec(Decoder):
    """Encoder and decoder of one model; remembers the ids of words seen, up to a fixed number."""

    def __init__(self, model: bytes):
        proto = read_pieces(model)
        super().__init__(proto)
        self.merges = proto.trainer_spec.model_type == BPE
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        # Characters that occur within pieces only get an entry of their own, so that a path through them exists.
        single = dict.fromkeys({c for p in self.scores for c in p} - self.scores.keys(), min(self.scores.values()) - UNKNOWN_PENALTY)
        self.automaton = ahocorasick.Automaton()
        self.halves = {piece: halves for piece in self.scores if self.merges and (halves := self.last_merge(piece))}
        for piece, score in (self.scores | single).items():
            if not self.merges or len(piece) == 1 or piece in self.halves:
                self.automaton.add_word(piece, (piece, len(piece), score))
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def last_merge(self, text: str) -> tuple[str, str] | None:
        """The two parts that are merged last, None if merging doesn't make the text one piece.

        The best-scored pair is merged first, of equal ones the leftmost.
        """
        parts, merged = list(text), None
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return None
            at = min(pairs)[1]
            merged = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(merged)]
        return merged

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as neighbours.

        Takes back their merges, the latest first, and looks at the two parts
        that touch: they must not have been a better pair than those that
        took them away from each other.
        """
        left_taken = right_taken = -math.inf
        while True:
            score = self.scores.get(left + right, -math.inf)
            if score > left_taken and score >= right_taken and score > -math.inf:
                return False
            a = self.scores[left] if left in self.halves else math.inf
            b = self.scores[right] if right in self.halves else math.inf
            if a == b == math.inf:
                return True
            if b <= a:
                right_taken, right = b, self.halves[right][0]
            else:
                left_taken, left = a, self.halves[left][1]

    def split(self, word: str) -> list[str]:
        """The pieces of a word, and single characters where no piece fits."""
        last = self.last_by_merges(word) if self.merges else self.last_by_scores(word)
        found, end = [], len(word)
        while end:
            found.append(last[end] or word[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def last_by_merges(self, word: str) -> list[str | None]:
        last: list[str | None] = [None] * (len(word) + 1)
        neighbours = self.neighbours
        for end, (piece, length, _) in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - length
                if start:
                    pair = last[start] or word[start - 1], piece
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self.stay_apart(*pair)
                    if not fits:
                        continue
                last[end + 1] = piece
        return last

    def last_by_scores(self, word: str) -> list[str | None]:
        last: list[str | None] = [None] * (len(word) + 1)
        best, reached = [0.0] + [-math.inf] * len(word), 0
        for end, (piece, length, score) in self.automaton.iter(word):
            for gap in range(reached, end):  # characters that no piece has
                best[gap + 1] = max(best[gap + 1], best[gap])
            reached = end + 1
            total = best[reached - length] + score
            if total > best[reached]:
                best[reached], last[reached] = total, piece
        return last

    def word_ids(self, word: str) -> bytes:
        """A word's ids as 32-bit numbers.  Characters without a piece become their bytes, or else one unknown a run."""
        found: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_ids:
                found += [self.byte_ids[b] for b in piece.encode()]
            elif found[-1:] != [self.unknown]:
                found.append(self.unknown)
        return np.array(found, np.int32).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        done = []
        for part in pieces(SPACE + text.replace(" ", SPACE), safe_cut=WORD_START):
            words = WORD.findall(part)
            new = set(words).difference(self.words)
            self.words.update((word, self.word_ids(word)) for word in new)
            done.append(b"".join(map(self.words.__getitem__, words)))
            if len(self.words) > REMEMBERED_WORDS:  # the first words seen are the frequent ones
                for word in new:
                    del self.words[word]
        if len(self.neighbours) > REMEMBERED_WORDS:
            self.neighbours = {}
        return b"".join(done)


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> Codec:
    return Codec(model)


@lru_cache(maxsize=1)
def decoder_for(model: bytes) -> Decoder:
    return Decoder(read_pieces(model))


def small_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows, few at a time: Spark's batches count rows, however long their texts are."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode(text: Column, model_file: str) -> Column:
    """Ids of each text as the model's own library gives them; none for NULL and empty texts."""
    model = read_model(model_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(model)
        for texts in small_batches(batches):
            found = [codec.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of each list of ids.  Bytes that are no UTF-8 become replacement characters."""
    model = read_model(model_file)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = decoder_for(model)
        for lists in small_batches(batches):
            ends, values = lists.offsets.tolist(), lists.values.to_numpy()
            yield pa.array([decoder.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return texts(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` (text, ...) with ``token_ids``; a column of that name is replaced."""
    return docs.withColumn("token_ids", encode(F.col("text"), model_file))


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, restored) for every row of ``docs`` (doc_id, text).

    ``restored`` says whether decoding the ids gives the text again; NULL
    counts as empty.  It is false only for texts that contain the character
    that pieces use for a space.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), model_file)
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (decode(F.col("token_ids"), model_file) == F.coalesce("text", F.lit(""))).alias("restored"))


def run_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all documents under the 32k piece vocabulary in ``$TOKENIZER_DIR``, decoded again to check them."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
