"""Encoding with a vocabulary of merged pieces, and decoding.

An automaton over all pieces reads a word once.  At every character it reports
the pieces that end there, by following its output links.  One of them is the
last piece of the word up to that character: the one that merging leaves apart
from the piece before it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from operator import add
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
# Rows that are encoded or decoded at a time, so that workers hold few texts.
ROWS_AT_ONCE = 256
# Stands before the first piece of a word and for characters without a piece.
NOTHING = -1


def piece_model(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Neighbours(dict):
    """Whether merging leaves two pieces apart, by the number of the pair.

    Adjacent parts merge when a piece joins them, that of the highest score
    first and the leftmost of equals.  A word's pieces are what merging makes of
    it exactly if every two neighbours are what it makes of these two.
    """

    def __init__(self, pieces: list[str], scores: dict[str, float], most_pairs: int = 200_000):
        super().__init__()
        self.pieces, self.scores, self.most_pairs = pieces, scores, most_pairs

    def merged(self, text: str) -> list[str]:
        """The parts that are left when nothing more merges."""
        scores, parts = self.scores, list(text)
        while True:
            best, at = None, 0
            for i, both in enumerate(map(add, parts, parts[1:])):
                if both in scores and (best is None or scores[both] > best):
                    best, at = scores[both], i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def __missing__(self, pair: int) -> bool:
        before, piece = divmod(pair, len(self.pieces))
        both = [self.pieces[i] for i in (before, piece) if i != NOTHING]
        if len(self) >= self.most_pairs:
            self.clear()
        text = "".join(both)
        self[pair] = apart = (len(both) == 1 or text not in self.scores) and self.merged(text) == both
        return apart


class PieceDecoder:
    """Turns ids back into text.  It holds the pieces as bytes and nothing else."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        names = map(vocabulary.id_to_piece, range(vocabulary.get_piece_size()))
        self.bytes = [bytes([int(name[3:5], 16)]) if vocabulary.is_byte(i) else name.encode() for i, name in enumerate(names)]

    def decode(self, ids: bytes) -> str:
        """The text of ids.  Blanks come back as they were; the sign that stands
        for a blank in pieces becomes one."""
        numbers = struct.unpack(f"<{len(ids) // 4}I", ids)
        return b"".join(map(self.bytes.__getitem__, numbers)).decode().replace(BLANK, " ")[1:]


class PieceCodec(dict):
    """Segments texts into the pieces that merging makes of their characters.

    The vocabulary must not have pieces with a blank after another character, so
    a text is encoded word by word, and the ids of short words are kept.
    Characters without a piece become their bytes.
    """

    def __init__(self, model: bytes, most_words: int = 300_000, longest_word: int = 64):
        super().__init__()
        vocabulary = SentencePieceProcessor(model_proto=model)
        self.pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
        scores = {self.pieces[i]: vocabulary.get_score(i) for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in scores):
            raise ValueError("the vocabulary has pieces that join words")
        if not all(score.is_integer() for score in scores.values()):
            raise ValueError("the vocabulary's scores are not ranks of merges")
        if any(character not in scores for piece in scores for character in piece):
            raise ValueError("the vocabulary has pieces with characters that are no pieces")
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.automaton.make_automaton()
        self.apart = Neighbours(self.pieces, scores)
        self.most_words, self.longest_word = most_words, longest_word

    def segment(self, word: str) -> list[int]:
        """Ids of the pieces of a word."""
        last, apart, n = [NOTHING] * (len(word) + 1), self.apart, len(self.pieces)
        for at, (length, piece) in self.automaton.iter(word):
            if last[at + 1] == NOTHING and apart[last[at + 1 - length] * n + piece]:
                last[at + 1] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            ids += [piece] if piece != NOTHING else [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= len(self.pieces[piece]) if piece != NOTHING else 1
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        ids = self.segment(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= self.longest_word:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids as four bytes each, lowest first; nothing for an empty text."""
        if not text:
            return b""
        words = re.findall(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n", BLANK + text.replace(" ", BLANK))
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """The worker's codec for a vocabulary, kept from task to task."""
    return PieceCodec(model)


@lru_cache(maxsize=2)
def piece_decoder(model: bytes) -> PieceDecoder:
    """As ``piece_codec``, for decoding."""
    return PieceDecoder(model)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: every text as piece ids, null as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in _few(batches):
            packed = pa.array([codec.encode(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), packed], ["doc_id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text_col).mapInArrow(run, f"doc_id {kind}, ids binary")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_pieces, ids_crc32, text)`` from the ids of ``encode_pieces``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in _few(batches):
            ids = batch.column(1).to_pylist()
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([crc32(x) for x in ids], pa.int64())]
            columns.append(pa.array([decoder.decode(x) for x in ids], pa.string()))
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_pieces", "ids_crc32", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, n_pieces long, ids_crc32 long, text string")
