"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

A text is normalised the way the model asks for (spaces become ``▁``, one is
put in front) and split into the pieces with the highest sum of scores.  An
automaton over all pieces reads the text once; at each character it follows its
output links to every piece that ends there, and each of these offers a path to
that position: the best path so far to the piece's start, plus its score.  The
best offers, followed backwards, are the encoding.  A character that no piece
covers is written as the model's byte pieces.

No piece holds ``▁`` behind its first letter, so words never share a piece and
each distinct word of a batch is encoded once.  Pieces that do (runs of spaces)
keep their words together.

The vocabulary is read from a SentencePiece model file; nothing is trained.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession

from chronoledger.sources.tables import read_table

SPACE = "▁"
# A word with the mark in front; a run of marks belongs to the word behind it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]*")
ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>, is_exact boolean"
ENCODED_NAMES = ["doc_id", "n_tokens", "token_ids", "is_exact"]
# Words whose encodings a codec keeps; it starts anew when full.
KEPT_WORDS = 200_000


class PieceCodec:
    """Encoder and decoder for the pieces of one model (the bytes of a model file)."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._load()

    def __reduce__(self):
        return PieceCodec, (self._model,)

    def _load(self) -> None:
        sp = spm.SentencePieceProcessor(model_proto=self._model)
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = sp.unk_id()
        self.has_bytes = all(sp.is_byte(i) for i in self.byte_ids)
        usable = [i for i in range(len(self.pieces)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        # What each id stands for: a single byte, nothing, or a piece.
        self.decoded = [b"" if sp.is_control(i) else piece.encode("utf-8") for i, piece in enumerate(self.pieces)]
        if self.has_bytes:
            for b, i in enumerate(self.byte_ids):
                self.decoded[i] = bytes([b])
        scores = {i: sp.get_score(i) for i in usable}
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), scores[i], i))
        self.automaton.make_automaton()
        # Below every real piece (their scores are never positive), so that bytes are used only where nothing else fits.
        self.penalty = min(scores.values(), default=0.0) - 10.0
        self._encoded: dict[str, bytes] = {}

    def encode_word(self, word: str) -> list[int]:
        """The best pieces of a marked word, in one pass over its characters."""
        n = len(word)
        best = [0.0]
        last: list[tuple[int, float, int]] = [(0, 0.0, -1)]
        uncovered = (1, self.penalty, -1)
        # best[i] is final once a match ends behind i, as matches come in the order of their ends.
        for end, entry in self.automaton.iter(word):
            offer = best[end + 1 - entry[0]] + entry[1] if end < len(best) else None
            if offer is None:
                while len(best) <= end:
                    best.append(best[-1] + self.penalty)
                    last.append(uncovered)
                offer = best[end + 1 - entry[0]] + entry[1]
            if len(best) == end + 1:
                best.append(offer)
                last.append(entry)
            elif offer > best[end + 1]:
                best[end + 1] = offer
                last[end + 1] = entry
        last += [uncovered] * (n + 1 - len(best))
        out: list[int] = []
        at = n
        while at:
            length, _, piece = last[at]
            if piece >= 0:
                out.append(piece)
            elif self.has_bytes:
                out += [self.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
            else:
                out.append(self.unknown)
            at -= length
        return out[::-1]

    def _new_word(self, word: str) -> bytes:
        """The 32-bit ids of a word, kept for the next time it occurs."""
        ids = array("i", self.encode_word(word)).tobytes()
        if len(word) <= 64:
            if len(self._encoded) >= KEPT_WORDS:
                self._encoded.clear()
            self._encoded[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; a null or empty text has none."""
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        known = self._encoded.get
        return np.frombuffer(b"".join([known(w) or self._new_word(w) for w in words]), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded; a literal ``▁`` in it comes back as a space."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; without a path, the 32k piece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, token_ids, is_exact) of every row of ``docs``.

    ``is_exact`` tells whether decoding the ids gives the text back; only a text with
    a literal ``▁`` doesn't come back.  A null or empty text has no tokens.  Repeated rows are encoded alike; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                ids = [codec.encode(t) for t in texts]
                exact = pa.array([codec.decode(x.tolist()) == (t or "") for x, t in zip(ids, texts)], pa.bool_())
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), lists, exact], names=ENCODED_NAMES)

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids); null or empty ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            texts = [codec.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every stored document, and whether they decode to its text."""
    return encode_documents(read_table(spark, root, "documents"), read_model())
