"""SentencePiece encoding and decoding with a Viterbi search that shares prefixes.

A text is marked as SentencePiece does, with a sign for each space, and cut into
words that no piece crosses.  The distinct words of a batch, in sorted order, are
the leaves of a trie visited depth first.  Walking it, the best way to cut every
prefix is kept on a stack, so a word only pays for the letters that it doesn't
share with the word before it.

The ids are those of the sentencepiece library.  In a BPE model two pieces may
follow each other only if merging their letters gives back these two.  A prefix
then has a single cut in which all neighbours may, the one that merging the whole
prefix gives.  In a unigram model the best cut has the highest summed piece score.
The library sums in single precision over the whole text, so it may choose another
of two cuts whose scores differ by less than its rounding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORD = re.compile(rf"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
# What an unknown character costs beside the least likely piece.
UNKNOWN_PENALTY = 10.0
# Distinct words remembered per Python worker.
MEMORY = 250_000
# Pairs of neighbouring pieces remembered per Python worker.
PAIRS = 1_000_000


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCoder:
    """Encodes and decodes texts with the pieces of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = SentencePieceProcessor(model_proto=model)
        ids = range(len(pieces))
        self.plain = [i for i in ids if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i) or pieces.is_byte(i))]
        self.bytes = {pieces.id_to_piece(i): i for i in ids if pieces.is_byte(i)}
        self.unknown = pieces.unk_id()
        scores = {i: pieces.get_score(i) for i in self.plain}
        self._merged = None
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            # Whether pieces may be neighbours decides alone.
            scores = dict.fromkeys(scores, 0.0)
            proto.normalizer_spec.add_dummy_prefix = False
            self._merged = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.scores = {pieces.id_to_piece(i): (scores[i], i) for i in self.plain}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._text = {i: pieces.id_to_piece(i).encode() for i in self.plain}
        self._text |= {i: bytes([int(p[3:5], 16)]) for p, i in self.bytes.items()}
        # Words with their ids, as 32-bit integers in a row.
        self._known: dict[str, bytes] = {}
        self._packed = [i.to_bytes(4, "little") for i in ids]
        self._neighbours: dict[int, bool] = {}
        self._steps: dict[str, tuple[str, list[tuple[int, float, int]]]] = {}

    @cached_property
    def _beginnings(self) -> set[str]:
        """All letters that a piece may start with, whole pieces and "" included."""
        return {piece[:n] for piece in self.scores for n in range(len(piece) + 1)}

    def _step(self, letters: str) -> tuple[str, list[tuple[int, float, int]]]:
        """The longest end of `letters` that may go on to a piece, and the size, score and id of all pieces they end with."""
        while letters not in self._beginnings:
            letters = letters[1:]
        ends = [letters[at:] for at in range(len(letters))]
        if len(self._steps) > PAIRS:
            self._steps.clear()
        return letters, [(len(end), *self.scores[end]) for end in ends if end in self.scores]

    def _spelled(self, letter: str) -> bytes:
        """The ids of a character without a piece."""
        ids = [self.bytes[f"<0x{b:02X}>"] for b in letter.encode("utf-8", "replace")] if self.bytes else [self.unknown]
        return b"".join([self._packed[i] for i in ids])

    def _are_neighbours(self, pair: int) -> bool:
        """Whether merging the letters of two pieces gives back the two.

        `pair` is the first id, -1 for none, times 2 ** 32, plus the second.
        """
        pieces = [i for i in (pair >> 32, pair & 0xFFFFFFFF) if i >= 0]
        if len(self._neighbours) > PAIRS:
            self._neighbours.clear()
        letters = "".join([self._merged.id_to_piece(i) for i in pieces])
        found = self._neighbours[pair] = self._merged.encode(letters) == pieces
        return found

    def _search(self, words: list[str]) -> None:
        """Find the best segmentation of each word; `words` are sorted."""
        before, merged, neighbours, steps = "", self._merged is not None, self._neighbours, self._steps
        # For each prefix of the word: its best score, the start of its last piece, that piece, and the state of `_step`.
        best: list[tuple[float, int, int, str]] = [(0.0, 0, -1, "")]
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:]
            open_letters = best[-1][3]
            for end, letter in enumerate(word[shared:], shared + 1):
                letters = open_letters + letter
                if letters not in steps:
                    steps[letters] = self._step(letters)
                open_letters, last = steps[letters]
                top = None if merged else (best[-1][0] + self._unknown_score, end - 1, -1, open_letters)
                # From the longest last piece on, which the library takes where scores are equal.
                for size, score, piece in last:
                    before_it = best[end - size]
                    if merged:
                        pair = (before_it[2] << 32) + piece
                        if neighbours[pair] if pair in neighbours else self._are_neighbours(pair):
                            top = (0.0, end - size, piece, open_letters)
                            break
                    elif score + before_it[0] > top[0]:
                        top = (score + before_it[0], end - size, piece, open_letters)
                best.append(top or (0.0, end - 1, -1, open_letters))
            ids, end = [], len(word)
            while end:
                _, start, piece, _ = best[end]
                ids.append(self._packed[piece] if piece >= 0 else self._spelled(word[start:end]))
                end = start
            self._known[word] = b"".join(reversed(ids))
            before = word

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The piece ids of each text; null counts as empty, and an empty text has none."""
        cut = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > MEMORY:
            self._known.clear()
        self._search(sorted({w for words in cut for w in words}.difference(self._known)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="<i4") for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        text = b"".join([self._text.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def shared_coder(model: bytes) -> PieceCoder:
    """The coder of this process, so that tasks after the first find its words remembered."""
    return PieceCoder(model)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


# Texts that are coded together, which bounds the ids held at a time.
BATCH_TEXTS = 500


def _with_column(rows: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, values], [*rows.schema.names, name])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """All rows of `docs` with doc_id, text and `pieces`, the ids of the whole text.  A null text has none."""
    model = _read(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            ids = shared_coder(model).encode(rows.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield _with_column(rows, "pieces", pa.ListArray.from_arrays(ends, np.concatenate(ids)))

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, text string, pieces array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """`encoded` with `decoded`, the text of its `pieces`; null pieces give an empty text."""
    model, column = _read(model_file), encoded.columns.index("pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _parts(batches):
            pieces = rows.column(column)
            ids = pieces.flatten().to_numpy()
            ends = np.cumsum([0, *pieces.value_lengths().fill_null(0).to_pylist()]).tolist()
            texts = [shared_coder(model).decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield _with_column(rows, "decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
