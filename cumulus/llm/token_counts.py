"""Token counts of whole texts, without keeping the ids.

The vocabulary must drop white space, so that no token reaches over it.  Texts are
then counted word by word: the distinct new words of a run of texts are encoded in
one batch, and only their lengths are remembered.  Runs hold about the same number
of bytes, however long or short the texts are; a longer text is cut into several,
at places where a token always ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
RUN_BYTES = 1 << 20
# Words up to this long are remembered.
WORD_BYTES = 64
# Distinct words remembered per Python worker.
MEMORY = 1_000_000
# Where a token always ends: at white space, before a digit, and between a letter and a punctuation mark.  İ is left
# out, as its lower case ends in a mark of its own.
TEXT_CUT = re.compile(rb"[\x20\x09-\x0D]|(?=[0-9])")
WORD_CUT = re.compile(r"(?=[0-9])|(?<=[^\W\d_İ])(?=[.,;:!?。、，．！？；：])")
WORD_PART = 10_000


def default_tokenizer() -> str:
    """The lower-casing vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def safe_parts(text: str | bytes, cut: re.Pattern, size: int) -> Iterator[str | bytes]:
    """Parts of about `size` whose tokens are those of the text; a part without a safe place to cut is longer."""
    at = 0
    while len(text) - at > size and (place := cut.search(text, at + size)):
        yield text[at:place.start()]
        at = place.start()
    yield text[at:]


class TokenCounter:
    """Counts the tokens that a vocabulary of the tokenizers library gives a text.

    Names of special tokens inside a text count as one token, as the library has it.
    """

    def __init__(self, tokenizer_json: str, memory: int = MEMORY):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if any(self._encoded([" \n\t\r\x0b\f"])):
            raise ValueError("this vocabulary has tokens for white space")
        self._memory = memory
        self._known: dict[bytes, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _long(self, word: bytes) -> int:
        return sum(self._encoded(list(safe_parts(word.decode(), WORD_CUT, WORD_PART))))

    def count(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each UTF-8 text; meant for a run of texts of limited size."""
        words = [t.split() for t in texts]
        distinct = set().union(*words)
        if len(self._known) > self._memory:
            self._known = {}
        new = [w for w in distinct.difference(self._known) if len(w) <= WORD_BYTES]
        self._known.update(zip(new, self._encoded([w.decode() for w in new])))
        long = {w: self._long(w) for w in distinct if len(w) > WORD_BYTES}
        known = {**long, **{w: self._known[w] for w in distinct if w not in long}} if long else self._known
        return [sum(map(known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> TokenCounter:
    """The counter of this process, so that tasks after the first find its words remembered."""
    return TokenCounter(tokenizer_json)


def balanced_runs(texts: list[bytes | None], size: int = RUN_BYTES) -> Iterator[list[tuple[int, bytes]]]:
    """The texts in runs of about `size` bytes, as (number of the text, part of it)."""
    run, held = [], 0
    for i, text in enumerate(texts):
        for part in safe_parts(text or b"", TEXT_CUT, size):
            if run and held + len(part) > size:
                yield run
                run, held = [], 0
            run.append((i, part))
            held += len(part)
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (of its UTF-8 text), n_tokens, and over_limit (more than `limit` tokens).

    A null text counts as empty, with no bytes and no tokens.  Repeated rows and rows
    without doc_id are counted like any other; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer_json)
        for rows in batches:
            texts = rows["text"].to_pylist()
            tokens = [0] * len(texts)
            for part in balanced_runs(texts):
                for (i, _), n in zip(part, counter.count([p for _, p in part])):
                    tokens[i] += n
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
