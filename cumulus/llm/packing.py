"""Pack token pieces into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
the squared lengths of its pieces).  Pieces are taken longest first.  Each goes to
the open sequence that can hold it under every capacity and whose remaining
capacities, as weighted shares of the whole, then have the smallest norm.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.tokens import END_ID, shared_encoder

SEQUENCE_TOKENS = 2048
# Pieces that are packed together; more of them fill sequences no better.
GROUP_PIECES = 8192


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold.  By default only its tokens limit it."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its sequence (from 0) and the tokens before it there.

    A piece that exceeds a capacity on its own gets a sequence to itself.
    """
    whole = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    scale = np.sqrt(capacity.weights) / whole
    room = np.zeros((3, len(lengths)))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    used, opened = np.zeros(len(lengths), dtype=np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        fits = np.flatnonzero((room[0, :opened] >= size[0]) & (room[1, :opened] >= 1) & (room[2, :opened] >= size[2]))
        if len(fits):
            left = (room[:, fits] - size[:, None]) * scale[:, None]
            to = fits[np.argmin(np.einsum("ij,ij->j", left, left))]
        else:
            to, opened = opened, opened + 1
            room[:, to] = whole
        room[:, to] -= size
        sequence[i], offset[i] = to, used[to]
        used[to] += lengths[i]
    return sequence, offset


def _pack_groups(capacity: Capacity, group_pieces: int):
    def packed(rows: pd.DataFrame, first: int) -> tuple[pd.DataFrame, int]:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence + first, offset=offset).drop(columns="part"), first + int(sequence.max()) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first = None, None
        for rows in batches:
            if not len(rows):
                continue
            if first is None:
                first = int(rows["part"].iat[0]) << 40
            held = rows if held is None else pd.concat([held, rows], ignore_index=True)
            while len(held) >= group_pieces:
                out, first = packed(held[:group_pieces].reset_index(drop=True), first)
                held = held[group_pieces:].reset_index(drop=True)
                yield out
        if held is not None and len(held):
            yield packed(held, first)[0]

    return run


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ids_crc32).

    Sequence ids are unique, without an order.  Pieces are dealt to groups by a
    hash, so each group has the same mix of lengths and its sequences fill up
    like those of the whole; a group leaves at most its last sequences half empty.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    place = F.xxhash64("doc_id", "piece")
    return (
        pieces.repartition(place).sortWithinPartitions(place, "doc_id", "piece", "start", "length", "ids_crc32")
        .withColumn("part", F.spark_partition_id())
        .mapInPandas(_pack_groups(capacity, group_pieces), schema)
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Encode whole texts and cut only those of more than `most` ids, so that just the first piece may be shorter."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(tokenizer_json)
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encoder.encode(text, end_id)
                n = len(ids) // 4
                cuts = [0, *range(n % most or most, n + 1, most)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack all documents into sequences: one row per piece.

    Returns doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids_crc32, sequence_id and offset (tokens before it in the sequence).
    A null text counts as empty and still has its end id.  Repeated rows are
    packed as often as they occur, and rows without doc_id like any other.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity.tokens), capacity)
