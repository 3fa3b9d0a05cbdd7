"""Token files: the ids of all documents, entropy-coded in blocks that decode on their own.

Ids are coded with a range asymmetric numeral system.  One static frequency table,
counted over all documents and stored beside the blocks, serves every block.

A block holds whole documents.  Its ids are dealt to interleaved lanes that are
coded side by side.  Every few steps the block keeps a checkpoint, the states of
the lanes and their place in the coded words, from which a reader can start in
the middle.  A checksum covers the decoded ids.  Blocks are rows of a Parquet
table, so writing, listing and repairing files is left to Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.storage import stored
from cumulus.llm.tokens import END_ID, shared_encoder, vocabulary_size

SCALE_BITS = 20
LOWEST = 1 << 31
LANES = 1024
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 18

# The two tables in a folder of token files.
BLOCKS, COUNTS = "blocks", "counts"
BLOCK_SCHEMA = (
    "part int, part_start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "lanes int, coded binary, states binary, offsets array<bigint>, crc32 bigint"
)


@dataclass(frozen=True)
class FrequencyTable:
    """Integer frequencies, all at least 1, that add up to 2 ** SCALE_BITS."""

    freq: np.ndarray
    below: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "FrequencyTable":
        """The table for non-negative weights, one for each id."""
        spare = (1 << SCALE_BITS) - len(weights)
        ends = np.floor(np.cumsum(weights) / np.sum(weights) * spare).astype(np.int64)
        ends[-1] = spare
        freq = np.diff(ends, prepend=0) + 1
        below = np.cumsum(freq) - freq
        return cls(freq.astype(np.uint64), below.astype(np.uint64), np.repeat(np.arange(len(freq), dtype=np.uint32), freq))


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES) -> dict:
    """Code the ids of one block: its words, and lane states with word offsets at each checkpoint."""
    lanes = int(min(lanes, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(steps * lanes, dtype=np.int64)
    grid[:len(ids)] = ids
    grid = grid.reshape(steps, lanes)
    state = np.full(lanes, LOWEST, dtype=np.uint64)
    scale, half, top = np.uint64(SCALE_BITS), np.uint64(32), np.uint64(63 - SCALE_BITS)
    words, written, states, offsets = [], 0, [], []
    for step in range(steps - 1, -1, -1):
        freq = table.freq[grid[step]]
        if (full := state >= freq << top).any():
            words.append(state[full].astype("<u4"))
            written += len(words[-1])
            state[full] >>= half
        share = state // freq
        state = (share << scale) + (state - share * freq) + table.below[grid[step]]
        if step % CHECKPOINT_STEPS == 0:
            # The next step changes `state` in place.
            states.append(state.copy())
            offsets.append(written)
    return {
        "lanes": lanes,
        "coded": b"".join(w.tobytes() for w in reversed(words)),
        "states": b"".join(s.astype("<u8").tobytes() for s in reversed(states)),
        "offsets": [written - o for o in reversed(offsets)],
    }


def decode_block(block: dict, n_ids: int, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids between two checkpoints of a block, by default all `n_ids` of them."""
    lanes, words = block["lanes"], np.frombuffer(block["coded"], dtype="<u4").astype(np.uint64)
    steps = -(-n_ids // lanes)
    begin = first * CHECKPOINT_STEPS
    end = steps if last is None else min(steps, last * CHECKPOINT_STEPS)
    if begin >= end:
        return np.zeros(0, dtype="<u4")
    state = np.frombuffer(block["states"], dtype="<u8", count=lanes, offset=8 * lanes * first).astype(np.uint64)
    at = block["offsets"][first]
    out = np.empty((end - begin, lanes), dtype="<u4")
    scale, half, mask = np.uint64(SCALE_BITS), np.uint64(32), np.uint64((1 << SCALE_BITS) - 1)
    for row in out:
        slot = state & mask
        row[:] = symbol = table.symbol[slot]
        state = table.freq[symbol] * (state >> scale) + slot - table.below[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << half | words[at:at + len(low)]
        at += len(low)
    return out.reshape(-1)[:n_ids - begin * lanes]


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names))


def _encode(tokenizer_json: str, end_id: int, stored_as: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids = [np.frombuffer(encoder.encode(t, end_id), dtype="<u4").astype(stored_as).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _count(stored_as: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=stored_as), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], ["id", "n"])

    return run


def _stored_counts(spark: SparkSession, folder: str) -> np.ndarray:
    """How often each id occurs in the token files; no longer than the vocabulary."""
    found = spark.read.schema("id bigint, n bigint").parquet(f"{folder}/{COUNTS}").toPandas()
    counts = np.zeros(found["id"].max() + 1 if len(found) else 1, dtype=np.int64)
    counts[found["id"]] = found["n"]
    return counts


def _write_blocks(counts: np.ndarray, block_ids: int, stored_as: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.of(counts)
        before, docs, size, part, width = 0, [], 0, 0, np.dtype(stored_as).itemsize
        schema = pa.schema([
            ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_lengths", pa.list_(pa.int64())), ("lanes", pa.int32()), ("coded", pa.binary()),
            ("states", pa.binary()), ("offsets", pa.list_(pa.int64())), ("crc32", pa.int64()),
        ])

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in docs), dtype=stored_as).astype("<u4")
            row = {
                "part": part, "part_start": before, "n_ids": len(ids), "doc_ids": [d for d, _ in docs],
                "doc_lengths": [len(x) // width for _, x in docs], "crc32": zlib.crc32(ids), **encode_block(ids, table),
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for doc_id, ids, part in _rows(batches, "doc_id", "ids", "part"):
            docs.append((doc_id, ids))
            size += len(ids) // width
            if size >= block_ids:
                yield block()
                before, docs, size = before + size, [], 0
        if docs:
            yield block()

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS,
) -> None:
    """Write the token ids of all documents to `folder`, in ascending doc_id order.

    Each text, null counting as empty, is encoded whole and followed by `end_id`.
    Repeated rows are written as often as they occur; rows without doc_id come
    first.  Other columns of `docs` are ignored.  The order is that of part and
    part_start.  Documents are dealt to parts by ranges of doc_id.  Texts are
    encoded once: their ids are stored, counted, and then coded with these counts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    # Until they are coded, ids take two bytes each if the vocabulary allows it.
    stored_as = "<u2" if max(end_id, vocabulary_size(tokenizer_file) - 1) < 1 << 16 else "<u4"
    encode = _encode(tokenizer_json, end_id, stored_as)
    encoded = stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary"), "ids")
    counts = encoded.select("ids").mapInArrow(_count(stored_as), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{folder}/{COUNTS}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        encoded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
        .withColumn("part", F.spark_partition_id())
    )
    blocks = ordered.mapInArrow(_write_blocks(_stored_counts(spark, folder), block_ids, stored_as), BLOCK_SCHEMA)
    blocks.write.option("compression", "none").parquet(f"{folder}/{BLOCKS}")


def _read_blocks(counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.of(counts)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(block, block["n_ids"], table)
                if zlib.crc32(ids) != block["crc32"]:
                    raise ValueError(f"part {block['part']}, ids from {block['part_start']}: wrong checksum")
                ends = np.cumsum(block["doc_lengths"])
                starts = ends - block["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["part"]] * len(ends), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts + block["part_start"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], ["part", "doc_id", "part_offset", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it), ids (little-endian 32-bit).

    A block whose checksum is wrong raises an error.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/{BLOCKS}")
    # One row for each part, as many as the writer had tasks.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    docs = blocks.mapInArrow(_read_blocks(_stored_counts(spark, folder)), "part int, doc_id bigint, part_offset bigint, ids binary")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_offset")).alias("start"), "ids"
    )
