"""Token ids, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cumulus.llm import packing, token_files, tokens
from texts import frame, odd_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(tokens.default_tokenizer(), encoding="utf-8") as f:
        return tokens.TokenEncoder(f.read())


def ids_of(library, text):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], dtype="<u4")


def test_words_encoded_apart_equal_whole_texts(library, encoder):
    rng = random.Random(3)
    parts = [" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "The", "don't", "'s", "é", "Straße", "東京", "😀", "é", " ", " ",
             "12", "3.14", ",", ".", "...", "-", "(", ")", "word", "Words", "ǅ", "ª", "º", "\x00", "\x85", "_", "'", "'re", "ſ", "̀"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert encoder.encode(text) == ids_of(library, text).tobytes(), repr(text)


def test_token_files_return_all_ids_in_order(spark, library):
    rows, folder = odd_rows(), os.path.join(tempfile.mkdtemp(prefix="cumulus-tokens-"), "ids")
    token_files.write_token_files(frame(spark, rows), folder, tokens.default_tokenizer(), block_ids=500)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(i for i, _ in rows)
    assert b"".join(r.ids for r in got) == b"".join(ids_of(library, t).tobytes() for _, t in sorted(rows, key=lambda r: r[0]))
    ends = np.cumsum([len(r.ids) // 4 for r in got])
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_blocks_decode_from_checkpoints():
    rng = np.random.default_rng(2)
    table = token_files.FrequencyTable.of(1 / np.arange(100, 50_100))
    for n in (1, 63, 64, 5_000, 300_000):
        ids = (50_000 ** rng.random(n)).astype("<u4") % 50_000
        block = token_files.encode_block(ids, table)
        assert (token_files.decode_block(block, n, table) == ids).all()
        lanes, steps = block["lanes"], token_files.CHECKPOINT_STEPS
        part = token_files.decode_block(block, n, table, 1, 2)
        assert (part == ids[lanes * steps:2 * lanes * steps]).all()


def test_large_ids_are_kept(spark, library):
    folder = os.path.join(tempfile.mkdtemp(prefix="cumulus-tokens-"), "ids")
    token_files.write_token_files(frame(spark, [(1, "one two"), (2, None)]), folder, tokens.default_tokenizer(), end_id=70_000)
    got = [np.frombuffer(r.ids, dtype="<u4").tolist() for r in token_files.read_token_files(spark, folder).orderBy("start").collect()]
    assert got == [[*library.encode("one two").ids, 70_000], [70_000]]


def test_counts_cover_all_ids(spark, library):
    rows, folder = odd_rows(), os.path.join(tempfile.mkdtemp(prefix="cumulus-tokens-"), "ids")
    token_files.write_token_files(frame(spark, rows), folder, tokens.default_tokenizer())
    want = Counter(i for _, text in rows for i in ids_of(library, text).tolist())
    assert {r.id: r.n for r in spark.read.parquet(f"{folder}/counts").collect()} == want


def test_changed_files_are_noticed(spark):
    folder = tempfile.mkdtemp(prefix="cumulus-tokens-")
    token_files.write_token_files(frame(spark, odd_rows()), f"{folder}/ids", tokens.default_tokenizer())
    blocks = spark.read.parquet(f"{folder}/ids/blocks").withColumn("crc32", token_files.F.col("crc32") + 1)
    blocks.write.parquet(f"{folder}/changed/blocks")
    spark.read.parquet(f"{folder}/ids/counts").write.parquet(f"{folder}/changed/counts")
    with pytest.raises(Exception, match="wrong checksum"):
        token_files.read_token_files(spark, f"{folder}/changed").collect()


def test_empty_table(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cumulus-tokens-"), "ids")
    token_files.write_token_files(frame(spark, []), folder, tokens.default_tokenizer())
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack_documents(frame(spark, []), tokens.default_tokenizer()).count() == 0


def test_packed_sequences_hold_every_piece_once(spark, library):
    rows = odd_rows()
    got = packing.pack_documents(frame(spark, rows), tokens.default_tokenizer()).collect()
    texts = dict(rows)
    for r in got:
        ids = ids_of(library, texts[r.doc_id])
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 2048 or r.piece == 0
    want = sum(len(ids_of(library, t)) for _, t in rows)
    assert sum(r.length for r in got) == want
    by_sequence = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 2048


def test_best_fit_keeps_every_capacity():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 900, 3_000)
    capacity = packing.Capacity(tokens=2048, documents=5, attention=1_500_000)
    sequence, offset = packing.best_fit(lengths, capacity)
    assert (np.bincount(sequence, lengths) <= 2048).all() and (np.bincount(sequence) <= 5).all()
    assert (np.bincount(sequence, lengths.astype(float) ** 2) <= 1_500_000).all()
    free, _ = packing.best_fit(lengths)
    assert free.max() + 1 <= np.ceil(lengths.sum() / 2048) * 1.01
