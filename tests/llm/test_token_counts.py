"""Token counts against those of the tokenizers library on whole texts."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cumulus.llm import token_counts, tokens
from texts import frame, odd_rows

PARTS = ["it's", "'s", " ", "\n", " ", " ", "\x1c", "\x85", "12", "²", "é", "é", "́", "Straße", "İ", "東京", "。",
         "、", "…", ".", "|", "<", ">", "<|endoftext|>", "<|startoftext|>", "<|end", "oftext|>", "😀", "a1b2", "WORD", "x" * 70]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.default_tokenizer())


@pytest.fixture(scope="module")
def counter():
    with open(token_counts.default_tokenizer(), encoding="utf-8") as f:
        return token_counts.TokenCounter(f.read(), memory=50)


def length(library, text):
    return len(library.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join))
def test_any_cut_keeps_the_count(library, counter, text):
    want = length(library, text)
    assert counter.count([text.encode()]) == [want]
    parts = [p for _, p in sum(token_counts.balanced_runs([text.encode()], 3), [])]
    assert b"".join(parts) == text.encode() and sum(counter.count(parts)) == want
    assert sum(length(library, p) for p in token_counts.safe_parts(text, token_counts.WORD_CUT, 2)) == want


def test_runs_are_balanced():
    texts = [b"word " * n for n in (1, 2, 50_000, 3, 0)] + [None]
    runs = list(token_counts.balanced_runs(texts, 10_000))
    assert all(sum(len(p) for _, p in run) <= 10_010 for run in runs)
    joined = [b""] * len(texts)
    for i, part in sum(runs, []):
        joined[i] += part
    assert joined == [t or b"" for t in texts]


def test_equals_the_library(spark, library):
    rng = random.Random(2)
    rows = odd_rows() + [(30, "漢字。" * 20_000), (31, "a1/" * 50_000), (32, "".join(rng.choices("aZ9+/", k=200_000))), (None, "no id")]
    found = token_counts.count_tokens(frame(spark, rows), token_counts.default_tokenizer()).collect()
    want = sorted((str(i), len((t or "").encode()), length(library, t)) for i, t in rows)
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in found) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in found)


def test_no_documents(spark):
    assert token_counts.count_tokens(frame(spark, []), token_counts.default_tokenizer()).collect() == []


def test_refuses_tokens_for_white_space():
    with open(tokens.default_tokenizer(), encoding="utf-8") as f, pytest.raises(ValueError):
        token_counts.TokenCounter(f.read())
