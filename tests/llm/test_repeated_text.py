"""Removal of repeated passages against a set of all strings seen so far."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cumulus.llm import repeated_text
from texts import frame, odd_rows


def slow_kept(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def random_rows(seed, alphabet="ab", n=40):
    rng = random.Random(seed)
    passages = ["".join(rng.choices(alphabet, k=rng.randrange(10, 60))) for _ in range(6)]
    return [
        (i * 3, "".join(rng.choice([*passages, "".join(rng.choices(alphabet + "cdé", k=20))]) for _ in range(rng.randrange(6))))
        for i in range(n)
    ]


@pytest.mark.parametrize("seed, most_places", [(1, 300_000), (2, 300_000), (3, 5), (4, 5)])
def test_every_repeat_goes_and_the_first_stays(spark, seed, most_places):
    rows = random_rows(seed)
    got = repeated_text.without_repeats(frame(spark, rows), length=16, gram=7, most_places=most_places)
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == slow_kept(rows, 16)


def test_odd_rows_with_the_usual_length(spark):
    rows = [r for i, r in enumerate(odd_rows()) if i != 2]
    got = repeated_text.without_repeats(frame(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == slow_kept(rows, repeated_text.LENGTH)
    for r in got:
        spans = [(s.begin, s.end) for s in r.removed]
        assert all(a < b for a, b in spans) and all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert len(r.kept) + sum(b - a for a, b in spans) == len((r.text or "").encode())


def test_whole_characters_leave_valid_text(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(["é東😀aé東", "b😀é東", "東é", "xyz"]) for _ in range(60))) for i in range(12)]
    got = repeated_text.without_repeats(frame(spark, rows), whole_characters=True, length=11, gram=5).collect()
    assert any(r.removed for r in got)
    for r in got:
        assert bytes(r.kept).decode("utf-8", "strict") is not None


def test_rows_without_id_stay_whole(spark):
    text = "long enough to be found again " * 2
    rows = [(None, text * 3), (1, text * 3), (2, text * 3)]
    kept = {r.doc_id: len(r.kept) for r in repeated_text.without_repeats(frame(spark, rows)).collect()}
    assert kept[None] == len(text) * 3 and kept[2] == 0 and kept[1] < len(text) * 3
    assert repeated_text.without_repeats(frame(spark, [])).count() == 0


def test_nearest_smaller():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 50, 300)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(300)]
    assert repeated_text.nearest_smaller(values).tolist() == want
