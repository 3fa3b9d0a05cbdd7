"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import xxhash

from cumulus.llm import simhash
from texts import frame, odd_rows, sentence


def slow_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = {i: slow_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {(i, f"{p:016x}", root[i]) for i, p in prints.items()}


def test_groups_of_odd_rows(spark):
    rows = odd_rows()
    got = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == slow_groups(rows)


def chain_of_near_texts():
    rng = random.Random(4)
    words = sentence(rng, 300).split()
    rows = []
    for i in range(60):
        words[rng.randrange(300)] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    return rows + [(200 + i, sentence(rng, 40)) for i in range(40)]


def test_crowded_buckets_link_the_same_groups(spark):
    rows = chain_of_near_texts()
    want = slow_groups(rows)
    assert len({root for *_, root in want}) < len(rows) - 30
    for limit in (2, 20_000):
        assert {tuple(r) for r in simhash.near_duplicate_groups(frame(spark, rows), bucket_limit=limit).collect()} == want


def test_some_mask_leaves_out_any_three_bits():
    rng, masks = random.Random(2), simhash.covering_masks()
    for _ in range(2_000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & changed for mask in masks)


def test_rows_without_id_stay_and_empty_tables_work(spark):
    rows = [(None, "same words here"), (1, "same words here"), (2, "same words here")]
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1]
    assert kept.columns == frame(spark, rows).columns
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0
