"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; bit i is set when it is set in more than
half of the hashes of the document's word shingles.  Two documents are linked
when their fingerprints differ in at most `RADIUS` bits, and documents reachable
over links form one group.

Every bit position gets a non-zero vector of RADIUS + 1 bits.  There is one hash
table for each non-zero vector v; its mask keeps the positions whose vector has
an odd number of bits in common with v.  The vectors of any RADIUS positions leave at
least one v orthogonal to all of them, so two fingerprints that differ in no
more than RADIUS positions agree on all bits kept by some mask.  No pair is
missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.components import connected_components
from cumulus.llm.hot_keys import join_in_parts
from cumulus.llm.storage import stored

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BITS = 64
CHUNK = 1 << 16
# Buckets with more distinct fingerprints than this are linked by single-bit
# changes spread over the cluster instead of inside one task.
BUCKET_LIMIT = 20_000


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased; words are separated by ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    starts, ends = starts[:n].tolist(), ends[width - 1:].tolist()
    counts, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        span = zip(starts[at:at + CHUNK], ends[at:at + CHUNK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in span], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that any `radius` positions are all outside at least one mask."""
    size = 1 << (radius + 1)
    return [
        sum(1 << i for i in range(BITS) if ((i % (size - 1) + 1) & v).bit_count() % 2)
        for v in range(1, size)
    ]


def _linked(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one bucket as all their close pairs would."""
    links, queue, left = [], [], np.arange(len(prints))
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        found = left[near].tolist()
        links += [(at, x) for x in found]
        queue += found
        left = left[~near]
    return links


def _bucket_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within the buckets of `rows`, which are sorted by bucket."""
    prints, docs = rows["print"].to_numpy().view(np.uint64), rows["doc"].to_numpy()
    table, key = rows["table_no"].to_numpy(), rows["key"].to_numpy()
    new = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
    starts = np.concatenate(([0], new, [len(rows)]))
    sizes = np.diff(starts)
    twos = starts[:-1][sizes == 2]
    twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= radius]
    pairs = [np.stack([docs[twos], docs[twos + 1]], axis=1)]
    for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
        if links := _linked(prints[at:at + n], radius):
            pairs.append(docs[at + np.array(links)])
    found = np.concatenate(pairs)
    return pd.DataFrame({"table_no": 0, "print": 0, "a": found[:, 0], "b": found[:, 1]})


def _link_buckets(radius: int, limit: int):
    """A function for mapInPandas over rows sorted by bucket.

    It returns links (a, b).  The rows of a bucket with more than `limit`
    fingerprints come back unlinked, with b null.
    """
    def crowd(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"table_no": rows["table_no"], "print": rows["print"], "a": rows["doc"],
                             "b": pd.array([None] * len(rows), dtype="Int64")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, crowded = None, None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            held = None
            if not len(rows):
                continue
            bucket = lambda i: (rows["table_no"].iat[i], rows["key"].iat[i])
            same = lambda b: ((rows["table_no"] == b[0]) & (rows["key"] == b[1])).to_numpy()
            if crowded and (more := same(crowded)).any():
                yield crowd(rows[more])
                rows = rows[~more].reset_index(drop=True)
                if not len(rows):
                    continue
            last = same(bucket(-1))
            if last.sum() > limit:
                crowded = bucket(-1)
                yield crowd(rows[last])
            else:
                held = rows[last]
            rows = rows[~last]
            if len(rows):
                yield _bucket_links(rows, radius)
        if held is not None and len(held):
            yield _bucket_links(held, radius)

    return run


def _crowd_links(crowd: DataFrame, radius: int) -> DataFrame:
    """Links within crowded buckets, by meeting at fingerprints changed in a few bits.

    Two fingerprints differ in at most `radius` bits exactly when some value is
    at most radius // 2 changes from one and at most radius - radius // 2 from the other.
    The fingerprints around one value are few, however large the bucket.
    """
    far = radius - radius // 2
    changes = []
    for table_no, mask in enumerate(covering_masks(radius)):
        free = [i for i in range(BITS) if not mask >> i & 1]
        changes += [(table_no, _signed(sum(1 << i for i in c)), n) for n in range(far + 1) for c in combinations(free, n)]
    changes = crowd.sparkSession.createDataFrame(changes, "table_no int, change bigint, n int")
    around = (
        crowd.join(F.broadcast(changes), "table_no")
        .select("table_no", F.col("print").bitwiseXOR(F.col("change")).alias("value"), "n", "a")
        .groupBy("table_no", "value")
        .agg(F.min(F.when(F.col("n") <= radius // 2, F.col("a"))).alias("hub"), F.collect_set("a").alias("around"))
        .filter(F.col("hub").isNotNull() & (F.size("around") > 1))
    )
    return around.select(F.col("hub").alias("a"), F.explode("around").alias("b")).filter("a != b")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id reachable over links, the document's own
    included.  A null text counts as empty; texts without words have the
    fingerprint zero and are linked like any other.  Repeated rows stay repeated.
    A row without doc_id keeps a null component_id unless it is linked to a
    document that has one.  Other columns of `docs` are ignored.
    """
    of = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64"), "bigint")
    prints = stored(docs.select("doc_id", of("text").alias("print")), "prints")
    all_firsts = prints.groupBy("print").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("n"))
    firsts = all_firsts.filter("doc is not null")
    tables = F.array(*[
        F.struct(F.lit(t).alias("table_no"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for t, m in enumerate(covering_masks(radius))
    ])
    found = stored(
        firsts.select("print", "doc", F.inline(tables)).repartition("table_no", "key")
        .sortWithinPartitions("table_no", "key", "doc")
        .mapInPandas(_link_buckets(radius, bucket_limit), "table_no int, print bigint, a bigint, b bigint"),
        "found",
    )
    links, crowd = found.filter("b is not null").select("a", "b"), found.filter("b is null")
    if not crowd.isEmpty():
        links = links.union(_crowd_links(crowd, radius))
    roots = connected_components(links)
    groups = all_firsts.join(roots, all_firsts["doc"] == roots["node"], "left").select(
        "print", F.coalesce("root", "doc").alias("component_id"), "n"
    )
    # Copies of one text may be a large part of all documents.
    return join_in_parts(prints, stored(groups, "groups"), "print", F.xxhash64("doc_id")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that follow another of their group; rows without doc_id stay."""
    later = near_duplicate_groups(docs, **options).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
