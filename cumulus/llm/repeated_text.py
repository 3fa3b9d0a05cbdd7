"""Remove repeated passages by longest-previous-factor arrays.

A byte goes when it lies in a string of `length` bytes that also starts earlier,
in a document with a smaller id or further up in the same one.  Of every passage
the first occurrence stays.

1. The smallest hash of any short run of bytes inside a string is the string's
   anchor.  Equal strings have equal anchors, and neighbouring strings mostly share
   one, so a text has few.  Anchors that occur once in the corpus are dropped.
2. The text around the others is dealt out by anchor, which brings all strings
   that may be equal together.
3. There, strings are put in suffix order.  The nearest strings above and below one
   that start earlier in the corpus hold its longest earlier match; if either
   agrees on all `length` bytes, the string is a repeat.

An anchor that more places share than one task should hold is settled by
aggregating digests of its strings over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.columns import let
from cumulus.llm.hot_keys import join_in_parts
from cumulus.llm.storage import stored

LENGTH = 100
GRAM = 48
CHUNK = 1 << 18
PLACE_BITS = np.uint64(20)
# Strings put in suffix order at a time, and places that one anchor may bring into a task.
SORTED_STRINGS = 150_000
MOST_PLACES = 300_000


def _over_runs(values: np.ndarray, size: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For every run of `size` values, one value combined from those of its parts."""
    have = 1
    while have * 2 <= size:
        values = combine(values[:-have], values[have:])
        have *= 2
    more = size - have
    return combine(values[:-more], values[more:]) if more else values


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out += b
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def _run_hashes(text: np.ndarray, size: int) -> np.ndarray:
    return _over_runs(text.astype(np.uint64) + np.uint64(1), size, _mix)


def anchors(text: bytes, length: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of all strings of `length` bytes: (anchor, first start, number of starts) for each run that shares one."""
    letters = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(letters) - length + 1, CHUNK):
        hashes = _run_hashes(letters[at:at + CHUNK + length - 1], gram)
        # The low bits hold the place, so the first of equal hashes is the smallest.
        placed = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        smallest = _over_runs(placed, length - gram + 1, np.minimum) & np.uint64((1 << int(PLACE_BITS)) - 1)
        first = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
        yield hashes[smallest[first]].view(np.int64), first + at, np.diff(first, append=len(smallest))


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the nearest place before it that holds a smaller one; -1 if there is none."""
    near = np.arange(-1, len(values) - 1)
    todo = np.arange(len(values))
    while True:
        # Everything between a place and `near` is known not to be smaller, so the search may jump.
        todo = todo[near[todo] >= 0]
        todo = todo[values[near[todo]] >= values[todo]]
        if not len(todo):
            return near
        near[todo] = near[near[todo]]


def repeats(strings: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which strings (rows of equal length) have an equal one at a smaller position."""
    order = np.argsort(strings.view(f"S{strings.shape[1]}")[:, 0], kind="stable")
    ranked = strings[order]
    same_as_above = np.concatenate(([False], (ranked[1:] == ranked[:-1]).all(axis=1)))
    match, place = np.cumsum(~same_as_above), position[order]
    above = nearest_smaller(place)
    below = len(place) - 1 - nearest_smaller(place[::-1])[::-1]
    below[below == len(place)] = -1
    out = np.zeros(len(order), dtype=bool)
    for near in (above, below):
        out[order] |= (near >= 0) & (match[near] == match)
    return out


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _find_anchors(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, docs = [], []
            for doc_id, text in zip(_column(batch, "doc_id").to_pylist(), _column(batch, "text")):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                for part in anchors(text, length, gram) if len(text) >= length else ():
                    found.append(part)
                    docs.append(np.full(len(part[0]), doc_id))
            if found:
                anchor, first, n = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.concatenate(docs)), pa.array(first), pa.array(n.astype(np.int32))],
                    ["anchor", "doc_id", "first", "n"],
                )

    return run


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor occurs more than once."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row waits for the first of the next batch.
        table = pa.Table.from_batches([batch] if held is None else [held[0], batch]).combine_chunks()
        anchor = table.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([held is not None and held[1]], same))
        held = (table.slice(table.num_rows - 1).to_batches()[0], bool(shared[-1]))
        yield from table.slice(0, table.num_rows - 1).filter(pa.array(shared[:-1])).to_batches()
    if held is not None and held[1]:
        yield held[0]


def _cut_places(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                text = _column(row, "text")[0].as_buffer()
                places = pa.RecordBatch.from_struct_array(_column(row, "places").flatten())
                first, n = (_column(places, c).to_numpy() for c in ("first", "n"))
                parts = [text[a:b].to_pybytes() for a, b in zip(first.tolist(), (first + n + length - 1).tolist())]
                doc_id = pa.array(np.full(len(first), _column(row, "doc_id")[0].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [_column(places, "anchor"), doc_id, _column(places, "first"), pa.array(parts, pa.binary())],
                    ["anchor", "doc_id", "first", "part"],
                )

    return run


def _repeated_spans(places: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of repeats among places sorted by anchor, document and start."""
    parts = places.column("part").combine_chunks()
    ends = np.frombuffer(parts.buffers()[1], dtype=np.int32, count=len(parts) + 1, offset=4 * parts.offset).astype(np.int64)
    letters = np.frombuffer(parts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    n = np.maximum(np.diff(ends) - length + 1, 0)
    doc, first = places.column("doc_id").to_numpy(), places.column("first").to_numpy()
    # A place whose whole text stands at an earlier one repeats throughout and needs no sorting.
    text = parts.dictionary_encode().indices.to_numpy()
    earliest = np.unique(text, return_index=True)[1][text]
    copy = (n > 0) & ((doc != doc[earliest]) | (first != first[earliest]))
    copied = doc[copy], first[copy], first[copy] + np.diff(ends)[copy]
    n = np.where(copy, 0, n)
    part = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
    starts = ends[:-1][part] + offset
    # Documents and starts as one number that keeps their order.
    order = np.lexsort((first[part] + offset, doc[part]))
    position = np.empty(len(part), dtype=np.int64)
    moved = np.diff(doc[part][order], prepend=-1) != 0
    moved |= np.diff((first[part] + offset)[order], prepend=-1) != 0
    position[order] = np.cumsum(moved)
    strings = np.lib.stride_tricks.sliding_window_view(letters, length) if len(letters) >= length else None
    repeated = np.zeros(len(part), dtype=bool)
    groups = -(-len(part) // SORTED_STRINGS)
    # Too many strings for one sort are split by content, which keeps equal ones together.
    group = _run_hashes(letters, length)[starts] >> np.uint64(20) if groups > 1 else None
    for g in range(groups):
        own = np.flatnonzero(group % np.uint64(groups) == g) if groups > 1 else np.arange(len(part))
        if len(own):
            repeated[own] = repeats(np.ascontiguousarray(strings[starts[own]]), position[own])
    hit = np.flatnonzero(repeated)
    new = np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(part[hit]) != 0))) if len(hit) else np.zeros(0, dtype=bool)
    last = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(hit) - 1])) if len(hit) else np.zeros(0, dtype=np.int64)
    at = (first[part] + offset)[hit]
    found = doc[part[hit[new]]], at[new], at[last] + length
    return _span_rows(*map(np.concatenate, zip(copied, found)))


SPAN_SCHEMA = "doc_id bigint, begin bigint, end bigint, part binary"


def _span_rows(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, parts: pa.Array | None = None) -> pa.RecordBatch:
    parts = pa.nulls(len(doc), pa.binary()) if parts is None else parts
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64()), parts],
        ["doc_id", "begin", "end", "part"],
    )


def _match_places(length: int, most_places: int, task_strings: int = SORTED_STRINGS):
    """A function for mapInArrow over places sorted by anchor.

    Returns repeated spans.  Places of an anchor with more than `most_places` come
    back as they are, with their text in `part`.
    """
    def unsettled(places: pa.Table) -> pa.RecordBatch:
        first = places.column("first").to_numpy()
        return _span_rows(places.column("doc_id").to_numpy(), first, first, places.column("part").combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, strings, crowded = [], 0, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            anchor = table.column("anchor").to_numpy()
            if crowded is not None:
                more = int(np.searchsorted(anchor, crowded, side="right"))
                if more:
                    yield unsettled(table.slice(0, more))
                table, anchor = table.slice(more), anchor[more:]
            if not len(anchor):
                continue
            held.append(table)
            strings += table.column("part").nbytes - len(anchor) * length
            last = int(np.searchsorted(anchor, anchor[-1]))
            alone = last == 0 and held[0].column("anchor")[0].as_py() == anchor[-1]
            if alone and sum(map(len, held)) > most_places:
                crowded = anchor[-1]
                yield from map(unsettled, held)
                held, strings = [], 0
            elif strings > task_strings and not alone:
                rest = pa.concat_tables(held)
                cut = int(np.searchsorted(rest.column("anchor").to_numpy(), anchor[-1]))
                yield _repeated_spans(rest.slice(0, cut).combine_chunks(), length)
                held = [rest.slice(cut).combine_chunks()]
                strings = held[0].column("part").nbytes - len(held[0]) * length
        if held:
            yield _repeated_spans(pa.concat_tables(held).combine_chunks(), length)

    return run


def _digests(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, begin, part in zip(*(_column(batch, c).to_pylist() for c in ("doc_id", "begin", "part"))):
                n = len(part) - length + 1
                digests = [xxhash.xxh3_128_digest(part[i:i + length]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * n, pa.int64()), pa.array(range(begin, begin + n), pa.int64()), pa.array(digests, pa.binary())],
                    ["doc_id", "begin", "digest"],
                )

    return run


def _settle_crowded(places: DataFrame, length: int) -> DataFrame:
    """Repeated strings of crowded anchors, one span each, by the first place of every digest."""
    strings = places.select("doc_id", "begin", "part").mapInArrow(_digests(length), "doc_id bigint, begin bigint, digest binary")
    firsts = strings.groupBy("digest").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count(F.lit(1)).alias("n"))
    # A very common passage may bring a large part of all strings.
    shared = stored(firsts.filter("n > 1"), "digests")
    later = join_in_parts(strings, shared, "digest", F.xxhash64("doc_id", "begin")).filter(F.struct("doc_id", "begin") > F.col("first"))
    return later.select("doc_id", "begin", (F.col("begin") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most_places: int = MOST_PLACES) -> DataFrame:
    """Byte spans that repeat earlier text: doc_id and an array of (begin, end), in order and apart from each other."""
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    anchored = texts.mapInArrow(_find_anchors(length, gram), "anchor bigint, doc_id bigint, first bigint, n int")
    shared = anchored.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_keep_shared, anchored.schema)
    by_doc = stored(shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "n")).alias("places")), "anchors")
    places = texts.join(by_doc, "doc_id").mapInArrow(_cut_places(length), "anchor bigint, doc_id bigint, first bigint, part binary")
    sorted_places = places.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    found = stored(sorted_places.mapInArrow(_match_places(length, most_places), SPAN_SCHEMA), "repeats")
    spans, crowded = found.filter("part is null").drop("part"), found.filter("part is not null")
    if not crowded.isEmpty():
        spans = spans.union(_settle_crowded(crowded, length))
    span = F.struct("begin", "end")
    merged = F.aggregate(
        F.sort_array(F.collect_list(span)), F.array().cast("array<struct<begin:bigint,end:bigint>>"),
        lambda done, s: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["end"] >= s["begin"], F.lit(False)),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["begin"].alias("begin"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
            ))),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return spans.groupBy("doc_id").agg(merged.alias("spans"))


def _rest_of_character(text: Column, at: Column) -> Column:
    """How many bytes from `at` on belong to a character that starts before it."""
    rest = F.regexp_extract(F.hex(F.substring(text, at.cast("int") + 1, F.lit(3))), "^(?:[89AB][0-9A-F])*", 0)
    return F.length(rest) / 2


def without_repeats(docs: DataFrame, whole_characters: bool = False, **options) -> DataFrame:
    """All rows of `docs` with two more columns: `removed`, the spans cut, and `kept`, the remaining bytes.

    A null text counts as empty.  Rows without doc_id are not compared and stay
    whole.  Rows that share a doc_id are taken for one document.  A span may begin
    or end inside a character.  With `whole_characters`, it keeps the character in
    which it begins and takes all of the one in which it ends.
    """
    spans = repeated_spans(docs, **options).select(F.col("doc_id").alias("span_doc"), F.col("spans").alias("span_list"))
    text = F.coalesce(F.encode(docs["text"], "UTF-8"), F.lit(b""))
    joined = docs.join(spans, docs["doc_id"] == F.col("span_doc"), "left")
    removed = F.coalesce(F.col("span_list"), F.array().cast("array<struct<begin:bigint,end:bigint>>"))
    if whole_characters:
        moved = lambda at: (at + _rest_of_character(text, at)).cast("bigint")
        removed = F.transform(removed, lambda s: F.struct(moved(s["begin"]).alias("begin"), moved(s["end"]).alias("end")))

    def rest(spans: Column) -> Column:
        begins = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(spans, lambda s: s["end"]))
        ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.octet_length(text).cast("bigint")))
        pieces = F.zip_with(begins, ends, lambda a, b: F.substring(text, a.cast("int") + 1, (b - a).cast("int")))
        return F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece))

    kept = F.when(F.col("span_list").isNull(), text).otherwise(let(removed, rest))
    return joined.select(*[docs[c] for c in docs.columns], removed.alias("removed"), kept.alias("kept"))
