"""Secret scan: credentials by pattern, and random-looking strings by sliding-window entropy.

Candidate strings are long runs of key characters that mix letters and digits.  A
window slides over each, with a running count of every character in it.  A step
changes two counts and the two terms of the Shannon entropy that depend on them, so
it costs the same for any window.  A candidate is reported when its most random window exceeds the
limit for its character class, unless it reads as a path of words.  Credentials found
by pattern, placeholders and UUIDs are cut out first, so what stands next to them is
still scanned.

Texts are scanned in parts that end where no secret can go on, so the time grows with
the length of a text, also of one with very many secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.columns import let

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_CHARS = 6
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Bits per character above which a window looks random, by the narrowest class that holds the candidate.
ENTROPY_LIMITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^(?:[0-9a-z]+|[0-9A-Z]+)$", 3.6), (r"", 3.8))
# Paths and hyphenated words are no secrets.  The repeats are possessive, so a path of any length takes no stack.
WORDY = r"^[A-Za-z]*+(?:[/_=-]++(?:[A-Za-z]++|[0-9]++))++[/_=-]*+$"
# The characters of a candidate, and how many windows are looked at before asking whether one was random.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRETCH = 500
# No secret goes over these: a character that no pattern has, or a space that stands beside no colon or equals sign.
BORDER = r"""(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<![\x20:=])\x20(?![\x20:=]))"""
PART = rf"(?s).{{1,4000}}(?:{BORDER}|\z)|.+?(?:{BORDER}|\z)"
# Parts of long strings that are no secrets: UUIDs, the sample key of a cloud provider's manuals, and parts between
# separators that hold a placeholder or a run of the alphabet.
HARMLESS = (
    r"(?<![A-Za-z0-9+])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9+])|wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|"
    r"[A-Za-z0-9+]*(?i:abcdefgh|01234567|example|placeholder|xxxx)[A-Za-z0-9+]*)"
)
MASK = "[REDACTED]"

Span = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Where a pattern matches, leftmost and without overlaps, as an array of Span."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(gaps, found, lambda g, f: F.struct(F.length(g).alias("gap"), F.coalesce(F.length(f), F.lit(0)).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{Span}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + x["size"]).alias("end"))
        return F.struct((begin + x["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The text after the last match is the last gap and has no match of its own.
    spans = F.slice(F.aggregate(lengths, start, step)["spans"], 1, F.size(found))
    if kind == "assign":
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
        spans = let(values, lambda v: F.filter(spans, lambda s, i: F.length(F.get(v, i)) >= MIN_VALUE_CHARS))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{Span}>"))


def _codes(value: Column) -> Column:
    """Each character's number in SYMBOLS."""
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)


def _largest_entropy(codes: Column, window: int) -> Column:
    """The largest Shannon entropy, in bits per character, of any whole window of the codes; 0 without one."""
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def counted(done: Column, code: Column, by: int) -> Column:
        """`done` with one more or one less of a character."""
        n = F.get(done["counts"], code)
        counts = F.concat(F.slice(done["counts"], 1, code), F.array(n + by), F.slice(done["counts"], code + 2, len(SYMBOLS)))
        return F.struct(counts.alias("counts"), (done["sum"] + weight(n + by) - weight(n)).alias("sum"), done["best"].alias("best"))

    def step(done: Column, i: Column) -> Column:
        entered = counted(done, F.get(codes, i), 1)
        moved = F.when(i < window, entered).otherwise(let(entered, lambda d: counted(d, F.get(codes, i - window), -1)))
        full = lambda d: F.when(i >= window - 1, math.log2(window) - d["sum"] / window).otherwise(F.lit(0.0))
        return let(moved, lambda d: F.struct(d["counts"], d["sum"], F.greatest(d["best"], full(d)).alias("best")))

    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step)["best"]


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of a string at least that long."""
    return let(_codes(value), lambda codes: _largest_entropy(codes, window))


def _has_random_window(value: Column, limit: Column) -> Column:
    def search(x: Column) -> Column:
        # Neighbouring stretches share all but one character of a window; the search ends with the first random one.
        starts = F.sequence(F.lit(1), F.size(x["codes"]), F.lit(STRETCH))
        entropy = lambda at: let(F.slice(x["codes"], at, STRETCH + WINDOW - 1), lambda part: _largest_entropy(part, WINDOW))
        return F.exists(starts, lambda at: entropy(at) > x["limit"])

    return let(F.struct(_codes(value).alias("codes"), limit.alias("limit")), search)


def _looks_random(value: Column) -> Column:
    limit = F.lit(ENTROPY_LIMITS[-1][1])
    for pattern, bits in reversed(ENTROPY_LIMITS[:-1]):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(WORDY)
    return F.when(mixed, _has_random_window(value, limit)).otherwise(F.lit(False))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the characters of sorted spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        begin = F.greatest(done["at"], s["start"])
        clear = F.substring(text, done["at"] + 1, begin - done["at"])
        blank = F.repeat(F.lit(" "), F.greatest(s["end"] - begin, F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], clear, blank).alias("text"))

    rest = let(F.aggregate(spans, start, step), lambda e: F.concat(e["text"], F.substring(text, e["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def _part_spans(text: Column) -> Column:
    base = F.concat(*[_spans(text, kind, p) for kind, p in PATTERNS.items()])

    def random(rest: Column) -> Column:
        return F.filter(
            _spans(rest, "entropy", CANDIDATE), lambda s: let(F.substring(rest, s["start"] + 1, s["end"] - s["start"]), _looks_random)
        )

    def with_random(known: Column) -> Column:
        cut = F.sort_array(F.concat(known, _spans(text, "entropy", HARMLESS)))
        return F.concat(known, let(let(cut, lambda c: _blanked(text, c)), random))

    return F.sort_array(let(base, with_random))


def _parts(text: Column) -> Column:
    """A text cut at borders that no secret crosses."""
    return F.regexp_extract_all(text, F.lit(PART), F.lit(0))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of Span, sorted; positions are in code points, end exclusive.

    Matches of one pattern never overlap; those of different patterns may.  Random
    strings are only reported where no pattern matches.
    """
    def placed(parts: Column) -> Column:
        ends = F.aggregate(parts, F.array(F.lit(0)), lambda at, p: F.concat(at, F.array(F.element_at(at, -1) + F.length(p))))
        moved = lambda p, at: F.transform(_part_spans(p), lambda s: F.struct(
            (s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")
        ))
        return let(ends, lambda e: F.flatten(F.transform(parts, lambda p, i: moved(p, F.get(e, i)))))

    return let(_parts(F.coalesce(text, F.lit(""))), placed)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its secrets as `spans` (start, kind as an index of KINDS, end).

    A null text has none.  Other columns of `docs` are ignored.
    """
    return docs.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def mask_secrets(text: Column) -> Column:
    """The text with every secret, or run of overlapping ones, replaced by MASK; null stays null."""
    def masked(part: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

        def step(done: Column, s: Column) -> Column:
            clear = F.concat(done["text"], F.substring(part, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK))
            return F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.when((s["start"] < done["at"]), done["text"]).otherwise(clear).alias("text"),
            )

        end = F.aggregate(spans, start, step)
        return let(end, lambda e: F.concat(e["text"], F.substring(part, e["at"] + 1, F.length(part))))

    clean = lambda part: let(_part_spans(part), lambda s: F.when(F.size(s) == 0, part).otherwise(masked(part, s)))
    return F.array_join(F.transform(_parts(text), clean), "")
