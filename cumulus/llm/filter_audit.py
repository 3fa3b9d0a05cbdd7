"""How document filters interact: what each removes in any order, and its fair share.

Every document gets one bit per filter it fails, and the documents of a part (a
language) are counted by these bits.  A set of filters removes the documents that
fail any of them, which is a cooperative game with the filters as players.  What a
filter removes at a place in an order is the difference of two coalitions.

Its fair share is its Shapley value, the mean over all orders.  It comes from the
Hart-Mas-Colell potential, which is 0 for no filter and otherwise

    P(S) = (v(S) + sum of P(S without i) over the filters i of S) / |S|

where v(S) is what S removes.  The share of i is P(all) - P(all without i).  The
potential is kept times the number of orders, which makes every step a whole number.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.columns import words

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"
# Short, repetitive, shouting, markup, and copies of a text with a smaller doc_id.
FILTERS = "ABCDE"
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text, which is not null, fails each filter that needs no other document."""
    found = words(text)
    n_words, n_distinct = F.size(found), F.size(F.array_distinct(found))
    return {
        "A": n_words < MIN_WORDS,
        "B": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def _bit(name: str, filters: Sequence[str]) -> int:
    return 1 << filters.index(name)


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bits), n, good and toxic.

    Rows with the same text are counted together before they meet in one task, so a text with very many copies is
    no larger than any other.  The row with the smallest doc_id, one row if several have it, is no copy; rows without
    doc_id come last.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(test, _bit(name, FILTERS)).otherwise(0) for name, test in text_failures(text).items()), F.lit(0))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", "failed", "good", "toxic"]
    alike = (
        rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("digest", *kinds)
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *kinds)
    originals = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    with_copies = alike.withColumn("originals", originals).select("*", F.explode(F.array(
        F.struct(F.lit(0).alias("bit"), F.col("originals").cast("bigint").alias("rows")),
        F.struct(F.lit(_bit(COPIES, FILTERS)).alias("bit"), (F.col("n") - F.col("originals")).alias("rows")),
    )).alias("copy"))
    counts = F.col("copy.rows")
    return with_copies.filter(counts > 0).groupBy("part", (F.col("failed") + F.col("copy.bit")).alias("failed")).agg(
        F.sum(counts).alias("n"), F.sum(counts * F.col("good")).alias("good"), F.sum(counts * F.col("toxic")).alias("toxic")
    )


def potentials(removed: Column, players: int) -> Column:
    """The potential of every coalition, times the number of orders; `removed` holds v of every coalition by its bits."""
    def add(known: Column, coalition: Column) -> Column:
        without = [
            F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0)
            for i in range(players)
        ]
        total = sum(without, F.get(removed, coalition) * factorial(players))
        return F.concat(known, F.array(F.call_function("div", total, F.bit_count(coalition).cast("bigint"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << players) - 1)), F.array(F.lit(0).cast("bigint")), add)


def audit_filters(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, per part.

    `counts` has part, failed (bit i for the i-th filter), n, good and toxic, as `count_failures` gives them.  One row
    per part, filter_order and step: documents kept after the step, removed in it, redundant (failing its filter but
    removed earlier), unique_fails (failing its filter only), good_lost and toxic_lost (of those removed), and shapley
    (the documents its filter removes, summed over all orders).  A part without documents has no rows.
    """
    everyone = (1 << len(filters)) - 1
    value = lambda c: F.array(*[
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c))), F.lit(0)) for s in range(everyone + 1)
    ])
    games = counts.groupBy("part").agg(F.sum("n").alias("n"), *[value(c).alias(f"v_{c}") for c in ("n", "good", "toxic")])
    games = games.withColumn("potential", potentials(F.col("v_n"), len(filters)))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = games.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    bits = lambda letters: sum((F.when(letters.contains(f), _bit(f, filters)).otherwise(0) for f in filters), F.lit(0))
    steps = steps.withColumns({
        "before": bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)),
        "own": bits(F.substring("filter_order", F.col("step"), F.lit(1))),
    })
    before, own = F.col("before"), F.col("own")
    after = before + own
    gain = lambda game: F.get(game, after) - F.get(game, before)
    return steps.select(
        "part", "filter_order", "step", (F.col("n") - F.get("v_n", after)).alias("kept"), gain("v_n").alias("removed"),
        (F.get("v_n", own) - gain("v_n")).alias("redundant"),
        (F.get("v_n", F.lit(everyone)) - F.get("v_n", everyone - own)).alias("unique_fails"),
        gain("v_good").alias("good_lost"), gain("v_toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - F.get("potential", everyone - own)).alias("shapley"),
    )
