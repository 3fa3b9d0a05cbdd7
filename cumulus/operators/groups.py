"""Connected groups of things joined by links, one graph per value of a column."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame


def connected_groups(links: DataFrame, within: str) -> DataFrame:
    """The groups that links (`within`, a, b) form; a thing without partners is linked to itself.

    Returns `within`, member, first (the smallest member of its group in code-point
    order) and members (their number).  Each value of `within` is a graph of its own
    that one task handles, so its links must be bounded, as those between the places
    of a lookup are.
    """
    def grouped(rows: pd.DataFrame) -> pd.DataFrame:
        # Kept inside so that it travels with the task and workers need no copy of this package.
        parent: dict[str, str] = {}

        def root(x: str) -> str:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(rows["a"], rows["b"]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        found = pd.DataFrame({within: rows[within].iloc[0], "member": list(parent)})
        found["first"] = found["member"].map(root)
        found["members"] = found.groupby("first")["member"].transform("size")
        return found

    kind = dict(links.dtypes)[within]
    return links.select(within, "a", "b").groupBy(within).applyInPandas(
        grouped, f"{within} {kind}, member string, first string, members bigint"
    )
