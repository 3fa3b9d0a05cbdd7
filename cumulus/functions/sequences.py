"""Per-series numeric kernels run inside Spark tasks on one entity's rows (pandas/NumPy).

Each kernel receives the rows of one country, already small (one row per report
date), and is called from `applyInPandas`; Spark partitions and shuffles the work.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit with unit weights (pool adjacent violators), O(n)."""
    y = np.asarray(values, dtype="float64")
    means: list[float] = []
    sizes: list[int] = []
    for v in y:
        means.append(float(v))
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            total = means[-2] * sizes[-2] + means[-1] * sizes[-1]
            size = sizes[-2] + sizes[-1]
            means[-2:] = [total / size]
            sizes[-2:] = [size]
    return np.repeat(np.array(means, dtype="float64"), sizes)


def monotone_repair(pdf: pd.DataFrame) -> pd.DataFrame:
    """One country's rows (any order) with isotonic fits of Confirmed and Deaths and the fitted deltas."""
    pdf = pdf.sort_values("Date").reset_index(drop=True)
    c_fit = isotonic_fit(pdf["Confirmed"].to_numpy()) if len(pdf) else np.array([], dtype="float64")
    d_fit = isotonic_fit(pdf["Deaths"].to_numpy()) if len(pdf) else np.array([], dtype="float64")
    new = np.full(len(pdf), np.nan)
    if len(pdf) > 1:
        new[1:] = np.diff(c_fit)
    return pd.DataFrame({
        "Country_Region": pdf["Country_Region"],
        "Date": pdf["Date"],
        "Confirmed": pdf["Confirmed"],
        "Deaths": pdf["Deaths"],
        "Confirmed_fit": c_fit,
        "Deaths_fit": d_fit,
        "New_cases_fit": pd.Series(new).where(~np.isnan(new), None),
    })


def doubling_base(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each row, the latest earlier row whose Confirmed is at most half of this row's.

    Candidates are kept on a stack whose values rise from oldest to newest (an
    older row with a value at least as large as a newer one can never be the
    latest qualifying row), so each lookup is a binary search: O(n log n).
    """
    pdf = pdf.sort_values("Date").reset_index(drop=True)
    stack_vals: list[float] = []
    stack_dates: list = []
    base = []
    for date, c in zip(pdf["Date"], pdf["Confirmed"]):
        half = float(c) / 2.0
        i = bisect.bisect_right(stack_vals, half)
        base.append(stack_dates[i - 1] if i > 0 else None)
        while stack_vals and stack_vals[-1] >= float(c):
            stack_vals.pop()
            stack_dates.pop()
        stack_vals.append(float(c))
        stack_dates.append(date)
    out = pd.DataFrame({
        "Country_Region": pdf["Country_Region"],
        "Date": pdf["Date"],
        "Confirmed": pdf["Confirmed"],
        "Base_date": base,
    })
    days = [(d - b).days if b is not None else None for d, b in zip(out["Date"], out["Base_date"])]
    out["Doubling_days"] = pd.array(days, dtype="Int32")
    return out
