"""Months in which the share of late arrivals of a carrier, an airport or a route moved to a new level."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import flight as ff

KINDS = ["Airline", "Origin", "route"]
MIN_ROWS = 100
CUT_WEIGHT = 3
SHIFTS = ("kind string, value string, month date, flights_before bigint, late_before double, "
          "flights_after bigint, late_after double")


def best_cuts(rows: np.ndarray, late: np.ndarray, cut_weight: float = CUT_WEIGHT) -> list[int]:
    """Where to cut a series of months so that cost within periods and cost of cuts are lowest together.

    A period with m rows, k of them late, costs k - k*k/m. Sums up to each month give any period's
    cost at once, and the best cuts of every rest of the series are found from its end on. On a
    tie the fewest cuts win, then the earliest.
    """
    n, k = np.append(0, np.cumsum(rows)), np.append(0, np.cumsum(late))
    share = k[-1] / n[-1]
    price = cut_weight * math.log(n[-1]) * share * (1 - share)
    months = len(rows)
    cost, cuts, first = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months + 1, int)
    for start in range(months - 1, -1, -1):
        ends = np.arange(start + 1, months + 1)
        held, behind = n[ends] - n[start], k[ends] - k[start]
        more = ends < months
        total = behind - behind * behind / held + cost[ends] + price * more
        parts = cuts[ends] + more
        near = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        best = near[np.argmin(parts[near])]  # the first of the fewest
        cost[start], cuts[start], first[start] = total[best], parts[best], ends[best]
    found, at = [], int(first[0])
    while at < months:
        found.append(at)
        at = int(first[at])
    return found


def monthly_lateness(silver: DataFrame) -> DataFrame:
    """Rows and late rows per series (``kind`` and ``value``) and month."""
    known = silver.filter(F.col("date").isNotNull() & F.col("ArrDelay").isNotNull()).select(
        *KINDS, F.trunc("date", "month").alias("month"), ff.delayed_flag("ArrDelay").alias("late"))
    counts = [known.groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("value"), "month")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late")).filter("value is not null") for kind in KINDS]
    return functools.reduce(DataFrame.unionByName, counts)


def level_shifts(months: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """One row per cut of each series of at least ``min_rows`` rows, with the periods before and after it.

    ``month`` is the first one after the cut. A series is gathered as one row per month, however many flights it has.
    """
    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for series in batch.to_pylist():
                rows, late = (np.array([m[c] for m in series["months"]], float) for c in ("rows", "late"))
                edges = [0, *best_cuts(rows, late), len(rows)]
                periods = [(int(rows[a:b].sum()), float(late[a:b].sum() / rows[a:b].sum())) for a, b in zip(edges, edges[1:])]
                found += [(series["kind"], series["value"], series["months"][at]["month"], *before, *after)
                          for at, before, after in zip(edges[1:], periods, periods[1:])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=[part.split()[0] for part in SHIFTS.split(", ")])
    series = (months.groupBy("kind", "value").agg(F.sum("rows").alias("n"), F.sort_array(F.collect_list(F.struct("month", "rows", "late"))).alias("months"))
              .filter(F.col("n") >= min_rows).drop("n"))
    return series.mapInArrow(shifts, SHIFTS)
