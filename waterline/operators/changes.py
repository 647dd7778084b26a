"""Lasting shifts in a series of daily values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from heapq import heappush, heappushpop
from statistics import median

import pyarrow as pa

MIN_DAYS = 7
PENALTY = 8
RESULT = "feed string, headend_meter_id string, onset_date date, usage_before double, usage_after double"


def spreads(values: list[int], shortest: int) -> list[list[int | None]]:
    """For each first and last+1 place, the sum of distances from the median of the values between.

    That sum is the upper half's total less the lower half's, kept in two heaps while the
    period grows by one value at a time. Periods shorter than ``shortest`` have None.
    """
    table = []
    for first in range(len(values)):
        low, high, total, row = [], [], 0, [None] * (len(values) + 1)
        for end in range(first + 1, len(values) + 1):
            x = values[end - 1]
            if len(low) == len(high):
                up = heappushpop(low, -x)  # the largest of the lower half and x moves up
                heappush(high, -up)
                total -= x + 2 * up
            else:
                down = heappushpop(high, x)
                heappush(low, -down)
                total += x - 2 * down
            if end - first >= shortest:
                # with an odd number the middle value is its own median
                row[end] = total - (high[0] if len(high) > len(low) else 0)
        table.append(row)
    return table


def cuts(values: list[int], shortest: int = MIN_DAYS, penalty: int = PENALTY, least: int = 1) -> list[int]:
    """Where to cut the values so that distances from each period's median, plus a penalty per cut, are smallest.

    The penalty is ``penalty`` times the median step from one value to the next, taken as
    at least ``least``. Of equal costs the one with the fewest cuts counts, then the
    earliest cuts. Whole numbers keep equal costs equal.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    steps = sorted(abs(a - b) for a, b in zip(values, values[1:]))
    twice = max(steps[(n - 2) // 2] + steps[(n - 1) // 2], 2 * least)
    cost = spreads(values, shortest)
    best: list[tuple[int, int, int] | None] = [None] * n  # of the values from here on: twice the cost, cuts, next cut
    for first in range(n - shortest, -1, -1):
        options = [(2 * cost[first][n], 0, n)]
        options += [(2 * cost[first][at] + penalty * twice + best[at][0], best[at][1] + 1, at) for at in range(first + shortest, n - shortest + 1)]
        best[first] = min(options)
    found, at = [], best[0][2]
    while at < n:
        found.append(at)
        at = best[at][2]
    return found


def change_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shifts of each meter; a row holds a meter and its days in order, each with consumption in hundredths."""
    for batch in batches:
        rows = []
        for meter in batch.to_pylist():
            days: list[dt.date] = [d["day"] for d in meter["days"]]
            values = [d["hundredths"] for d in meter["days"]]
            found = cuts(values, least=100)
            usage = [median(values[a:b]) / 100 for a, b in zip([0, *found], [*found, len(values)])]
            rows += [(meter["feed"], meter["headend_meter_id"], days[at], *usage[k:k + 2]) for k, at in enumerate(found)]
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = [pa.string(), pa.string(), pa.date32(), pa.float64(), pa.float64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                              ["feed", "headend_meter_id", "onset_date", "usage_before", "usage_after"])
