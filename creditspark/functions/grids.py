"""Threshold grids and bucketing against them.

Grids follow the evenly spaced rule ``start + i * ((stop - start) / (count - 1))``
with the last point set exactly to ``stop``, computed in doubles, so grid points
compare bit-for-bit with what an analyst computes in NumPy or SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def even_grid(start: float, stop: float, count: int) -> list[float]:
    if count == 1:
        return [float(start)]
    step = (stop - start) / (count - 1)
    pts = [start + i * step for i in range(count)]
    pts[-1] = float(stop)
    return pts


# The grids used by cost curves, frontiers and policy searches.
COST_GRID = (0.01, 0.99, 99)       # misclassification cost and single-threshold frontier
POLICY_PAIR_GRID = (0.01, 0.95, 40)  # approve / review pair search
FAIRNESS_GRID = (0.01, 0.99, 40)   # fairness trade-off


def grid_array(grid: list[float]) -> Column:
    return F.array(*[F.lit(float(g)) for g in grid])


def count_at_or_below(grid: list[float], x: Column) -> Column:
    """Number of grid points <= x: the histogram bucket of x.

    Bucket ``b`` holds ``grid[b-1] <= x < grid[b]``; NULL x gives NULL.  A
    row is below grid point i exactly when its bucket is <= i.
    """
    arr = grid_array(grid)
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda g: g <= x)))
