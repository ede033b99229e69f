"""DuckDB statements that state what a query returns, for testing.

Each ``{name}.sql`` file beside the job modules computes one query's result
the naive way (rows x thresholds, pairs of rows) over tables registered as
views under their own names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_statements() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
