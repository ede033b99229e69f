"""Safe arithmetic.

Two division rules exist on purpose: derived *features* become missing when a
divisor is zero, while *metrics* read 0.0 for an empty denominator (a rate of
nothing is reported as zero, as in credit reporting).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.0
EMPLOYMENT_SENTINEL = 365243  # DAYS_EMPLOYED value meaning "not employed"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_divide(num, den) -> Column:
    """Feature ratio: NULL when either side is NULL or the divisor is 0."""
    num, den = _c(num).cast("double"), _c(den).cast("double")
    return F.when(den != 0, num / den)


def rate(num, den) -> Column:
    """Metric ratio: 0.0 when the denominator is 0 (or NULL)."""
    num, den = _c(num).cast("double"), _c(den).cast("double")
    return F.coalesce(F.when(den != 0, num / den), F.lit(0.0))


def days_to_years(days) -> Column:
    """Negative day offsets to positive years (a year is 365 days)."""
    return -_c(days).cast("double") / F.lit(DAYS_PER_YEAR)


def clip_at_zero(x) -> Column:
    """Raise negatives to 0 but keep NULL (``greatest`` would turn NULL into 0)."""
    x = _c(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double"))


def is_probability(x) -> Column:
    """True for a finite value in [0, 1]; NaN and infinities fail (NaN sorts above all in Spark)."""
    x = _c(x)
    return x.isNotNull() & (x >= 0.0) & (x <= 1.0)


def is_finite(x) -> Column:
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
