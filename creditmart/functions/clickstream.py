"""Row-wise scores over the twenty clickstream signals.

Each score is an unrolled chain of built-in arithmetic, so it stays inside
whole-stage code generation; sums are 64-bit and the mean square is in double.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.schemas import SIGNALS

POSITIVE_SIGNALS = SIGNALS[:10]
NEGATIVE_SIGNALS = SIGNALS[10:]


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def positive_score() -> Column:
    """Sum of the positive values of the first ten signals; NULL counts as 0."""
    return _sum([F.greatest(F.col(s).cast("bigint"), F.lit(0).cast("bigint")) for s in POSITIVE_SIGNALS])


def negative_score() -> Column:
    """Sum of the magnitudes of the negative values of the last ten signals; NULL counts as 0."""
    return _sum([F.greatest(-F.col(s).cast("bigint"), F.lit(0).cast("bigint")) for s in NEGATIVE_SIGNALS])


def total_engagement() -> Column:
    """Sum of |signal| over all twenty; NULL when any signal is NULL."""
    return _sum([F.abs(F.col(s).cast("bigint")) for s in SIGNALS])


def mean_square() -> Column:
    """Sum of squares over twenty, in double; the mean is not subtracted."""
    return _sum([F.col(s).cast("double") * F.col(s).cast("double") for s in SIGNALS]) / F.lit(float(len(SIGNALS)))


def score_columns() -> dict[str, Column]:
    return {
        "positive_behavior_score": positive_score(),
        "negative_behavior_score": negative_score(),
        "total_engagement_score": total_engagement(),
        "behavioral_variance": mean_square(),
    }
