"""Score column helpers: comparison precision, clipping and storage rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared (thresholds, ranks, ties) at this many decimals, so that
# floating-point summation order cannot flip a comparison.
COMPARE_DECIMALS = 9


def at_precision(score: Column, decimals: int = COMPARE_DECIMALS) -> Column:
    """Round half to even at ``decimals`` places on the scaled double."""
    scale = float(10 ** decimals)
    return F.rint(score * F.lit(scale)) / F.lit(scale)


def clip_scores(score: Column) -> Column:
    """Clamp to [-1, 1]; NaN becomes NULL and NULL stays NULL."""
    s = F.nanvl(score, F.lit(None).cast("double"))
    return F.when(s > 1.0, F.lit(1.0)).when(s < -1.0, F.lit(-1.0)).otherwise(s)


def round_scores(score: Column, places: int = 3) -> Column:
    """Round half to even on the scaled double (0.5015 -> 0.501, 0.1875 -> 0.188 at 3 places).

    The score is first taken at comparison precision, so a value that is a half
    step in exact arithmetic (such as 3/16) rounds the same way whatever the
    floating-point summation order left in its last bits.
    """
    return at_precision(at_precision(score), places)
