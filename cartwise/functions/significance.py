"""Fisher's exact test, computed in log space to avoid underflow."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, ceil, least, lit, log, sequence, sqrt, when

# Lookup table size. From this n on, three terms of Stirling's series reach double precision.
_TABULATED = 64
# Tail terms this many standard deviations past the mode are negligible at double precision.
_TAIL_DEVIATIONS = 10
_TAIL_MARGIN = 60


def log_factorial(n: Column) -> Column:
    lookup_table = lit([math.lgamma(i + 1) for i in range(_TABULATED)])
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = (x + 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + series
    return when(n < _TABULATED, lookup_table[n.cast("int")]).otherwise(stirling)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def log10_hypergeometric_tail(
    overlap: Column, size_a: Column, size_b: Column, total: Column
) -> Column:
    """Return the log10 probability that two random sets share at least ``overlap`` elements.

    The sets have ``size_a`` and ``size_b`` elements out of ``total``. ``overlap`` must be at least
    its expected value, so that the tail terms decrease monotonically.
    """
    log_pmf = (
        _log_choose(size_a, overlap)
        + _log_choose(total - size_a, size_b - overlap)
        - _log_choose(total, size_b)
    )
    cutoff = overlap + ceil(_TAIL_DEVIATIONS * sqrt(overlap)) + _TAIL_MARGIN

    def accumulate_term(acc: Column, k: Column) -> Column:
        return 1 + acc * (size_a - k) / (k + 1) * (size_b - k) / (
            total - size_a - size_b + k + 1
        )

    tail_ratio = aggregate(
        sequence(least(size_a, size_b, cutoff), overlap, lit(-1)),
        lit(0.0),
        accumulate_term,
    )
    return (log_pmf + log(tail_ratio)) / math.log(10)
