"""The lower tail of the binomial distribution as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    ln,
    sequence,
    sqrt,
    when,
)


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact P(X <= failures) for X ~ Binomial(trials, rate), or 1 if ``failures`` is at least the mean.

    The p-value is at most ``d`` if and only if the one-sided Clopper-Pearson bound at confidence ``1 - d`` is at
    most ``rate``.
    """
    successes = trials - failures
    log_last_term = (
        _log_factorial(trials)
        - _log_factorial(failures)
        - _log_factorial(successes)
        + failures * math.log(rate)
        + successes * math.log1p(-rate)
    )
    # The ratio of term (failures - j) to the last term is below exp(-j * (j - 1) / 2 / failures), so terms before
    # start_index are negligible in double precision. Sum the rest relative to the last term using Horner's rule.
    start_index = greatest(lit(0), failures - ceil(9 * sqrt(failures)) - 10)
    relative_sum = aggregate(
        sequence(start_index, failures),
        lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return when(failures < trials * rate, exp(log_last_term) * relative_sum).otherwise(
        1.0
    )


def _log_factorial(number: Column) -> Column:
    n = number.cast("double")
    stirling = (
        n * ln(n)
        - n
        + ln(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(number <= 20, ln(factorial(number.cast("int")))).otherwise(stirling)
