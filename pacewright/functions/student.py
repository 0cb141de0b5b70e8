"""Student's t-distribution with integer degrees of freedom, which may vary by row."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cdf(t: Column, dof: Column) -> Column:
    """Return the cumulative probability P(T <= t) with `dof` degrees of freedom."""
    probability = (1 + _central_probability(F.atan(t / F.sqrt(dof)), dof)) / 2
    return F.round(probability, 12)


def critical_value(confidence: float, dof: Column) -> Column:
    """Find the two-sided critical value t such that P(-t <= T <= t) = `confidence`, using bisection."""

    def bisection_step(angle: Column, step: Column) -> Column:
        return angle + F.signum(
            confidence - _central_probability(angle, dof)
        ) * math.pi / F.pow(2, step)

    return F.sqrt(dof) * F.tan(
        F.aggregate(F.sequence(F.lit(3), F.lit(42)), F.lit(math.pi / 4), bisection_step)
    )


def _central_probability(angle: Column, dof: Column) -> Column:
    """Return P(-t <= T <= t), where t = sqrt(dof) * tan(angle) (Abramowitz and Stegun, 26.7.3-4)."""
    sine, cosine = F.sin(angle), F.cos(angle)
    terms = F.when(dof >= 4, F.sequence(dof - 2, F.lit(2), F.lit(-2))).otherwise(
        F.array()
    )
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, k: 1 + (k - 1) / k * cosine * cosine * acc
    )
    odd_dof_probability = (
        (angle + F.when(dof > 1, sine * cosine * series).otherwise(0)) * 2 / math.pi
    )
    return F.when(dof % 2 == 0, sine * series).otherwise(odd_dof_probability)
