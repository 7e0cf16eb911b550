"""Poisson probabilities for goal counts from 0 to ``MAX_GOALS``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_GOALS = 20

# Above this mean, all probabilities underflow to 0 and powers of the mean could overflow.
_MAX_MEAN = 1_000


def poisson_pmf(goals: str, mean: str) -> Column:
    """Return the Poisson probability ``P(X = goals)``."""
    mean = f"least({mean}, {_MAX_MEAN})"
    return F.expr(f"exp(-{mean}) * pow({mean}, {goals}) / factorial({goals})")


def poisson_prob_below(goals: str, mean: str) -> Column:
    """Return ``P(X < goals)``, evaluating the truncated exponential series by Horner's method."""
    mean, series = f"least({mean}, {_MAX_MEAN})", "0D"
    for term in range(MAX_GOALS, 0, -1):
        series = f"if({goals} < {term}, 0D, 1D + {mean} * {1 / term}D * {series})"
    return F.expr(f"exp(-{mean}) * {series}")
