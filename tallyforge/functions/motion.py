"""Acceleration magnitude and step length models."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from tallyforge.functions.numeric import as_column

# Factors that convert a root of the peak acceleration (m/s²) to a step length in metres.
SQRT_MODEL_FACTOR = 0.35
WEINBERG_FACTOR = 0.55


def magnitude(*axes: Column | str) -> Column:
    """Return the Euclidean norm of the axes. Gravity is not subtracted."""
    return sqrt(reduce(operator.add, (axis * axis for axis in map(as_column, axes))))


def step_length_sqrt(
    peak_height: Column | str, factor: float = SQRT_MODEL_FACTOR
) -> Column:
    """Estimate step length as proportional to the square root of the peak acceleration."""
    return factor * sqrt(peak_height)


def step_length_weinberg(
    peak_height: Column | str, factor: float = WEINBERG_FACTOR
) -> Column:
    """Apply Weinberg's fourth-root model, using peak height instead of peak-to-trough range."""
    return factor * F.pow(peak_height, 0.25)
