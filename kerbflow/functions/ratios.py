"""Ratios, exact rounding and threshold labels.

Rounding a double is unreliable on ties: 1.005 is stored as 1.00499... Every rounded value is
therefore computed from its integer numerator and denominator in decimal arithmetic. This also makes
the result independent of the order in which rows are summed.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any bigint; dividing two values of this type keeps 18 decimal places.
_INTEGRAL_DECIMAL_TYPE = "decimal(20,0)"


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, half_even: bool = False
) -> Column:
    """Divide two integers and round to ``scale`` decimal places; null if the denominator is 0.

    Ties round away from zero (HALF_UP) unless ``half_even`` is set.
    """
    quotient = F.try_divide(
        numerator.try_cast(_INTEGRAL_DECIMAL_TYPE),
        denominator.cast(_INTEGRAL_DECIMAL_TYPE),
    )
    return (F.bround if half_even else F.round)(quotient, scale).cast("double")


def rounded_mean(integer_col: Column | str, scale: int, per: int = 1) -> Column:
    """Aggregate non-null values to their mean, divided by ``per``, to ``scale`` decimal places."""
    return rounded_ratio(F.sum(integer_col), F.count(integer_col) * per, scale)


def to_fixed_point(col_name: str, scale: int) -> Column:
    """Convert a value with ``scale`` decimal places to a scaled integer, e.g. euros to cents."""
    return F.rint(F.col(col_name) * 10**scale).cast("bigint")


def clamp_divisor(divisor: Column) -> Column:
    return F.greatest(divisor, F.lit(1))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100, total)


def label_by_threshold(
    value: Column, labels: Mapping[float, str], default: str
) -> Column:
    """Return the label of the highest threshold that ``value`` strictly exceeds, or ``default``."""
    label = F.lit(default)
    for threshold in sorted(labels):
        label = F.when(value > threshold, labels[threshold]).otherwise(label)
    return label
