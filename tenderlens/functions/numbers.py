"""Column expressions for monetary amounts, ratios and numeric string parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

MILLION = 1e6
BILLION = 1e9

# Signed decimal or scientific notation. Capture groups: integer part, fractional part, exponent.
_NUMBER = r"\A *[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_DIGITS = r"\A\d++\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None))


def is_positive(value: Column) -> Column:
    """Check whether a value is greater than zero and not NaN."""
    return (value > 0) & ~F.isnan(value)


def capped_value(value: Column, cap: float | None) -> Column:
    """Cap positive values at ``cap``, if given. Non-positive values and NaN become null."""
    return F.when(
        is_positive(value), value if cap is None else F.least(value, F.lit(cap))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def percent(part: Column, total: Column, digits: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up if ``digits`` is given."""
    percentage = ratio(part * 100.0, total)
    return percentage if digits is None else F.round(percentage, digits)


def in_units(value: Column, unit: float, digits: int = 2) -> Column:
    """Scale an amount to millions, billions or another unit, rounding half up."""
    return F.round(value / unit, digits)


def is_number_text(text: Column) -> Column:
    """Check for signed decimal or scientific notation, allowing surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given numeric type, returning null if it is invalid.

    A plain cast is both too permissive ('1d', 'Infinity') and too strict ('2020.0' as an integer).
    Integral types accept any in-range integer value, in decimal or scientific notation.
    """
    if not isinstance(data_type, IntegralType):
        return F.when(is_number_text(text), text.try_cast(data_type))
    # The lambda excludes this projection from whole-stage codegen. With a dozen parsed fields,
    # the generated method would be too large to JIT-compile and would run at half the speed.
    is_integer = F.exists(
        F.array(text), lambda x: is_number_text(x) & _is_whole_number(x)
    )
    fallback_expr = F.when(
        is_integer, text.try_cast("decimal(38,0)").try_cast(data_type)
    )
    return F.when(text.rlike(_DIGITS), text.try_cast(data_type)).otherwise(
        fallback_expr
    )


def _is_whole_number(text: Column) -> Column:
    """Check whether a numeric string is an integer, using its digits to avoid precision loss."""
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    decimal_point_pos = F.length(int_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return last_nonzero_pos <= F.greatest(decimal_point_pos, F.lit(0))
