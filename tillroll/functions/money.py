"""Exact decimal arithmetic on monetary amounts.

Tables store amounts as doubles, but a sum of doubles depends on how rows are partitioned, and
imputed amounts end in half paise often enough for that to change a rounded total. Plans therefore
sum decimals and cast back to double only in their final projection.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(34, 4)
TOTAL_TYPE = DecimalType(38, 4)


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Never returns null."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def to_decimal_amount(amount: Column | str) -> Column:
    """Cast an amount to a decimal with four decimal places."""
    return _to_column(amount).cast(AMOUNT_TYPE)


def checked_order_amount() -> Column:
    """Cast `amount` to `AMOUNT_TYPE`, raising an error that identifies the order on overflow."""
    error_message = F.format_string(
        "The amount %s of order %s is too large to add up", "amount", "order_id"
    )
    overflows = F.abs("amount") >= 10.0 ** (AMOUNT_TYPE.precision - AMOUNT_TYPE.scale)
    return F.when(overflows, F.raise_error(error_message)).otherwise(
        to_decimal_amount("amount")
    )


def money_sum(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Aggregate the amounts that satisfy `where` into an exact sum, or 0 if there are none."""
    term = (
        to_decimal_amount(amount)
        if where is None
        else F.when(where, to_decimal_amount(amount))
    )
    return F.coalesce(F.sum(term), F.lit(0).cast(TOTAL_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_average(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half to even to two decimals, or null if `count` is 0.

    Decimal division already rounds its result, so rounding it again risks a double rounding error.
    Instead, the quotient is computed in whole paise and rounded based on the remainder.
    """
    paise = F.abs(to_decimal_amount(total)) * 100
    divisor = F.nullif(count, F.lit(0))
    remainder = paise % divisor
    quotient = ((paise - remainder) / divisor).cast("decimal(33,0)")
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (quotient % 2 == 1)
    )
    signed_paisa = F.when(total < 0, Decimal("-0.01")).otherwise(Decimal("0.01"))
    return (quotient + round_up.cast("int")) * signed_paisa


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
