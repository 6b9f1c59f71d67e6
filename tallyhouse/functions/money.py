"""Exact decimal arithmetic that avoids floating point for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, floor, lit, nullif, try_divide, when

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
RATE = "decimal(18,8)"

HALF_CENT = Decimal("0.005")
MAX_MONEY = Decimal("9999999999999999.99")


def round_to_cents(amount: Column, data_type: str = TOTAL) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(data_type)


def scale_amount(amount: Column, factor: str) -> Column:
    """Multiply an amount by an exact decimal factor such as ``"1.15"`` and round to cents."""
    return round_to_cents(amount * lit(Decimal(factor)), MONEY)


def round_posting_amount(signed_amount: Column) -> Column:
    """Return the change in a balance after posting an amount and rounding the result to cents.

    Ties round toward positive infinity: a debit of 5.435 subtracts 5.43 and a credit adds 5.44.
    This is exact if the new balance is non-negative, and lets postings be summed in any order.
    """
    return floor(signed_amount + lit(HALF_CENT), 2).cast(TOTAL)


def ends_in_half_cent(amount: Column) -> Column:
    """Check whether an amount is exactly halfway between two cents."""
    return F.abs(amount % lit(2 * HALF_CENT)) == lit(HALF_CENT)


def total(amount: Column | str, data_type: str = TOTAL) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return coalesce_zero(F.sum(amount), data_type)


def coalesce_zero(amount: Column | str, data_type: str = TOTAL) -> Column:
    return coalesce(amount, lit(0)).cast(data_type)


def safe_divide(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide exactly and round once, with ties away from zero. Return null for a zero divisor.

    Spark's built-in division rounds to as few as six decimal places, so double rounding can be off
    by one in the last digit. Both operands may have up to four decimal places.
    """
    scaled_dividend = (F.abs(dividend).cast("decimal(32,4)") * 10**places).cast(
        "decimal(36,4)"
    )
    abs_divisor = nullif(F.abs(divisor), lit(0)).cast("decimal(26,4)")
    remainder = scaled_dividend % abs_divisor
    rounded = ((scaled_dividend - remainder) / abs_divisor).cast("decimal(32,0)") + (
        remainder * 2 >= abs_divisor
    ).cast("int")
    signed = when((dividend < 0) != (divisor < 0), -rounded).otherwise(rounded)
    return (signed * lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")


def mean(amount: Column | str) -> Column:
    """Return the unrounded mean of a decimal column. ``avg`` adds only four digits of scale."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change, or null if either value is null or ``previous`` is zero."""
    return try_divide(
        (current - previous).cast("double") * 100, previous.cast("double")
    )
