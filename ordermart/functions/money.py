"""Exact decimal money arithmetic.

Amounts stay decimals until the very end: rounding is half away from zero on
the exact value, and products and quotients are computed in steps that need no
intermediate rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.rules import BASE_CURRENCY

MONEY = DecimalType(38, 2)
WHOLE = DecimalType(38, 0)


def round_money(col: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and widen it to decimal(38, scale)."""
    return F.round(col, scale).cast(DecimalType(38, scale))


def _cut(col: Column, scale: int) -> Column:
    """Drop the decimals after ``scale``, toward zero."""
    return F.when(col < 0, F.ceil(col, F.lit(scale))).otherwise(F.floor(col, F.lit(scale)))


def cut_amount(amount: Column) -> Column:
    """An amount without the decimals after the fourth: it still rounds to the same cents."""
    return _cut(amount, 4).cast(DecimalType(38, 4))


def exact_product(amount: Column, rate: Column) -> Column:
    """amount * rate for any declared amount and rate, without the decimals after the fourth.

    Rounded to cents, that is the exact product rounded once.  The whole units
    and the fraction are multiplied apart, for no decimal holds the digits of
    both.  A product of more than 34 digits before the point is NULL.
    """
    amount, rate = amount.cast(DecimalType(38, 6)), rate.cast(DecimalType(19, 4))
    units = _cut(amount, 0).cast(DecimalType(32, 0))
    fraction = (amount - units).cast(DecimalType(7, 6))
    product = F.try_add(F.try_multiply(units, rate), _cut(fraction * rate, 4).cast(DecimalType(20, 4)))
    return product.cast(DecimalType(38, 4))


def exact_quotient(amount: Column, rate: Column) -> Column:
    """An amount in cents divided by a positive rate, rounded half away from zero once.

    Computed on whole numbers: twice the amount plus the rate, less what the
    doubled rate leaves over, divides without a remainder.  For amounts below
    10^30; a quotient beyond that is NULL.
    """
    divisor = (rate.cast(DecimalType(19, 4)) * 10000).cast(WHOLE)
    numerator = (F.abs(amount).cast(MONEY) * 2_000_000).cast(WHOLE) + divisor
    cents = F.try_divide(numerator - numerator % (divisor * 2), divisor * 2)
    return (F.when(amount < 0, -cents).otherwise(cents) / 100).cast(MONEY)


def local_currency(code: Column, base: str = BASE_CURRENCY) -> Column:
    """The currency a line converts to: its code, or the base currency when NULL."""
    return F.coalesce(code, F.lit(base))


def local_amount(amount: Column, currency: Column, rate: Column, base: str = BASE_CURRENCY) -> Column:
    """Amount in local currency: amount * rate unless the currency is the base.

    ``currency`` must already be resolved (see :func:`local_currency`); a
    foreign line without a rate gives NULL, a base-currency line ignores its rate.
    """
    return F.when(currency != F.lit(base), exact_product(amount, rate)).otherwise(cut_amount(amount))
