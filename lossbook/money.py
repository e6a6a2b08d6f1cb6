"""Exchange rate lookups and exact decimal arithmetic.

Monetary amounts are rounded once, half away from zero, and only when explicitly requested.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import DecimalType

USD = "USD"
# Holds any amount times any rate, with one digit of headroom so that a further addition preserves the scale of 10.
PRODUCT_TYPE = DecimalType(37, 10)
UNROUNDED_TYPE = DecimalType(38, 10)

# Minimum scale Spark retains when a product or quotient would exceed the maximum decimal precision.
_MIN_ADJUSTED_SCALE = 6
_LIMB_BASE = 10**13
# Once a partial result reaches this magnitude, lower-order limbs cannot change its sign.
_DECISIVE_MAGNITUDE = Decimal(10**21)
# Roughly 1,000 times the relative error of a few double-precision multiplications.
_FLOAT_TOLERANCE = 1e-12


def with_exchange_rate(
    df: DataFrame,
    rates: DataFrame,
    currency_col: str,
    date_col: str,
    to_currency: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: the exchange rate on `date_col`, in units of `to_currency` per unit of `currency_col`.

    Rates are joined on the exact date, and a missing rate yields null. Same-currency conversions also require a rate.
    """
    target_rates = rates.filter(col("currency_to") == to_currency).select(
        "actual_date", "currency_from", "avg_rate"
    )
    join_cond = (col(date_col).cast("date") == col("actual_date")) & (
        col(currency_col) == col("currency_from")
    )
    return df.join(
        target_rates.withColumnRenamed("avg_rate", output_col), join_cond, "left"
    ).drop("actual_date", "currency_from")


def with_dollar_rate(
    df: DataFrame,
    rates: DataFrame,
    date_col: str,
    base_currency: str,
    how: str = "left",
) -> DataFrame:
    """Add `dollar_rate`: the exchange rate on `date_col`, in units of `base_currency` per USD.

    A zero rate is treated as missing. An inner join drops rows that have no rate.
    """
    usd_rates = rates.filter(
        (col("currency_from") == USD)
        & (col("currency_to") == base_currency)
        & (col("avg_rate") != 0)
    ).select("actual_date", col("avg_rate").alias("dollar_rate"))
    return df.join(
        usd_rates, col(date_col).cast("date") == col("actual_date"), how
    ).drop("actual_date")


def to_base_currency(amount_col: str, rate_col: str) -> Column:
    """Convert an amount to the base currency using the row's rate. Null amounts default to 0 and null rates to 1."""
    return zeroifnull(amount_col) * coalesce(rate_col, lit(1))


def divide(amount: Column, divisor: Column, scale: int = 2) -> Column:
    """Return the quotient rounded once to `scale` (0 to 6) decimal places, or null if the divisor is 0 or null.

    Spark rounds a high-precision quotient to six decimal places, and rounding that again would turn 0.0049996 into
    0.01. Shifting the decimal point avoids this double rounding by leaving only Spark's own.
    """
    if not 0 <= scale <= _MIN_ADJUSTED_SCALE:
        raise ValueError(f"scale must be from 0 to {_MIN_ADJUSTED_SCALE}, not {scale}")
    shift = 10 ** (_MIN_ADJUSTED_SCALE - scale)
    shifted = try_divide(
        amount.cast("decimal(38,10)"), (divisor * shift).cast("decimal(38,8)")
    )
    return (shifted * shift).cast(f"decimal(30,{scale})")


def compare_products(
    left: Sequence[Column], right: Sequence[Column], factor: Decimal | float
) -> Column:
    """Return a number with the exact sign of `product(left) - factor * product(right)`, or null if any amount is null.

    Each side has one or two amounts with up to 28 integer digits and 10 decimal places, so a product may overflow
    Spark's decimal type. Floating point is used when the sides differ by far more than its rounding error. Closer
    values fall back to exact long multiplication with 13-digit limbs.
    """
    numerator, denominator = (
        Decimal(str(factor)).quantize(Decimal("0.0001")).as_integer_ratio()
    )

    def to_limbs(amount: Column) -> Column:
        high = call_function("div", amount, lit(1000 * _LIMB_BASE))
        middle = call_function("div", amount % (1000 * _LIMB_BASE), lit(1000))
        return array(
            *(
                limb.cast("decimal(13,0)")
                for limb in (high, middle, amount % 1000 * 10**10)
            )
        )

    def multiply_limbs(pair: Column) -> Column:
        (a, b, c), (x, y, z) = (
            [limbs[i] for i in range(3)] for limbs in (pair[0], pair[1])
        )
        return array(a * x, a * y + b * x, a * z + b * y + c * x, b * z + c * y, c * z)

    def accumulate_limb(acc: Column, limb: Column) -> Column:
        clamped = least(
            greatest(acc, lit(-_DECISIVE_MAGNITUDE)), lit(_DECISIVE_MAGNITUDE)
        ).cast("decimal(22,0)")
        return (clamped * _LIMB_BASE + limb).cast("decimal(38,0)")

    def compare_limbs(products: Column) -> Column:
        differences = zip_with(
            products[0],
            products[1],
            lambda lhs, rhs: lhs * denominator - rhs * numerator,
        )
        return aggregate(
            differences, lit(0).cast("decimal(38,0)"), accumulate_limb
        ).cast("double")

    # Bind limbs and products as lambda arguments so Spark plans and evaluates them once instead of at every use.
    pairs = array(
        *(
            array(*(amount.cast(UNROUNDED_TYPE) for amount in [*side, lit(1)][:2]))
            for side in (left, right)
        )
    )
    products = transform(
        transform(pairs, lambda pair: transform(pair, to_limbs)), multiply_limbs
    )
    exact_comparison = transform(array(products), compare_limbs)[0]

    approx_left = math.prod(
        (amount.cast("double") for amount in left), start=denominator
    )
    approx_diff = approx_left - math.prod(
        (amount.cast("double") for amount in right), start=numerator
    )
    return when(
        F.abs(approx_diff) <= _FLOAT_TOLERANCE * F.abs(approx_left), exact_comparison
    ).otherwise(approx_diff)
