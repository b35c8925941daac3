"""Shared column expressions: order lifecycle terms, categories and exact rounding.

Every ratio that is reported rounded is computed from integer numerators and
denominators (counts, cents, microseconds) and rounded exactly, so results do not
depend on floating-point accumulation order or on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Order statuses in funnel order.
FUNNEL_ORDER = ("created", "approved", "processing", "invoiced", "shipped", "delivered", "canceled", "unavailable")
# Statuses that take an order out of demand.
INVALID_STATUSES = ("canceled", "unavailable")

BIG = T.DecimalType(38, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- lifecycle terms

def is_delivered() -> Column:
    return F.col("order_status") == F.lit("delivered")


def is_valid_status() -> Column:
    """Status present and neither canceled nor unavailable (NULL status is not valid)."""
    return F.col("order_status").isNotNull() & ~F.col("order_status").isin(*INVALID_STATUSES)


def delivered_date() -> Column:
    return F.to_date(F.col("order_delivered_customer_date"))


def is_on_time() -> Column:
    """Delivered on or before the promised day; NULL when either side is NULL."""
    return delivered_date() <= F.col("order_estimated_delivery_date")


def is_late() -> Column:
    return delivered_date() > F.col("order_estimated_delivery_date")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds (bigint), NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def lead_micros() -> Column:
    return micros_between("order_purchase_timestamp", "order_delivered_customer_date")


def days_late() -> Column:
    """Whole days from the promised day to the delivery day."""
    return F.datediff(delivered_date(), F.col("order_estimated_delivery_date"))


def purchase_month() -> Column:
    return F.trunc(F.to_date(F.col("order_purchase_timestamp")), "month")


def purchase_date() -> Column:
    return F.to_date(F.col("order_purchase_timestamp"))


def is_weekend_day(c: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` is Monday = 0)."""
    return F.weekday(col(c)) >= 5


def cents(c: str | Column) -> Column:
    """A ``decimal(_,2)`` amount as integer cents in a wide decimal."""
    return (col(c) * 100).cast(BIG)


# ---------------------------------------------------------------- rounding

def round_ratio(num: Column, den: Column, scale: int, multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half away from zero to ``scale`` places, as double.

    ``num`` and ``den`` must be integer valued. NULL when ``den`` is 0 or NULL. The
    quotient is formed exactly in decimal integers: ``(2|n|p + d) div 2d``.
    """
    p = 10 ** scale
    n = num.cast(BIG) * F.lit(multiplier * p).cast(BIG)
    d = den.cast(BIG)
    d_abs = F.abs(d)
    sign = F.signum(n) * F.signum(d)
    q = (F.lit(2).cast(BIG) * F.abs(n) + d_abs).cast(BIG)
    quotient = _idiv(q, (F.lit(2).cast(BIG) * d_abs).cast(BIG))
    return F.when(d != 0, (sign * quotient.cast("double")) / F.lit(float(p)))


def round_ratio_half_even(num: Column, den: Column, scale: int, multiplier: int = 1) -> Column:
    """``multiplier * num / den`` rounded half to even to ``scale`` places, as double."""
    p = 10 ** scale
    n = num.cast(BIG) * F.lit(multiplier * p).cast(BIG)
    d = den.cast(BIG)
    sign = F.signum(n) * F.signum(d)
    a = F.abs(n)
    b = F.abs(d)
    q = _idiv(a, b)
    r = (a - q * b).cast(BIG)
    twice = (r * 2).cast(BIG)
    up = (twice > b) | ((twice == b) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d != 0, (sign * rounded.cast("double")) / F.lit(float(p)))


def _idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative wide decimals (``b > 0``)."""
    return ((a - F.pmod(a, b)) / b).cast(BIG)


def round_decimal(c: Column, scale: int) -> Column:
    """Half-away-from-zero rounding of an exact decimal, returned as double."""
    return F.round(c, scale).cast("double")


def round_money(c: Column) -> Column:
    return round_decimal(c, 2)


def avg_cents(sum_cents: Column, count: Column, scale: int = 2) -> Column:
    """Mean of amounts held as summed cents, in currency units rounded to ``scale``."""
    return round_ratio(sum_cents, count * F.lit(100), scale)


def pct(num: Column, den: Column, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero."""
    return round_ratio(num, den, scale, multiplier=100)


def avg_days(sum_micros: Column, count: Column, scale: int = 1) -> Column:
    """Mean duration in days from summed microseconds and a count."""
    return round_ratio(sum_micros, count * F.lit(MICROS_PER_DAY), scale)


def sum_micros(c: Column) -> Column:
    """Exact sum of microsecond durations (wide decimal, overflow-proof)."""
    return F.sum(c.cast(BIG))


# ---------------------------------------------------------------- categories

def with_category(products: DataFrame, categories: DataFrame, name: str = "category") -> DataFrame:
    """Products with a display category: English name, else source name, else 'Uncategorized'.

    The lookup is a fixed translation table; the planner broadcasts it by its size.
    """
    lookup = categories.select(
        F.col("category_name_portuguese").alias("_cat_key"),
        F.col("category_name_english").alias("_cat_en"),
    )
    joined = products.join(lookup, products["product_category_name"] == lookup["_cat_key"], "left")
    return joined.withColumn(
        name, F.coalesce(F.col("_cat_en"), F.col("product_category_name"), F.lit("Uncategorized"))
    ).drop("_cat_key", "_cat_en")
