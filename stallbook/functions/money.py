"""Monetary arithmetic in whole cents, so sums are exact and independent of row order.

Cents are stored as doubles, which add exactly up to 2**53 cents (90 trillion dollars), where dollar results
also lose cent precision. Doubles cannot overflow here and aggregate much faster than decimals.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    rint,
    signum,
    when,
)

from stallbook.functions.numbers import is_finite

INCOME_COLUMNS = ("sold_price", "shipping_cost_buyer")
EXPENSE_COLUMNS = ("shipping_cost_seller", "market_fees", "cost_of_goods")


def cents(amount: Column | str) -> Column:
    """Convert dollars to whole cents, rounding half away from zero. Null and non-finite amounts become 0.

    The midpoint is compared in dollars, so 1.005 rounds to 101 even though 1.005 * 100 is slightly below 100.5.
    """
    abs_amount = F.abs(amount)
    lower_cents = rint(abs_amount * 100 - 0.5)
    rounded_cents = lower_cents + (abs_amount >= (lower_cents + 0.5) / 100).cast(
        "double"
    )
    return when(is_finite(amount), signum(amount) * rounded_cents).otherwise(0.0)


def cents_to_dollars(amount_cents: Column | str) -> Column:
    """Convert whole cents to dollars. Null (e.g. from an empty sum) and negative zero become 0."""
    return coalesce(amount_cents, lit(0.0)) / 100 + 0.0


def money_sum(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of an amount, in dollars."""
    return cents_to_dollars(F.sum(cents(amount)))


@cache
def net_profit_cents() -> Column:
    """Compute net profit in cents: the buyer's payment minus shipping, fees and cost of goods. Excludes tax."""
    return sum(map(cents, INCOME_COLUMNS)) - sum(map(cents, EXPENSE_COLUMNS))


def net_profit() -> Column:
    """Compute a listing's net profit in dollars."""
    return cents_to_dollars(net_profit_cents())


def currency_text(amount: Column | str) -> Column:
    """Format an amount for display, e.g. `$1,234.50` or `$-3.50`."""
    return concat(lit("$"), format_number(amount, 2))
