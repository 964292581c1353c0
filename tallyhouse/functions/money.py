"""Exact arithmetic on monetary amounts and rates.

Spark widens a decimal sum beyond 18 digits, where each value becomes a heap object and takes four times
the space in a shuffle. Sums and quotients are therefore computed on integer cents, with no loss of precision.
"""

CENT = "0.01"

# Precision increases with each level of aggregation.
ORDER_AMOUNT_TYPE = "decimal(14,2)"
MART_AMOUNT_TYPE = "decimal(16,2)"
REPORT_AMOUNT_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(10,4)"


def zero_if_null(value: str) -> str:
    """Replace null with zero. A tinyint zero is used to preserve the value's type."""
    return f"coalesce({value}, 0Y)"


def to_cents(amount: str) -> str:
    return f"bigint(({amount}) * 100)"


def from_cents(cents: str, amount_type: str) -> str:
    return f"cast(({cents}) * {CENT} as {amount_type})"


def sum_money(amount: str, amount_type: str) -> str:
    """Return an aggregate expression for the exact sum, or 0 if there are no non-null values."""
    return from_cents(zero_if_null(f"sum({to_cents(amount)})"), amount_type)


def _rounded_quotient(dividend: str, divisor: str) -> str:
    """Divide integers, rounding half away from zero. Return 0 if either is null or the divisor is 0."""
    adjusted_dividend = f"({dividend}) + abs({divisor}) div if(({dividend}) < 0, -2, 2)"
    return zero_if_null(f"({adjusted_dividend}) div nullif({divisor}, 0)")


def average_amount(total_cents: str, count: str) -> str:
    """Return the average rounded once to the nearest cent, or 0 if the count is 0."""
    return from_cents(_rounded_quotient(total_cents, count), MART_AMOUNT_TYPE)


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return the uncapped ratio of two integers rounded once to four decimal places, or 0 if `denominator` is 0."""
    return f"cast({_rounded_quotient(f'({numerator}) * 10000L', denominator)} * 0.0001 as {RATE_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding. Return 0 if `denominator` is 0."""
    return zero_if_null(f"try_divide({numerator}, {denominator})")
