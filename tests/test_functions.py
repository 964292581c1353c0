import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.functions.dates import (
    datetime_from_micros,
    timestamp_literal,
    utc_date,
    utc_month,
)
from tallyhouse.functions.money import (
    MART_AMOUNT_TYPE,
    average_amount,
    rounded_ratio,
    safe_divide,
    sum_money,
)
from tallyhouse.functions.text import lower_trim, is_in, upper_trim
from tallyhouse.operators.frames import create_small_df
from tests.shops import instant


def divide_half_up(dividend: int | Decimal, divisor: int, unit: str) -> Decimal:
    return (
        (Decimal(dividend) / divisor).quantize(Decimal(unit), ROUND_HALF_UP)
        if divisor
        else Decimal(0)
    )


def test_division_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (a, b) for a in range(-40, 41) for b in (*range(-8, 9), 20_000, -20_000, 20_001)
    ]
    pairs += [
        (rng.randint(-(10**13), 10**13), rng.randint(10**8, 10**9)) for _ in range(200)
    ]
    result_df = create_small_df(spark, pairs, "a bigint, b int").selectExpr(
        "*", average_amount("a", "b"), rounded_ratio("a", "b")
    )

    for a, b, average, ratio in result_df.collect():
        assert average == divide_half_up(Decimal(a) / 100, b, "0.01")
        assert ratio == divide_half_up(a, b, "0.0001")


def test_division_returns_zero_for_null_operand_or_zero_divisor(spark):
    df = create_small_df(spark, [(None, 3), (3, None), (3, 0)], "a bigint, b bigint")
    assert (
        df.selectExpr(
            average_amount("a", "b"), rounded_ratio("a", "b"), safe_divide("a", "b")
        ).collect()
        == [(0, 0, 0)] * 3
    )


def test_sum_money_is_exact_beyond_double_precision(spark):
    amounts = [(Decimal("9999999999.99"),)] * 9_999 + [(Decimal("-0.02"),), (None,)]
    df = create_small_df(spark, amounts, "amount decimal(12,2)")
    assert df.selectExpr(sum_money("amount", MART_AMOUNT_TYPE)).first()[0] == Decimal(
        "99989999999899.99"
    )
    assert (
        df.filter("false").selectExpr(sum_money("amount", MART_AMOUNT_TYPE)).first()[0]
        == 0
    )


def test_dates_use_utc_regardless_of_session_timezone(distant_spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00",
    ]
    for timestamp in map(instant, timestamps):
        literal = timestamp_literal(timestamp)
        day, month, micros = distant_spark.sql(
            f"select {utc_date(literal)}, {utc_month(literal)}, unix_micros({literal})"
        ).first()
        assert (day, month) == (
            timestamp.date(),
            date(timestamp.year, timestamp.month, 1),
        )
        assert datetime_from_micros(micros) == timestamp


def test_normalization_trims_only_spaces_and_uses_full_unicode_case_mapping(spark):
    texts = [
        "  Paid ",
        "\tWeb\t",
        " de",
        "Straße",
        "İSTANBUL",
        "ΟΔΟΣ",
        "ﬁn",
        "a  b",
        "",
    ]
    df = create_small_df(spark, zip(texts), "text string").selectExpr(
        "text", lower_trim("text"), upper_trim("text")
    )
    for text, lowercased, uppercased in df.collect():
        assert (lowercased, uppercased) == (
            text.strip(" ").lower(),
            text.strip(" ").upper(),
        )


def test_is_in_escapes_quotes_and_backslashes(spark):
    codes = ("men's", "a\\b", '"')
    df = create_small_df(spark, zip([*codes, "mens", None]), "code string")
    assert [row[0] for row in df.selectExpr(is_in("code", codes)).collect()] == [
        True,
        True,
        True,
        False,
        None,
    ]
