"""Edge-case tests for the shared column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit

from merchlake.functions import days, json_text, numbers, text
from merchlake.periods import Period
from merchlake.plans.stock.skus import (
    compute_included_tax,
    round_to_won,
    compute_net_amount,
)


def assert_maps(spark, function, expected):
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("value"))
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


@pytest.mark.parametrize("digits", [0, 1, 2])
@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_avoids_double_rounding(spark, digits, mode):
    pairs = [
        (dividend, divisor)
        for dividend in range(-30, 31)
        for divisor in (-8, -2, 2, 3, 4, 20, 40)
    ]
    pairs += [(10**12 // 2 - 1, 10**12), (10**12 // 2 + 1, 10**12)]
    amount = col("n").cast("decimal(38,2)")
    ratio = numbers.rounded_ratio(
        amount, col("d"), digits, half_even=mode == ROUND_HALF_EVEN
    )

    actual = (
        spark.createDataFrame([*pairs, (1, 0), (None, 1)], "n bigint, d bigint")
        .select(ratio)
        .collect()
    )

    expected = [
        (Decimal(n) / d).quantize(Decimal(10) ** -digits, mode) for n, d in pairs
    ]
    assert [row[0] for row in actual] == [*expected, None, None]


def test_number_parsing_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", "TBD", "12,500", "1e3", " 7", "7\n", "NaN", "9" * 40]
    )
    expected = {"-12.50": Decimal("-12.5"), "+7": 7, **invalid_cases}
    assert_maps(
        spark,
        lambda value: numbers.multiply_and_truncate(
            numbers.parse_decimal(value), lit(1)
        ),
        expected,
    )
    assert_maps(spark, numbers.whole_part, {"-12.99": -12, "007": 7, **invalid_cases})


def test_tax_is_exact_for_arbitrary_precision_prices(spark):
    prices = [
        "0.54999999999",
        "0.55",
        "-0.55",
        "1" + "0" * 18,
        "9" * 19,
        "5.5",
        "-0.004",
        "12500",
        "0.1" + "6" * 60,
    ]
    prices += [
        "0.18" + "3" * 50,
        "0.18" + "3" * 50 + "4",
        "-0.1" + "6" * 60 + "7",
        "123456789012345678.123456789",
    ]
    cases = [(price, units) for price in prices for units in (0, 1, 3, 125, 10**18)]
    amount = numbers.multiply_and_truncate(
        numbers.parse_decimal(col("price")), col("units")
    )
    prices_df = spark.createDataFrame(cases, "price string, units bigint")

    actual = prices_df.select(
        compute_net_amount(amount), compute_included_tax(amount), round_to_won(amount)
    ).collect()

    def round_half_up(value):
        magnitude = int(abs(value) + Fraction(1, 2))
        return None if magnitude >= 2**63 else -magnitude if value < 0 else magnitude

    factors = (Fraction(10, 11), Fraction(1, 11), 1)
    assert actual == [
        tuple(round_half_up(Fraction(price) * units * factor) for factor in factors)
        for price, units in cases
    ]


def test_business_day_rolls_over_at_1500_utc_regardless_of_session_timezone(strained):
    expected = {
        "2026-03-22 14:59:59.999": date(2026, 3, 22),
        "2026-03-22 15:00:00": date(2026, 3, 23),
    }
    assert_maps(
        strained, lambda value: days.business_day(value.cast("timestamp_ntz")), expected
    )


def test_business_hour_ignores_session_timezone_dst_gap(strained):
    expected = {"2026-03-07 17:30:00": datetime(2026, 3, 8, 2)}
    assert_maps(
        strained,
        lambda value: days.truncate_to_business_hour(value.cast("timestamp_ntz")),
        expected,
    )


def test_feed_dates_are_parsed_without_timezone_conversion(spark):
    expected = {
        "Tue, 03 Mar 2026 00:10:00 +0900": date(2026, 3, 3),
        "Fri, 03 Mar 2026": date(2026, 3, 3),
        "Tue, 31 Feb 2026 18:40:00 +0900": None,
        "2026-03-03": None,
    }
    assert_maps(spark, days.feed_day, expected)


def test_core_keywords(spark):
    expected = {
        "Moon Album A ver.": "Moon Album",
        "Moon Cup Version 2": "Moon Cupion 2",
        " [Restock] Moon  Cup ": "Restock Moon  Cup",
        "One (Two)\tThree Four": "One Two Three",
        "()": "",
    }
    assert_maps(spark, text.core_keyword, expected)


def test_markup_is_stripped_in_one_pass(spark):
    expected = {
        "\t<b>A</b> &quot;B&quot; ": 'A "B"',
        "&amp;quot; &lt;3": "&quot; &lt;3",
        "1 < 2": "1 < 2",
    }
    assert_maps(spark, text.strip_markup, expected)


def test_parse_object_rejects_partially_valid_json(spark):
    # Intentionally malformed JSON.
    malformed = [
        '{"a":"x"} tail',
        '{"a":"x"},{"a":"y"}',
        "{'a':'x'}",
        '{"a":"x","b":[tru]}',
        '{"a":"x","b":"cu',
        "",
    ]
    expected = {
        ' {"a":"x"} ': "x",
        '{"a":"{x"}': "{x",
        '{"a":{"b":1}}': None,
        "[1]": None,
        **dict.fromkeys(malformed),
    }
    assert_maps(
        spark,
        lambda value: json_text.scalar_to_string(
            json_text.parse_object(value, "a variant")["a"]
        ),
        expected,
    )


def test_scalar_to_raw_string_preserves_number_formatting(spark):
    def extract_raw_string(value):
        return json_text.scalar_to_raw_string(
            json_text.parse_object(value, "a variant")["a"], value, "$.a"
        )

    long_text = 'x1\\"' * 50_000
    expected = {
        '{"a":1.50}': "1.50",
        '{"b":"2 \\" 3","a":-1e3}': "-1e3",
        f'{{"b":"{long_text}","a":7}}': "7",
    }
    assert_maps(
        spark,
        extract_raw_string,
        {**expected, '{"a":true}': "true", '{"a":null}': None, '{"a":[1]}': None},
    )


def test_top_level_keys(spark):
    expected = {'{"a":1,"a":2,"b":null}': ["a", "b"], '[{"c":{"d":1}},{"e":1}]': ["c"]}
    no_keys = ['["{\\"a\\":1}"]', "[note] text", '{"a":1', '[{"a":1}] x', "[[1]]"]
    assert_maps(spark, json_text.top_level_keys, expected | dict.fromkeys(no_keys))


def test_period_parsing_and_formatting():
    assert Period.parse("2028-02") == Period(date(2028, 2, 1), date(2028, 2, 29))
    assert Period.parse("2026-03-05") == Period(date(2026, 3, 5), date(2026, 3, 5))
    for period_str in ("2026-03-23..2026-03-29", "..2026-03-29", "2026-03-23..", ".."):
        assert str(Period.parse(period_str)) == period_str
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2026-03-29..2026-03-23")
