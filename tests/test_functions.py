"""Test column-level functions. Email addresses and malformed strings are synthetic."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, settings
from tillroll.functions import dates, display, money, status, text
from tillroll.functions.cells import MISSING_MARKERS, parse_cell, number_text
from tillroll.schemas import DATE, BOOLEAN, DOUBLE, STRING


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Assert that a column function maps each dict key to its value, with ANSI mode on and off."""

    def assert_mapping(column_fn, expected, data_type="string"):
        input_df = make_df(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        results = [
            result
            for (result,) in collect_rows(input_df.select(column_fn(F.col("value"))))
        ]
        assert dict(zip(expected, results)) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_whitespace_stripping_matches_python_strip(check):
    padded = [f"{chr(code)}a b{chr(code)}" for code in [*range(1, 0x3100), 0xFEFF]]
    check(
        text.stripped,
        {value: value.strip() for value in padded} | {None: None, " \t": ""},
    )


def test_normalizes_emails(check):
    cases = {
        " Ada@Shop.EXAMPLE\t": "ada@shop.example",
        " ": None,
        "NaN ": None,
        None: None,
    }
    check(text.tidy_email, cases)


def test_valid_email_requires_dot_after_last_at_sign(check):
    valid = dict.fromkeys(["a@shop.example", "A@SHOP.EXAMPLE", "@.", "a@b@c.d"], True)
    invalid = dict.fromkeys(
        ["shop.example", "a@nodot", "a@b.c@d", "a.b@c", "", None], False
    )
    check(text.is_valid_email, valid | invalid)


def test_trigrams_use_unicode_code_points(check):
    cases = {
        "aaaa": ["aaa"],
        "ab": [],
        "a\nbc": ["a\nb", "\nbc"],
        "😀😁x😀y": ["😀😁x", "😁x😀", "x😀y"],
    }
    check(text.trigrams, cases)


def test_parses_slash_dates_day_first_and_hyphen_dates_month_first(check):
    equivalent_dates = [
        "2024-05-15",
        "15/05/2024",
        "05-15-2024",
        "2024-5-15",
        "15/5/2024",
        "5-15-2024",
    ]
    cases = {"1/6/2023": date(2023, 6, 1), "01-06-2023": date(2023, 1, 6)}
    check(dates.parse_date, dict.fromkeys(equivalent_dates, date(2024, 5, 15)) | cases)


def test_invalid_or_unsupported_dates_parse_to_null(check):
    invalid = ["31/02/2024", "15-05-2024", "05/15/2024", "2023-02-29", "0000-01-01"]
    with_extra_chars = [
        "2024-05-15 10:00:00",
        " 2024-05-15",
        "2024-05-15\n",
        "+2024-05-15",
    ]
    unsupported = [
        "15/05/24",
        "2024/05/15",
        "2024-05",
        "44933",
        "२०२४-05-15",
        "soon",
        "",
        None,
    ]
    check(dates.parse_date, dict.fromkeys(invalid + with_extra_chars + unsupported))


def test_custom_date_formats_are_tried_in_order(check):
    cases = {
        "02.03.2024": date(2024, 2, 3),
        "13.03.2024": date(2024, 3, 13),
        "02x03x2024": None,
    }
    check(lambda value: dates.parse_date(value, ["m.d.y", "d.m.y"]), cases)
    with pytest.raises(ValueError):
        dates.parse_date(F.col("value"), ["dd/MM/yyyy"])


def test_month_keys_are_zero_padded(check):
    cases = {date(2024, 3, 9): "2024-03", date(987, 12, 1): "0987-12", None: None}
    check(dates.month_key, cases, "date")


def test_synonyms_are_case_sensitive_but_valid_statuses_are_not(check):
    spellings = ["done", " done\t", "finished", "COMPLETED", "Completed"]
    completed = dict.fromkeys(spellings, "completed")
    other_synonyms = {
        "canceled": "cancelled",
        "refund": "refunded",
        "in progress": "pending",
    }
    unknown = {"Done": "Done", " CANCELED ": "CANCELED", " ": ""}
    check(
        status.standard_status, completed | other_synonyms | unknown | {None: "pending"}
    )


def test_status_mapping_is_configurable(check):
    cases = {"sent": "shipped", "SHIPPED": "shipped", "done": "done", None: "new"}
    check(
        lambda raw: status.standard_status(
            raw, {"shipped": ["sent"]}, ["shipped"], "new"
        ),
        cases,
    )
    check(
        lambda raw: status.standard_status(raw, {}),
        {"done": "done", "Pending": "pending"},
    )


def test_is_finite_is_false_for_infinity_nan_and_null(check):
    cases = {1.5: True, -1e300: True, inf: False, -inf: False, nan: False, None: False}
    check(money.is_finite, cases, "double")


def test_money_sums_do_not_depend_on_partitioning(spark):
    amounts_df = make_df(
        spark, "amount double", [(0.1,), (0.2,), (1e12,), (-1e12,), (0.005,), (None,)]
    )
    for num_partitions in (1, 4):
        total_df = amounts_df.repartition(num_partitions).agg(money.money_sum())
        assert collect_rows(total_df) == [(Decimal("0.305"),)]


def test_averages_round_exact_quotient_half_to_even(spark):
    rng = Random(1)
    cases = [
        (1250, 1),
        (1350, 1),
        (-1250, 1),
        (0, 3),
        (1250 * 10**9 + 1, 10**9),
        (10**22 + 50, 1),
    ]
    cases += [
        (rng.randrange(-9999, 9999) * 50, rng.randrange(1, 9)) for _ in range(300)
    ]
    totals = [(Decimal(unscaled).scaleb(-4), count) for unscaled, count in cases]
    totals_df = make_df(
        spark, "total decimal(34,4), n long", [*totals, (Decimal(5), 0)]
    )
    actual = collect_rows(
        totals_df.select(money.rounded_average(F.col("total"), F.col("n")))
    )
    expected = [
        round(Fraction(unscaled, 10_000 * count), 2) for unscaled, count in cases
    ]
    assert [value for (value,) in actual] == [*expected, None]


def test_rupees_use_indian_digit_grouping(check):
    cases = {
        1234567.5: "₹12,34,568",
        999.5: "₹1,000",
        12.0: "₹12",
        -0.4: "₹0",
        None: "—",
    }
    check(
        display.rupees,
        cases | {-123456.5: "₹-1,23,457", 1e12: "₹10,00,00,00,00,000"},
        "double",
    )


def test_parse_cell_casts_to_target_type(check):
    check(
        lambda cell: parse_cell(cell, STRING),
        dict.fromkeys(MISSING_MARKERS) | {" NA": " NA"},
    )
    valid_numbers = {"12.5": 12.5, " -3 ": -3.0, "+.5": 0.5, "1E3": 1000.0, "7.": 7.0}
    invalid_numbers = [
        "1,299.00",
        "12d",
        "Infinity",
        "nan",
        "1e999",
        "0x1p3",
        "\t5",
        "5\n",
        ".",
    ]
    check(
        lambda cell: parse_cell(cell, DOUBLE),
        valid_numbers | dict.fromkeys(invalid_numbers),
    )
    valid_dates = dict.fromkeys(
        ["2024-05-15", "2024-05-15 00:00:00"], date(2024, 5, 15)
    )
    check(
        lambda cell: parse_cell(cell, DATE), valid_dates | {"44933": None, "NaT": None}
    )
    check(
        lambda cell: parse_cell(cell, BOOLEAN),
        {"True": True, "false": False, "maybe": None},
    )


def test_formats_large_numbers_without_scientific_notation(check):
    cases = {
        11114900.975: "11114900.975",
        -1e7: "-10000000.0",
        1e7 + 1 / 3: "10000000.333333334",
    }
    check(
        number_text,
        cases | {12.5: "12.5", 1e300: "1.0E300", nan: "NaN", None: None},
        "double",
    )
