"""Test customer and order cleaning against hand-computed results. Customer data is synthetic."""

from datetime import date
from math import inf, nan

from pyspark.sql import functions as F

from tests.support import assert_same_rows, customer, make_df, order, collect_rows
from tillroll.plans.cleaning import clean_customers, clean_orders
from tillroll.plans.quality import column_profile, rejected_values
from tillroll.queries.shop import Shop
from tillroll.schemas import RAW_CUSTOMERS, RAW_ORDERS


def test_keeps_latest_customer_record_and_normalizes_fields(spark):
    raw_rows = [
        customer("C1", "  Ada ", " ADA@Shop.Example", None, "2023-1-10"),
        customer("C1", "Old Ada", "old@shop.example", "South", "2022-12-01"),
        customer("C1", "Undated Ada", signup_date="10/01/2025"),
        customer("C2", None, "no-at-sign", " nan", None),
        customer("C3", "\t", "nan", " East\xa0"),
    ]
    assert_same_rows(
        clean_customers(make_df(spark, RAW_CUSTOMERS, raw_rows)),
        [
            ("C1", "Ada", "ada@shop.example", "Unknown", date(2023, 1, 10), True),
            ("C2", None, "no-at-sign", "Unknown", None, False),
            ("C3", "", None, "East", date(2023, 1, 10), False),
        ],
    )


def test_deduplication_breaks_ties_by_stripped_name_then_raw_email_then_region(spark):
    duplicates = [
        customer("N", " b"),
        customer("N", None),
        customer("E", email="a@x.test"),
    ]
    duplicates += [customer("R", region=None), customer(None, "z")]
    retained = [
        customer("N", "a"),
        customer("E", email="Z@x.test"),
        customer("R", region="West"),
    ]
    retained.append(customer(None, "y"))
    expected = clean_customers(make_df(spark, RAW_CUSTOMERS, retained))
    for raw_rows in (duplicates + retained, retained + duplicates + retained):
        assert_same_rows(
            clean_customers(make_df(spark, RAW_CUSTOMERS, raw_rows)), expected
        )


def test_drops_orders_only_when_both_ids_are_null(spark):
    raw_rows = [
        order(),
        order(),
        order(order_id=None),
        order(customer_id=None),
        order(None, None),
    ]
    cleaned_df = clean_orders(make_df(spark, RAW_ORDERS, raw_rows)).select(
        "order_id", "customer_id"
    )
    assert_same_rows(
        cleaned_df, [("O1", "C1"), ("O1", "C1"), (None, "C1"), ("O1", None)]
    )


def test_imputes_missing_amounts_with_median_of_retained_rows_of_any_status(
    spark, either_size
):
    known_rows = [order(amount=10.0), order(amount=20.01, status="refund")]
    known_rows += [order(None, None, amount=9e9), order(product=None, amount=5.0)]
    missing_rows = [order("gap", amount=amount) for amount in (None, nan, inf)]
    missing_rows += [
        order("gap", product=product, amount=None)
        for product in ("Unpriced", None, "lamp")
    ]
    cleaned_df = clean_orders(
        make_df(spark, RAW_ORDERS, known_rows + missing_rows)
    ).filter("order_id = 'gap'")
    expected = [("Lamp", 15.005)] * 3 + [
        ("Unpriced", None),
        (None, None),
        ("lamp", None),
    ]
    assert_same_rows(cleaned_df.select("product", "amount"), expected)


def test_unparseable_order_dates_get_nat_month_key(spark):
    raw_rows = [order(order_date="15/06/2023"), order(order_date="soon")]
    cleaned_df = clean_orders(make_df(spark, RAW_ORDERS, raw_rows)).select(
        "order_date", "order_year_month"
    )
    assert_same_rows(cleaned_df, [(date(2023, 6, 15), "2023-06"), (None, "NaT")])


def test_cleaning_is_idempotent(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    orders = shop.orders.withColumn("order_date", F.col("order_date").cast("string"))
    assert_same_rows(clean_orders(orders.select(RAW_ORDERS.names)), shop.orders)
    customers = shop.customers.withColumn(
        "signup_date", F.col("signup_date").cast("string")
    )
    assert_same_rows(clean_customers(customers), shop.customers)


def test_rejected_value_counts_exclude_nulls_and_dropped_rows(spark):
    raw_rows = [
        order(order_date=" x", status=" Done"),
        order(order_date=None, status="Done"),
        order(status=" "),
        order(status=None),
        order(None, None, order_date="dropped"),
    ]
    expected = [("order_date", " x", 1), ("status", "Done", 2), ("status", "", 1)]
    assert_same_rows(rejected_values(make_df(spark, RAW_ORDERS, raw_rows)), expected)


def test_column_profile_handles_empty_table(spark):
    profile = column_profile({"t": make_df(spark, "word string, price double", [])})
    assert sorted(collect_rows(profile)) == [
        ("t", "price", 0, 0, 0, None, None, None),
        ("t", "word", 0, 0, 0, 0, 0, None),
    ]
