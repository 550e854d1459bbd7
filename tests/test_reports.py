"""Test edge cases of joins, reports and dashboard views against hand-computed results."""

from datetime import date

import pytest

from tests.support import customer, make_df, order, collect_rows
from tillroll.plans import dashboard, reports
from tillroll.plans.cleaning import clean_customers, clean_orders, typed_orders
from tillroll.plans.enrichment import join_customers, join_products
from tillroll.plans.lines import build_order_lines
from tillroll.plans.quality import count_unmatched_orders
from tillroll.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, REPORT_SCHEMAS

LAMP_PRODUCT = ("P1", "Lamp", "Home", 25.0)


@pytest.fixture
def report(spark):
    """Return a function that computes a report from raw rows, in its published sort order."""

    def compute_report(name, orders, customers=(customer(),), products=(LAMP_PRODUCT,)):
        reports_by_name = reports.all_reports(
            clean_orders(make_df(spark, RAW_ORDERS, orders)),
            clean_customers(make_df(spark, RAW_CUSTOMERS, customers)),
            make_df(spark, RAW_PRODUCTS, products),
        )
        return collect_rows(reports.order_report(reports_by_name[name], name))

    return compute_report


def test_null_join_keys_match_only_when_null_safe(spark, either_size):
    orders_df = make_df(spark, "customer_id string, product string", [(None, None)])
    customers_df = make_df(spark, "customer_id string, name string", [(None, "Nobody")])
    products_df = make_df(
        spark, "product_name string, category string", [(None, "Odd")]
    )
    for null_safe, expected in ((False, (None, None)), (True, ("Nobody", "Odd"))):
        joined_df = join_products(
            join_customers(orders_df, customers_df, null_safe), products_df, null_safe
        )
        assert collect_rows(joined_df.select("name", "category")) == [expected]


def test_conflicting_column_names_get_suffixes(spark):
    df = make_df(spark, "customer_id string, note string", [("C1", "hello")])
    assert join_customers(df, df).columns == [
        "customer_id",
        "note_order",
        "note_customer",
    ]


def test_match_with_null_name_or_product_id_counts_as_matched(spark):
    orders = [order(), order(customer_id=None), order(customer_id="c1", product="lamp")]
    counts_df = count_unmatched_orders(
        make_df(spark, RAW_ORDERS, orders),
        make_df(spark, RAW_CUSTOMERS, [customer(name=None)] * 2 + [customer(None)]),
        make_df(spark, RAW_PRODUCTS, [(None, "Lamp", None, None)] * 2),
    )
    assert collect_rows(counts_df) == [(3, 2, 1, 1, 1)]


def test_monthly_revenue_counts_duplicate_products_and_sorts_undated_last(report):
    orders = [
        order(order_date="?"),
        order(order_date="2024-02-01", product="Unpriced", amount=None),
        order(order_date="2024-03-01", status="Done"),
        order(order_date="2024-01-31", amount=-1.5, customer_id=None),
    ]
    expected = [("2024-01", -3.0), ("2024-02", 0.0), ("NaT", 20.0)]
    assert (
        report("monthly_revenue", orders, products=[LAMP_PRODUCT, LAMP_PRODUCT])
        == expected
    )


def test_duplicate_product_names_are_weighted_without_join_fan_out(spark):
    orders_df = typed_orders(
        make_df(spark, RAW_ORDERS, [order(), order(product="Unlisted")])
    )
    products_df = make_df(
        spark, RAW_PRODUCTS, [(f"P{n}", "Lamp", "Home", n / 2) for n in range(1000)]
    )
    lines_df = build_order_lines(orders_df, products_df)
    assert lines_df.count() == 2
    for df in (lines_df, join_products(orders_df, products_df)):
        assert collect_rows(reports.monthly_revenue(df)) == [("2024-05", 10_010.0)]
        assert collect_rows(reports.category_performance(df)) == [
            ("Home", 10_000.0, 10.0, 1000)
        ]


def test_churn_cutoff_is_ninety_days_before_latest_order_of_any_status(report):
    orders = [
        order(customer_id="anchor", order_date="2024-06-19", status="cancelled"),
        order(customer_id="C1", order_date="2024-03-21", amount=30.0),
        order(customer_id="C2", order_date="2024-03-20", amount=20.0),
        order(customer_id="C3", order_date=None),
    ]
    assert report("top_customers", orders) == [
        ("C1", "Ada", "North", 30.0, date(2024, 3, 21), False),
        ("C2", None, None, 20.0, date(2024, 3, 20), True),
        ("C3", None, None, 10.0, None, False),
    ]


def test_top_customers_breaks_ties_by_lowest_id(report):
    ids = [f"C{number:02}" for number in range(12)]
    top_rows = report(
        "top_customers",
        [order(customer_id=customer_id) for customer_id in reversed(ids)],
    )
    assert [row[0] for row in top_rows] == ids[:10]


def test_category_metrics_round_half_even_and_skip_nulls_per_column(report):
    products = [(name, name, name.upper(), 1.0) for name in "abcd"]
    orders = [order(product="a", amount=0.125), order(product="b", amount=0.135)]
    orders += [order(product="c", amount=None), order(product="unlisted")]
    orders += [order(product="d", amount=4.0), order(None, product="d", amount=2.0)]
    assert report("category_performance", orders, products=products) == [
        ("D", 6.0, 3.0, 1),
        ("B", 0.14, 0.14, 1),
        ("A", 0.12, 0.12, 1),
        ("C", 0.0, None, 1),
    ]


def test_regional_analysis_keeps_regions_without_sales_and_excludes_unmatched_orders(
    report,
):
    customers = [customer(), customer("C2"), customer("C3", region=None)]
    customers.append(customer(None, region="Ö"))
    orders = [order(amount=10.01), order(customer_id="ghost"), order(customer_id=None)]
    assert report("regional_analysis", orders, customers) == [
        ("North", 2, 1, 10.01, 5.0),
        ("Unknown", 1, 0, 0.0, 0.0),
        ("Ö", 0, 0, 0.0, None),
    ]


def test_kpi_summary_keeps_top_customer_with_null_name(spark):
    monthly_df = make_df(
        spark, REPORT_SCHEMAS["monthly_revenue"], [("2024-01", 0.1), ("NaT", 0.2)]
    )
    top_rows = [
        ("C2", "Bo", None, 9.0, None, True),
        ("C1", None, None, 9.0, None, False),
    ]
    summary_df = dashboard.build_kpi_summary(
        monthly_df, make_df(spark, REPORT_SCHEMAS["top_customers"], top_rows)
    )
    assert collect_rows(summary_df) == [(0.3, 2, None, 9.0, 1)]


def test_month_filter_keeps_undated_rows_only_without_upper_bound(spark):
    months_df = make_df(
        spark, "order_year_month string", [("2024-01",), ("2024-02",), ("NaT",)]
    )
    assert collect_rows(dashboard.filter_month_range(months_df, "2024-02")) == [
        ("2024-02",),
        ("NaT",),
    ]
    assert collect_rows(dashboard.filter_month_range(months_df, "", "2024-01")) == [
        ("2024-01",)
    ]


def test_search_is_literal_and_does_not_match_across_columns(spark):
    customers = [("5%", None), ("Émile", "Coast"), (None, None)]
    df = make_df(spark, "name string, region string", customers)
    match_counts = {
        term: dashboard.search_rows(df, term).count()
        for term in ("", "%", "_", "éM", "eco")
    }
    assert match_counts == {"": 3, "%": 1, "_": 0, "éM": 1, "eco": 0}


def test_names_sort_alphabetically_with_nulls_last_in_both_directions(
    spark, either_size
):
    names = ["", "a", "A", "b", "B", "é", "z"]
    customers = [
        (f"C{number}", name, 1.0)
        for number, name in enumerate([None, *reversed(names)])
    ]
    df = make_df(
        spark, "customer_id string, name string, total_spend double", customers
    )
    for ascending, expected in ((True, names), (False, names[::-1])):
        ranked_df = dashboard.sort_rows(df, "name", ascending).select(
            "position", "name"
        )
        assert sorted(collect_rows(ranked_df)) == list(
            enumerate([*expected, None], start=1)
        )
