"""Test query boundary cases against hand-computed results. All customer data is synthetic."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    customer,
    make_df,
    order,
    collect_rows,
    write_tables,
)
from tillroll.plans.reports import region_customer_counts
from tillroll.queries.catalog import QUERIES
from tillroll.queries.shop import Shop
from tillroll.schemas import RAW_CUSTOMERS

START_TIME = datetime(2026, 1, 1)
LAMP_PRODUCT = ("P1", "Lamp", "Home", 10.0)
CASES = {}


def register_case(
    name: str, columns: str, expected: list[tuple], **tables: list[tuple]
) -> None:
    CASES[name] = columns.split(), expected, tables


def make_feed(*events: tuple[float, tuple]) -> list[tuple]:
    return [
        (n, START_TIME + timedelta(seconds=offset), *row)
        for n, (offset, row) in enumerate(events)
    ]


def amounts(product: str, *values: float | None) -> list[tuple]:
    return [order(product=product, amount=value) for value in values]


def make_orders_on_dates(*order_dates: str) -> list[tuple]:
    return [order(order_date=order_date) for order_date in order_dates]


register_case(
    "ambiguous_date_impact",
    "order_year_month ambiguous_rows revenue_day_first revenue_month_first",
    [("2024-03", 1, 40.0, 30.0), ("2024-12", 0, 0.0, 10.0)],
    raw_orders=make_orders_on_dates(
        "12/03/2024", "13/03/2024", "03/03/2024", "03-12-2024"
    ),
)
# With median 10 and MAD 1, 60 is just within the threshold. Rake has too few rows (nine).
register_case(
    "amount_outliers",
    "product amount median_amount median_deviation",
    [("Lamp", 60.0001, 10.0, 1.0)],
    raw_orders=amounts("Lamp", 9, 9, 9, 9, 10, 10, 11, 11, 60, 60.0001)
    + amounts("Rake", 9, 9, 9, 9, 10, 11, 11, 11, 999),
)
register_case(
    "catalog_fanout_audit",
    "product_name catalog_rows category_count completed_rows extra_rows extra_revenue",
    [("Lamp", 3, 1, 1, 2, 20.0), ("Rake", 2, 0, 0, 0, 0.0)],
    raw_orders=[order(), order(status="refund")],
    raw_products=[
        LAMP_PRODUCT,
        LAMP_PRODUCT,
        ("P2", "Lamp", None, 1.0),
        ("P3", "lamp", "Home", 1.0),
    ]
    + [("P4", "Rake", None, 1.0)] * 2,
)
# Each clipping iteration removes only the largest amount, so a sixth would remove 1000.
register_case(
    "clipped_product_amounts",
    "known_rows kept_rows mean_amount max_amount",
    [(25, 20, 50.95, 1000.0)],
    raw_orders=amounts("Lamp", *[1] * 19, 1e3, 1e5, 1e7, 1e9, 1e11, 1e13),
)
register_case(
    "dashboard_display_rows",
    "row_key label total_text",
    [("C1", "—", "₹12,34,569"), ("C2", "—", "₹-3"), ("C3", "—", "₹0")],
    raw_orders=[
        order("O", f"C{n + 1}", amount=amount)
        for n, amount in enumerate([1234568.5, -2.5, -0.4])
    ],
)
register_case(
    "duplicate_order_audit",
    "order_id row_count version_count completed_rows excess_revenue",
    [("O1", 4, 3, 3, 20.0)],
    raw_orders=[
        order(),
        order(order_date="15/05/2024", status="done"),
        order(amount=25.0),
    ]
    + [order(amount=99.0, status="refund"), order("O2"), order(None), order(None)],
)
register_case(
    "email_quality_by_domain",
    "domain customer_count valid_count missing_count address_count shared_count",
    [("x.y", 3, 3, 0, 2, 2), ("", 1, 0, 0, 1, 0), (None, 3, 0, 2, 1, 0)],
    raw_customers=[
        customer(f"C{n}", email=email)
        for n, email in enumerate(["a@x.y", " A@X.Y", "a@b@x.y", "a@", "a", None, None])
    ],
)
register_case(
    "imputation_impact",
    "product known_rows missing_rows median_amount known_revenue filled_revenue",
    [("Lamp", 4, 2, 1.5, 2.0, 3.0), ("Rake", 0, 1, None, 0.0, 0.0)],
    raw_orders=amounts("Lamp", -1, 0, 3, None, float("inf"))
    + [order(status="cancel"), *amounts("Rake", None)],
)
register_case(
    "revenue_reconciliation",
    "order_revenue fanout_revenue category_revenue no_category_revenue no_region_revenue",
    [(11.0, 10.0, 10.0, 11.0, 1.0)],
    raw_orders=[order(), order("O2", "C2", "Sofa", 1.0)],
    raw_customers=[customer(region=None)],
    raw_products=[LAMP_PRODUCT, ("P2", "Lamp", None, 1.0)],
)
register_case(
    "unmatched_customer_suggestions",
    "customer_id suggested_id candidate_count",
    [(" c1", "C1", 2), ("C 1", None, 0)],
    raw_orders=[order("O", customer_id) for customer_id in ("C1", " c1", "C 1", None)],
    raw_customers=[customer("C1"), customer("c1")],
)
STORED_DATES = {
    "2024-05-15": date(2024, 5, 15),
    "2024-05-15T10:00:00": date(2024, 5, 15),
    "2024-05-15 23:59:59.5+05:30": date(2024, 5, 15),
    "2024-09-02 junk": None,
    "2024-09-02 25:00": None,
    "2024-02-30 10:00": None,
}
register_case(
    "coerce_date",
    "customer_id signup_date",
    list(STORED_DATES.items()),
    raw_customers=[
        customer(date_str, signup_date=date_str) for date_str in STORED_DATES
    ],
)
register_case(
    "category_performance",
    "total_revenue avg_order_value",
    [(4e25, 2e25)],
    raw_orders=amounts("Lamp", 1e25, 3e25),
    raw_products=[LAMP_PRODUCT],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected cases concurrently, since each spends most of its time waiting."""

    def run_case(name: str) -> list[tuple]:
        columns, _, tables = CASES[name]
        data_dir = write_tables(tmp_path_factory.mktemp(name), **tables)
        return collect_rows(QUERIES[name](spark, data_dir).select(columns))

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in query_names}


@pytest.mark.parametrize("name", CASES)
def test_boundary_case_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])


def test_amount_overflow_error_includes_order_id(spark, tmp_path):
    shop = Shop(spark, write_tables(tmp_path, raw_orders=[order("O77", amount=1e30)]))
    with pytest.raises(PySparkException, match="order O77"):
        shop.monthly_revenue.collect()


def test_region_counts_use_distinct_customer_ids(spark):
    customers = make_df(spark, RAW_CUSTOMERS, [customer(), customer(), customer(None)])
    assert collect_rows(region_customer_counts(customers)) == [("North", 1)]
