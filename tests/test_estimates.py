"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta
from math import ceil, floor

import pytest

from tests.support import order, collect_rows, run_sql, sample_data_dir, write_tables
from tillroll.queries import estimates


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_data_dir("sf0.01")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    amounts_sql = "SELECT product, list(amount ORDER BY amount) FROM known_amounts GROUP BY product"
    amounts = dict(
        collect_rows(run_sql(data_dir, f"-- uses: known_amounts\n{amounts_sql}"))
    )
    actual = collect_rows(estimates.approx_product_medians(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in amounts.items()
    }
    for product, n, *quantiles in actual:
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(floor((probability - 0.01) * n), 1)
            max_rank = min(ceil((probability + 0.01) * n) + 1, n)
            assert (
                amounts[product][min_rank - 1]
                <= estimate
                <= amounts[product][max_rank - 1]
            )


def test_period_rollups_count_distinct_buyers(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        -- uses: purchases, clean_customers
        SELECT region, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_year_month, order_year_month[:4], 'all']) AS period
              FROM purchases JOIN clean_customers USING (customer_id))
        GROUP BY period, ROLLUP (region)
        """,
    )
    actual = collect_rows(estimates.approx_regional_buyers(spark, data_dir))
    expected = {row[:3]: approx_count(row[3]) for row in collect_rows(exact_counts)}
    assert {row[:3]: row[3] for row in actual} == expected


def test_active_customers_are_estimated_for_every_day(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        -- uses: purchases
        SELECT as_of, count(DISTINCT customer_id)
        FROM (SELECT customer_id, order_date + unnest(range(91))::INTEGER AS as_of FROM purchases)
        WHERE as_of <= (SELECT max(order_date) FROM purchases)
        GROUP BY as_of
        """,
    )
    active_by_day = dict(collect_rows(exact_counts))
    days = [
        min(active_by_day) + timedelta(n)
        for n in range((max(active_by_day) - min(active_by_day)).days + 1)
    ]
    actual = dict(collect_rows(estimates.approx_active_customers(spark, data_dir)))
    assert actual == {
        day: approx_count(active_by_day[day]) if day in active_by_day else 0
        for day in days
    }


def test_customer_is_active_for_90_days_after_order(spark, tmp_path):
    orders = [order(order_date="2024-01-01"), order(order_date="2024-12-31")]
    active_df = estimates.approx_active_customers(
        spark, write_tables(tmp_path, raw_orders=orders)
    )
    assert [count for _, count in sorted(collect_rows(active_df))] == [1] * 91 + [
        0
    ] * 274 + [1]


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    orders = collect_rows(
        run_sql(data_dir, "SELECT customer_id, product FROM raw_orders")
    )
    keys = [key for row in orders for key in zip(("customer_id", "product"), row)]
    counts = Counter(key for key in keys if key[1] is not None)
    total = len(orders)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_keys(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, stats in actual.items():
        assert counts[key] >= 0.005 * total
        assert stats == (pytest.approx(counts[key], abs=0.002 * total), total)


def test_stratified_audit_sample_is_representative(spark, data_dir):
    orders = collect_rows(run_sql(data_dir, "-- uses: clean_orders\nFROM clean_orders"))
    sample = collect_rows(estimates.audit_order_sample(spark, data_dir))
    valid_statuses = ("completed", "pending", "cancelled", "refunded")
    strata = Counter(
        (row[6], row[5] if row[5] in valid_statuses else "other") for row in orders
    )
    expected_sizes = {
        (*stratum, size): min(size, 100) for stratum, size in strata.items()
    }
    assert Counter(row[6:9] for row in sample) == expected_sizes
    assert Counter(row[:3] + row[4:7] for row in sample) <= Counter(
        r[:3] + r[4:] for r in orders
    )
    assert sum(row[9] for row in sample) == pytest.approx(len(orders))
    early_month_count = sum(bool(row[4]) and row[4].day <= 15 for row in orders)
    weighted_estimate = sum(row[9] for row in sample if row[4] and row[4].day <= 15)
    assert weighted_estimate == pytest.approx(early_month_count, abs=0.05 * len(orders))
