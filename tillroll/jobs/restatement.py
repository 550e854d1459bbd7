"""Restate published reports to account for late-arriving orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import (
    TOTAL_TYPE,
    to_decimal_amount,
    checked_order_amount,
    money_sum,
)
from tillroll.jobs.refresh import store_report
from tillroll.jobs.upserts import OrderStore
from tillroll.operators.columns import as_doubles
from tillroll.operators.joins import lookup_join
from tillroll.operators.medians import log_bucket, compute_histogram_medians
from tillroll.operators.sizing import measured
from tillroll.plans.cleaning import clean_customers, filter_known_amounts, typed_orders
from tillroll.plans.lines import with_product_details
from tillroll.plans.reports import filter_status, build_regional_report
from tillroll.plans.revenue import region_moves
from tillroll.schemas import LONG, DOUBLE, STRING, build_schema
from tillroll.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    TotalsTable,
    merge_totals,
)
from tillroll.sources.folders import join_path, materialize, scratch_scope
from tillroll.sources.sorted_files import build_key_range_filter

MONTH_COLUMN = "order_year_month"


class IncrementalRevenue:
    """Monthly revenue report, updated incrementally from the orders each batch adds and replaces.

    A batch can shift a product's median, which changes imputed amounts even in months outside the
    batch. Two aggregates are therefore kept per product: append-only signed counts of its amounts,
    and its completed sales per month, with null amounts counted separately. A batch reads and
    writes them only for the affected products, and adds the delta to the report. A histogram of
    the amounts is also kept, so medians can be computed without shuffling the full history.
    """

    def __init__(self, spark: SparkSession, base_dir: str, products: DataFrame):
        self.spark = spark
        self.products = products
        self.orders = OrderStore(spark, base_dir)
        report_schema = build_schema(
            order_year_month=STRING, rows=LONG, total_revenue=TOTAL_TYPE
        )
        amounts_schema = build_schema(product=STRING, amount=DOUBLE, rows=LONG)
        histogram_schema = build_schema(product=STRING, slice=LONG, rows=LONG)
        sales_schema = build_schema(
            report_schema, product=STRING, unpriced=LONG, known=TOTAL_TYPE
        )
        self.report = TotalsTable(
            spark, join_path(base_dir, "monthly_revenue"), report_schema, [MONTH_COLUMN]
        )
        self.amounts = AppendTable(
            spark, join_path(base_dir, "product_amounts"), amounts_schema, "product"
        )
        self.slices = AppendTable(
            spark, join_path(base_dir, "product_slices"), histogram_schema, "product"
        )
        self.sales = KeyedTable(
            spark,
            join_path(base_dir, "product_sales"),
            sales_schema,
            ["product", MONTH_COLUMN],
            sorted_by="product",
        )

    def load(self, raw_orders: DataFrame) -> None:
        """Write the initial orders and their report, unless they already exist."""
        self.orders.load(raw_orders)
        self._catch_up()

    def merge(self, deliveries: DataFrame) -> None:
        """Merge rows from the order feed and update the report."""
        self.orders.merge(deliveries)
        self._catch_up()

    def restatement(self) -> DataFrame:
        """Return the initial revenue, current revenue and difference for each month."""
        before = (
            self.report.read(before=1).drop("rows").toDF(MONTH_COLUMN, "revenue_before")
        )
        after = self.report.read().drop("rows").toDF(MONTH_COLUMN, "revenue_after")
        difference = F.zeroifnull("revenue_after") - F.zeroifnull("revenue_before")
        return as_doubles(
            before.join(after, MONTH_COLUMN, "full").withColumn(
                "difference", difference
            )
        )

    def _catch_up(self) -> None:
        """Apply every merged batch not yet in the report, including any from an interrupted run."""
        for batch_id in sorted(
            set(self.orders.table.batches()) - set(self.report.batches())
        ):
            with scratch_scope(self.spark):
                self._apply(typed_orders(self.orders.table.changes(batch_id)), batch_id)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        # Finding the replaced rows scans the order table, so materialize to do that only once.
        changes = materialize(changes) if batch_id else changes
        sign = F.col("sign")
        self._count_amounts(changes, batch_id)
        sales_delta = filter_status(changes).select(
            "product",
            MONTH_COLUMN,
            sign.alias("rows"),
            F.when(F.isnull("amount"), sign).otherwise(0).alias("unpriced"),
            (checked_order_amount() * sign).alias("known"),
        )
        previous_sales = materialize(
            self.sales.read(batch_id, matching=changes.select("product"))
        )
        sales = materialize(
            merge_totals(
                previous_sales.drop("total_revenue"), sales_delta, self.sales.keys
            )
        )
        self.sales.write(self._with_revenue(sales, before=batch_id + 1), batch_id)
        signed_cols = [
            (F.col(name) * sign).alias(name) for name in ("rows", "total_revenue")
        ]
        self.report.add(
            self.sales.changes(batch_id, previous_sales).select(
                MONTH_COLUMN, *signed_cols
            ),
            batch_id,
        )

    def _count_amounts(self, changes: DataFrame, batch_id: int) -> None:
        total_rows = F.sum("rows").alias("rows")
        amounts = filter_known_amounts(changes).withColumnRenamed("sign", "rows")
        # The initial load has no retractions to cancel out, so aggregating is not worth a shuffle.
        if batch_id:
            amounts = (
                amounts.groupBy("product", "amount").agg(total_rows).filter("rows <> 0")
            )
        self.amounts.write(amounts, batch_id)
        bucket_keys = "product", log_bucket(F.col("amount")).alias("slice")
        for pending_id in sorted(
            set(self.amounts.batches()) - set(self.slices.batches())
        ):
            self.slices.write(
                self.amounts.scan([pending_id]).groupBy(*bucket_keys).agg(total_rows),
                pending_id,
            )

    def _with_revenue(self, sales: DataFrame, before: int) -> DataFrame:
        """Add `total_revenue`, computing medians only for products with null amounts to impute."""
        products_to_impute = materialize(
            sales.filter("unpriced > 0").select("product").distinct()
        )
        counts = self.amounts.read(before).filter(
            build_key_range_filter(products_to_impute, "product")
        )
        histogram = self.slices.read(before, matching=products_to_impute)
        medians = compute_histogram_medians(counts, histogram, "product", "amount")
        amount = F.zeroifnull("known") + F.zeroifnull(
            to_decimal_amount("median") * F.col("unpriced")
        )
        enriched = with_product_details(
            lookup_join(sales, measured(medians), ["product"]), self.products
        )
        return enriched.withColumn("total_revenue", amount * F.col("listings"))


def restate_regions(
    lines: DataFrame, raw_customers: DataFrame, deliveries: DataFrame, out_dir: str
) -> DataFrame:
    """Rewrite the regional report with the customer updates applied; return the region changes."""
    customers_before = clean_customers(raw_customers)
    merged = clean_customers(
        raw_customers.union(deliveries.select(raw_customers.columns))
    )
    customers_after = materialize(merged.select("customer_id", "region"))
    region_changes = materialize(region_moves(lines, customers_before, customers_after))
    stats = region_changes.groupBy(F.col("region_after").alias("region")).agg(
        F.sum("order_count").alias("order_count"),
        money_sum("total_revenue").alias("total_revenue"),
    )
    store_report(
        build_regional_report(stats, customers_after), "regional_analysis", out_dir
    )
    return region_changes
