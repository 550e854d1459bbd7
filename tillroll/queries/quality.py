"""Data quality queries that profile the raw tables and audit how bad data affects the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.quarantine import quarantine_orders
from tillroll.plans import amounts, audits, cleaning, products, quality
from tillroll.queries.scoping import leaves_no_scratch
from tillroll.queries.shop import Shop
from tillroll.sources.folders import resolve_output_dir


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each unparseable order date and unrecognised status."""
    return quality.rejected_values(Shop(spark, data_dir).raw_orders)


def unmatched_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned orders with no matching customer or catalogue product."""
    shop = Shop(spark, data_dir)
    return quality.count_unmatched_orders(
        shop.typed_orders, shop.raw_customers, shop.products
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw table column: null, distinct, blank and padded counts, and max length."""
    shop = Shop(spark, data_dir)
    table_names = ("raw_orders", "raw_customers", "raw_products")
    return quality.column_profile({name: shop.table(name) for name in table_names})


@leaves_no_scratch
def order_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid raw orders separately; return the invalid ones with failure reasons."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_dir(spark, out_dir)
    _, invalid_df = quarantine_orders(
        shop.raw_orders, shop.raw_customers, shop.products, folder
    )
    return invalid_df


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order ids that remain duplicated after cleaning and the revenue they overcount."""
    return audits.duplicate_order_audit(Shop(spark, data_dir).orders)


def catalog_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate product names and how much their join fan-out inflates the reports."""
    shop = Shop(spark, data_dir)
    return audits.catalog_fanout_audit(shop.orders, shop.products)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of the monthly, category and regional reports for each month."""
    shop = Shop(spark, data_dir)
    return audits.revenue_reconciliation(shop.orders, shop.raw_customers, shop.products)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's median amount and how much of its revenue is imputed."""
    return audits.imputation_impact(Shop(spark, data_dir).raw_orders)


def ambiguous_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how monthly revenue would change if slash-separated dates were parsed month-first."""
    raw_orders = Shop(spark, data_dir).raw_orders.withColumn(
        "written_date", F.col("order_date")
    )
    return audits.ambiguous_date_impact(cleaning.clean_orders(raw_orders))


def email_quality_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with valid, missing and shared email addresses per domain."""
    return quality.email_quality_by_domain(Shop(spark, data_dir).customers)


def unmatched_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched product name with its closest catalogue match and its revenue."""
    shop = Shop(spark, data_dir)
    return products.unmatched_product_suggestions(shop.orders, shop.products)


def unmatched_customer_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched customer id with its most likely match and its revenue."""
    shop = Shop(spark, data_dir)
    return audits.unmatched_customer_suggestions(shop.orders, shop.raw_customers)


def resent_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploads that duplicate an earlier file and how many records they would load twice."""
    return audits.resent_upload_audit(Shop(spark, data_dir).table("csv_uploads"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is an outlier for their product."""
    return amounts.amount_outliers(Shop(spark, data_dir).raw_orders)


def clipped_product_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical amount and range after removing outliers."""
    return amounts.clipped_product_amounts(Shop(spark, data_dir).raw_orders)
