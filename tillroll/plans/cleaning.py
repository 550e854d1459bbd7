"""Clean raw customers and orders into typed, normalized tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import finite_or_null, is_finite
from tillroll.operators import columns
from tillroll.operators.medians import fill_from_medians, compute_group_medians
from tillroll.operators.ranking import keep_latest
from tillroll.operators.sizing import Sized

ORDER_ID_COLUMNS = ("order_id", "customer_id")
UNKNOWN_REGION = "Unknown"


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest record per customer ID, with a normalized email and a default region."""
    return tidy_customers(
        keep_latest(
            prepare_customer_versions(raw_customers), ["customer_id"], "signup_date"
        )
    )


def prepare_customer_versions(
    raw_customers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Prepare raw customer records for deduplication, passing through the columns in `keep`.

    Deduplication keeps the latest signup date. Ties are broken by trimmed name, raw email and
    trimmed region, in that order.
    """
    return (
        raw_customers.select(
            "customer_id", "name", "email", "region", "signup_date", *keep
        )
        .transform(columns.strip_text, ["name", "region"])
        .transform(columns.parse_iso_date, "signup_date")
    )


def tidy_customers(versions: DataFrame) -> DataFrame:
    """Normalize and validate emails and fill in missing regions for deduplicated customers."""
    return (
        versions.transform(columns.normalize_email)
        .transform(columns.flag_valid_email)
        .transform(columns.blank_to_null, ["region"])
        .transform(columns.fill_default, "region", UNKNOWN_REGION)
    )


def clean_orders(
    raw_orders: DataFrame, medians: DataFrame | Sized | None = None
) -> DataFrame:
    """Return typed orders with missing amounts imputed from the product median.

    Medians are computed from `raw_orders` unless provided. Duplicate orders are retained, and IDs
    and product names are left unchanged.
    """
    return fill_amounts(
        typed_orders(raw_orders),
        compute_product_medians(raw_orders) if medians is None else medians,
    )


def fill_amounts(orders: DataFrame, medians: DataFrame | Sized) -> DataFrame:
    """Impute missing amounts with the product median, leaving them null if there is none."""
    return fill_from_medians(orders, "amount", medians, "product")


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean orders without imputation, leaving missing or non-finite amounts null.

    This needs only a scan, so it is the starting point for plans that do not use imputed amounts.
    """
    return (
        raw_orders.transform(drop_unrecoverable)
        .withColumn("amount", finite_or_null(F.col("amount")))
        .transform(columns.parse_mixed_dates, "order_date")
        .transform(columns.normalize_status)
        .transform(columns.add_year_month)
    )


def is_recoverable(keys: Sequence[str] = ORDER_ID_COLUMNS) -> Column:
    """Return a predicate that is true when an order has at least one non-null ID."""
    return F.coalesce(*keys).isNotNull()


def drop_unrecoverable(
    orders: DataFrame, keys: Sequence[str] = ORDER_ID_COLUMNS
) -> DataFrame:
    """Drop orders whose ID columns are all null."""
    return orders.filter(is_recoverable(keys))


def filter_known_amounts(orders: DataFrame) -> DataFrame:
    """Filter raw or typed orders to recoverable ones with a product and a finite amount."""
    return orders.filter(
        is_recoverable() & F.isnotnull("product") & is_finite(F.col("amount"))
    )


def compute_product_medians(orders: DataFrame) -> DataFrame:
    """Compute each product's exact `median` amount over recoverable orders of any status or month."""
    return compute_group_medians(filter_known_amounts(orders), ["product"], "amount")
