"""Enrich orders by joining them to the customer and product dimensions.

Join keys are case- and whitespace-sensitive. Null keys never match unless `null_safe` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import flag_matches, lookup_join


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the denormalized order table by adding customer and product columns to every order."""
    return join_products(join_customers(orders, customers), products)


def join_customers(
    orders: DataFrame, customers: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Left-join customers, suffixing conflicting column names with `_order` or `_customer`."""
    conflicting_cols = set(orders.columns) & set(customers.columns) - {"customer_id"}
    return lookup_join(
        orders.withColumnsRenamed({name: f"{name}_order" for name in conflicting_cols}),
        customers.withColumnsRenamed(
            {name: f"{name}_customer" for name in conflicting_cols}
        ),
        ["customer_id"],
        null_safe=null_safe,
    )


def join_products(
    orders: DataFrame, products: DataFrame, null_safe: bool = False
) -> DataFrame:
    """Left-join the product catalog by name. Orders fan out to one row per matching catalog row."""
    catalog = products.withColumn("product", F.col("product_name"))
    return lookup_join(orders, catalog, ["product"], null_safe=null_safe)


def get_distinct_product_names(products: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null product names as `product`."""
    return products.select(F.col("product_name").alias("product")).dropna().distinct()


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per `product` with its minimum category, for joins that must not fan out."""
    named_products = products.dropna(subset=["product_name"])
    return named_products.groupBy(F.col("product_name").alias("product")).agg(
        F.min("category").alias("category")
    )


def flag_dimension_matches(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `has_customer` and `has_product`, keeping exactly one row per order."""
    with_product_flag = flag_matches(
        orders, get_distinct_product_names(products), "product", "has_product"
    )
    return flag_matches(with_product_flag, customers, "customer_id", "has_customer")
