"""Data quality profiles, validation checks and before/after cleaning metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import parse_date
from tillroll.functions.money import is_finite
from tillroll.functions.status import STATUSES, is_unknown_status, standard_status
from tillroll.functions.text import email_domain, stripped
from tillroll.operators.joins import flag_matches
from tillroll.operators.sizing import TASK_ROWS
from tillroll.plans.cleaning import drop_unrecoverable, is_recoverable
from tillroll.plans.enrichment import flag_dimension_matches, get_distinct_product_names
from tillroll.sources.folders import materialize

# Sample size for detecting frequent values, and the maximum number of them to aggregate map-side.
_SAMPLE_ROWS = 100_000
_MAX_COMMON_VALUES = 20_000


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute `row_count` and `null_count` for each `column_name` in a single scan."""
    return df.agg(null_profile_agg(df, columns or df.columns)).select(
        F.inline("figures")
    )


def null_profile_agg(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an aggregate expression that returns the null profile as an array named `figures`.

    Columns missing from `df` report zero nulls.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name if name in df.columns else "*")).alias(
                "null_count"
            ),
        )
        for name in columns
    ]
    return F.array(*column_stats).alias("figures")


def cleaning_report(
    raw_df: DataFrame, clean_df: DataFrame, table_name: str
) -> DataFrame:
    """Compare row and null counts per column before and after cleaning."""
    columns = list(dict.fromkeys(raw_df.columns + clean_df.columns))
    return compare_null_profiles(
        null_profile(raw_df, columns), null_profile(clean_df, columns), table_name
    )


def compare_null_profiles(
    before_df: DataFrame, after_df: DataFrame, table_name: str
) -> DataFrame:
    """Build the cleaning report from two null profiles of the same columns."""
    joined_df = before_df.toDF("column_name", "rows_before", "nulls_before").join(
        after_df.toDF("column_name", "rows_after", "nulls_after"), "column_name"
    )
    return joined_df.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "nulls_before",
        "nulls_after",
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of each table: null, distinct, blank and padded counts, and max length.

    NaN is treated as null and -0 as 0. The last three metrics are null for numeric columns.
    """
    profiles = [
        _profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def rejected_values(raw_orders: DataFrame) -> DataFrame:
    """Count the rows for each unparseable order date and unrecognised status.

    Values are aggregated before validation, so each distinct value is parsed only once.
    """
    value_counts = (
        drop_unrecoverable(raw_orders)
        .unpivot([], ["order_date", "status"], "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    value = F.col("value")
    status = standard_status(value)
    rejected_value = F.when(
        F.col("column_name") == "status", F.when(~status.isin(*STATUSES), status)
    )
    rejected_value = rejected_value.when(parse_date(value).isNull(), value)
    return (
        value_counts.withColumn("value", rejected_value)
        .groupBy("column_name", "value")
        .agg(F.sum(F.when(value.isNotNull(), F.col("count"))).alias("row_count"))
        .filter("row_count > 0")
    )


def count_unmatched_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row counting orders with an unmatched customer, product or both, and anonymous orders."""
    return analysis_notes(orders, customers, products).drop("churn_anchor")


def analysis_notes(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the unmatched order counts and the latest order date (`churn_anchor`) in one scan."""
    customer_stats = (
        flag_matches(
            orders, get_distinct_product_names(products), "product", "has_product"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~F.col("has_product")).alias("unlisted"),
            F.max("order_date").alias("latest"),
        )
    )
    known_ids = (
        customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    )

    def sum_if(col_name: str, condition: Column | bool = True) -> Column:
        return F.coalesce(F.sum(F.when(F.lit(condition), F.col(col_name))), F.lit(0))

    return customer_stats.join(known_ids, "customer_id", "left").agg(
        sum_if("rows").alias("order_rows"),
        sum_if("rows", F.isnull("known")).alias("no_customer"),
        sum_if("rows", F.isnull("customer_id")).alias("anonymous"),
        sum_if("unlisted").alias("no_product"),
        sum_if("unlisted", F.isnull("known")).alias("no_match"),
        F.max("latest").alias("churn_anchor"),
    )


def build_quality_checks() -> dict[str, Column]:
    """Return the row-level checks for raw orders. Each is true on failure and never null."""
    return {
        "no_amount": ~is_finite(F.col("amount")),
        "bad_date": parse_date(F.col("order_date")).isNull(),
        "unknown_status": is_unknown_status(F.col("status")),
    }


def validate_orders(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `reasons` (the failed checks, empty if valid) and `recoverable` to every raw order."""
    checks = {
        "no_order_id": F.isnull("order_id"),
        "no_customer_id": F.isnull("customer_id"),
        "unknown_customer": F.isnotnull("customer_id") & ~F.col("has_customer"),
        "unknown_product": ~F.col("has_product"),
        **build_quality_checks(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(failed, reason) for reason, failed in checks.items()]
    )
    return flag_dimension_matches(raw_orders, customers, products).select(
        *raw_orders.columns,
        reasons.alias("reasons"),
        is_recoverable().alias("recoverable"),
    )


def email_quality_by_domain(customers: DataFrame) -> DataFrame:
    """Count cleaned customers with valid, missing and shared email addresses per domain."""
    email_counts = customers.groupBy("email").agg(
        F.count("*").alias("holders"), F.count_if("is_valid_email").alias("valid")
    )
    customer_count = F.col("holders")
    is_shared = F.isnotnull("email") & (customer_count > 1)
    return email_counts.groupBy(email_domain(F.col("email")).alias("domain")).agg(
        F.sum(customer_count).alias("customer_count"),
        F.sum("valid").alias("valid_count"),
        F.sum(F.when(F.isnull("email"), customer_count).otherwise(0)).alias(
            "missing_count"
        ),
        F.count("email").alias("address_count"),
        F.sum(F.when(is_shared, customer_count).otherwise(0)).alias("shared_count"),
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Compute per-column statistics from each column's value counts."""
    is_string = [isinstance(field.dataType, StringType) for field in df.schema]
    # Add a zero-count null per column so every column gets a profile, even if the table is empty.
    placeholders = df.sparkSession.range(len(is_string), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"), F.lit(0).alias("rows")
    )
    value_counts = _count_values(df, is_string).unionByName(
        placeholders, allowMissingColumns=True
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    text = F.col("text")
    column_index = F.col("column_no")
    has_value = text.isNotNull() | F.isnotnull("number")
    is_blank = stripped(text) == ""
    is_padded = ~is_blank & (stripped(text) != text)
    column_stats = value_counts.groupBy(column_index).agg(
        F.lit(df.columns)[column_index].alias("column_name"),
        F.sum("rows").alias("row_count"),
        count_rows_if(~has_value).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.when(F.lit(is_string)[column_index], count_rows_if(is_blank)).alias(
            "blank_count"
        ),
        F.when(F.lit(is_string)[column_index], count_rows_if(is_padded)).alias(
            "padded_count"
        ),
        F.max(F.length(text)).alias("max_length"),
    )
    return column_stats.drop("column_no")


def _count_values(df: DataFrame, is_string: Sequence[bool]) -> DataFrame:
    """Count the `rows` for each `text` or `number` value in each `column_no`.

    Aggregating everything map-side would make each task hold every id in its partition. Only
    frequent values are therefore aggregated map-side; the rest are first repartitioned across
    enough tasks. Frequent values are detected by sampling, which affects where a value is
    aggregated but never its count.
    """
    keys = ["column_no", "text", "number"]
    encoded_cells = F.array(
        *[
            _encode_cell(i, F.col(name), is_string[i])
            for i, name in enumerate(df.columns)
        ]
    )

    def explode_cells(source_df: DataFrame) -> DataFrame:
        cells_df = source_df.select(F.inline(encoded_cells))
        return cells_df.withColumn("digest", F.xxhash64(*keys))

    def count_by_value(cells_df: DataFrame) -> DataFrame:
        return cells_df.groupBy(*keys).agg(F.count("*").alias("rows"))

    row_count = df.count()
    rows_per_task = TASK_ROWS.of(df)
    if row_count <= rows_per_task:
        return count_by_value(explode_cells(df))
    sample_df = df.sample(min(1.0, _SAMPLE_ROWS / row_count), seed=1)
    sample_counts = (
        explode_cells(sample_df).groupBy("digest").count().filter("count > 2")
    )
    frequent_hashes = F.broadcast(
        materialize(sample_counts.orderBy(F.desc("count")).limit(_MAX_COMMON_VALUES))
    )
    frequent_df, rare_df = (
        explode_cells(df).join(frequent_hashes, "digest", how)
        for how in ("left_semi", "left_anti")
    )
    return count_by_value(frequent_df).union(
        count_by_value(rare_df.repartition(row_count // rows_per_task + 1, *keys))
    )


def _encode_cell(column_index: int, value: Column, is_string: bool) -> Column:
    """Encode a value as `text` or `number` in a struct common to all columns. NaN becomes null."""
    null_value = F.lit(None)
    text, number = (
        (value, null_value) if is_string else (null_value, F.nanvl(value, null_value))
    )
    return F.struct(
        F.lit(column_index).alias("column_no"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
