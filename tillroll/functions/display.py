"""Column functions that format values for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "—"


def rupees(amount: Column) -> Column:
    """Format as whole rupees (HALF_UP) with Indian digit grouping: 1234567.5 is ₹12,34,568."""
    digits = amount.try_cast("decimal(38,0)").cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.coalesce(F.concat(F.lit("₹"), grouped), F.lit(NULL_PLACEHOLDER))


def label_or_default(text: Column, fallback: str = NULL_PLACEHOLDER) -> Column:
    """Return the text, or `fallback` if it is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def churn_label(churned: Column) -> Column:
    """Map the churn flag to "Churned" or "Active"."""
    return F.when(churned, "Churned").otherwise("Active")
