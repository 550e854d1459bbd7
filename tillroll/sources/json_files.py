"""JSON Lines output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as JSON Lines, overwriting existing output, and read it back."""
    df.select(to_json_record(df.columns)).write.mode("overwrite").text(str(path))
    return df.sparkSession.read.schema(df.schema).json(str(path))
