"""Validate and parse CSV uploads stored as table rows, with each file's full text in `content`.

Spark's CSV reader applies one header to all files in a scan, but each upload has its own column
layout and a malformed upload must not fail the others. Uploads are therefore parsed with regular
expressions during the scan, using each file's own header, with no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import FIELD_PATTERN, parse_cell
from tillroll.schemas import DATASET_SCHEMAS, UPLOAD_REJECTIONS

STATUS_OK = "ok"

# Matches the next record, skipping any byte-order mark and empty lines.
_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
)


def with_validation_status(uploads_df: DataFrame) -> DataFrame:
    """Add each file's `header` and validation status (`verdict`), reading only its first two records."""
    content = F.col("content")
    dataset = F.col("dataset")
    required_columns = F.coalesce(
        *[
            F.when(dataset == name, F.lit(schema.names))
            for name, schema in DATASET_SCHEMAS.items()
        ]
    )
    status = (
        F.when(required_columns.isNull(), "unknown_dataset")
        .when(content.isNull(), "missing")
        .when(~content.rlike(rf"\A{_RECORD_PATTERN}"), "empty")
        .when(content.rlike(rf"\A{_RECORD_PATTERN}(?:\r?\n)*+\z"), "header_only")
        .when(F.size(F.array_except(required_columns, "header")) > 0, "missing_columns")
        .otherwise(STATUS_OK)
    )
    header = F.transform(
        _split_fields(F.regexp_extract(content, rf"\A{_RECORD_PATTERN}", 1)),
        _unquote_field,
    )
    return uploads_df.withColumn("header", header).withColumn("verdict", status)


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Replace each file's content with its validation status and, for valid files, record counts."""
    field_counts = F.transform(
        _extract_data_records(), lambda record: F.size(_split_fields(record))
    )
    validated_df = with_validation_status(uploads_df).withColumns(
        {
            "widths": F.when(F.col("verdict") == STATUS_OK, field_counts),
            "header": F.size("header"),
        }
    )
    arrays_by_metric = {
        "data_rows": F.col("widths"),
        "short_rows": F.filter(
            "widths", lambda field_count: field_count < F.col("header")
        ),
        "long_rows": F.filter(
            "widths", lambda field_count: field_count > F.col("header")
        ),
    }
    count_cols = [
        F.array_size(array_col).cast("long").alias(name)
        for name, array_col in arrays_by_metric.items()
    ]
    return validated_df.select(
        *uploads_df.drop("content").columns, "verdict", *count_cols
    )


def parse_upload_records(uploads_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per data record; rejected files get one row with a null `record`.

    `record_no` is the 1-based position among a file's data records. `reason` is the rejection
    reason, either the file's validation status or `too_many_fields`, and is null for valid records.
    """
    is_valid_file = F.col("verdict") == STATUS_OK
    has_extra_fields = F.size("fields") > F.size("header")
    return (
        with_validation_status(uploads_df)
        .select(
            "*",
            F.posexplode_outer(F.when(is_valid_file, _extract_data_records())).alias(
                "index", "record"
            ),
        )
        .withColumns(
            {"record_no": F.col("index") + 1, "fields": _split_fields(F.col("record"))}
        )
        .withColumn(
            "reason",
            F.when(~is_valid_file, F.col("verdict")).when(
                has_extra_fields, "too_many_fields"
            ),
        )
        .drop("content", "index")
    )


def get_valid_records(records_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid `parse_upload_records` rows with its raw columns. Missing fields are null."""

    def get_field_value(name: str) -> Column:
        return _unquote_field(
            F.try_element_at("fields", F.array_position("header", name).cast("int"))
        )

    schema = DATASET_SCHEMAS[dataset]
    return (
        records_df.filter((F.col("dataset") == dataset) & F.isnull("reason"))
        .withColumns({name: get_field_value(name) for name in schema.names})
        .withColumns(
            {
                field.name: parse_cell(F.col(field.name), field.dataType)
                for field in schema
            }
        )
        .drop("header", "fields")
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected files and records from `parse_upload_records`, each with its reason."""
    return records_df.filter(F.isnotnull("reason")).select(UPLOAD_REJECTIONS.names)


def _extract_data_records() -> Column:
    records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1)
    return F.filter(records, lambda _, index: index > 0)


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
