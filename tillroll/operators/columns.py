"""Column cleaning and formatting transforms, each usable with `DataFrame.transform`."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from tillroll.functions import dates, status, text
from tillroll.functions.cells import parse_cell
from tillroll.functions.display import rupees
from tillroll.functions.money import to_decimal_amount, rounded_average


def strip_text(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace in `cols`, skipping columns that do not exist."""
    return _transform_columns(
        rows, [name for name in cols if name in rows.columns], text.stripped
    )


def blank_to_null(
    rows: DataFrame, cols: Sequence[str], tokens: Sequence[str] = text.BLANK_VALUES
) -> DataFrame:
    """Replace missing-value placeholders (`tokens`) with null."""
    return _transform_columns(rows, cols, lambda value: text.null_if_in(value, tokens))


def fill_default(rows: DataFrame, col: str, value: str = "Unknown") -> DataFrame:
    """Fill nulls in a string column with a default value."""
    return rows.fillna({col: value})


def zero_fill(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric columns with 0, preserving their types."""
    return rows.fillna(0, subset=list(cols))


def normalize_email(rows: DataFrame, col: str = "email") -> DataFrame:
    """Trim and lowercase email addresses; blank ones become null."""
    return _transform_columns(rows, [col], text.tidy_email)


def flag_valid_email(rows: DataFrame, col: str = "email") -> DataFrame:
    """Add `is_valid_email`. Rows are flagged, never dropped."""
    return rows.withColumn("is_valid_email", text.is_valid_email(F.col(col)))


def parse_iso_date(rows: DataFrame, col: str) -> DataFrame:
    """Parse a column as an ISO date (year-month-day); unparseable values become null."""
    return parse_mixed_dates(rows, col, [dates.ISO_FORMAT])


def parse_mixed_dates(
    rows: DataFrame, col: str, formats: Sequence[str] = dates.ORDER_DATE_FORMATS
) -> DataFrame:
    """Parse dates with the first matching format in `formats`; unparseable values become null."""
    return _transform_columns(
        rows, [col], lambda value: dates.parse_date(value, formats)
    )


def coerce_date(rows: DataFrame, col: str) -> DataFrame:
    """Convert a date or timestamp string to a date; unparseable values become null."""
    return _transform_columns(
        rows, [col], lambda value: parse_cell(value.cast("string"), DateType())
    )


def normalize_status(
    rows: DataFrame,
    col: str = "status",
    synonyms: Mapping[str, Sequence[str]] = status.STATUS_SYNONYMS,
    valid: Sequence[str] = status.STATUSES,
    default: str = status.PENDING,
) -> DataFrame:
    """Map statuses to their canonical values, keeping unrecognised ones."""
    return rows.withColumn(
        col, status.standard_status(F.col(col), synonyms, valid, default)
    )


def add_year_month(
    rows: DataFrame, col: str = "order_date", missing: str = dates.UNDATED_MONTH
) -> DataFrame:
    """Add `order_year_month`. Undated rows get the `missing` placeholder, so no revenue is lost."""
    month = F.coalesce(dates.month_key(F.col(col)), F.lit(missing))
    return rows.withColumn("order_year_month", month)


def round_measures(rows: DataFrame, cols: Sequence[str], scale: int = 2) -> DataFrame:
    """Round monetary columns as decimals, using half-even rounding."""
    return _transform_columns(
        rows, cols, lambda value: F.bround(to_decimal_amount(value), scale)
    )


def add_ratio(rows: DataFrame, num: str, den: str, name: str) -> DataFrame:
    """Add a total divided by a count, rounded half-even to two decimals; null if the count is 0."""
    return rows.withColumn(name, rounded_average(F.col(num), F.col(den)))


def format_money(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Format monetary columns as display strings in whole rupees."""
    return _transform_columns(rows, cols, rupees)


def as_doubles(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return _transform_columns(rows, decimal_cols, lambda value: value.cast("double"))


def _transform_columns(
    rows: DataFrame, cols: Sequence[str], func: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns({name: func(F.col(name)) for name in cols})
