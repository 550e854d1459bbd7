"""Column functions for dates and month keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date format gives the order of year, month and day, and the separator between them.
ISO_FORMAT = "y-m-d"
ORDER_DATE_FORMATS = (ISO_FORMAT, "d/m/y", "m-d-y")

# Month key for orders without a date. It sorts after every real month.
UNDATED_MONTH = "NaT"

_FIELD_PATTERNS = {"y": r"(?!0000)\d{4}", "m": r"\d\d?", "d": r"\d\d?"}


def parse_date(text: Column, layouts: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """Parse a date with the first format in `layouts` that succeeds, or return null.

    Years must have four digits, days and months one or two. Invalid dates, surrounding spaces and
    trailing times are rejected. A regex check followed by a cast is several times faster than
    letting a formatter fail on each format in turn.
    """
    return F.coalesce(
        *[_to_iso_string(text, layout).try_cast("date") for layout in layouts]
    )


def _to_iso_string(text: Column, layout: str) -> Column:
    separator = layout[1:2]
    fields = layout.split(separator) if separator else []
    if sorted(fields) != sorted(_FIELD_PATTERNS):
        raise ValueError(f"A date layout looks like 'd/m/y', not {layout!r}")
    pattern = rf"\Q{separator}\E".join(_FIELD_PATTERNS[field] for field in fields)
    is_match = text.rlike(rf"^{pattern}\z")
    if layout == ISO_FORMAT:
        return F.when(is_match, text)
    first = F.substring_index(text, separator, 1)
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    last = F.substring_index(text, separator, -1)
    parts = dict(zip(fields, (first, middle, last)))
    return F.when(is_match, F.concat_ws("-", parts["y"], parts["m"], parts["d"]))


def month_key(date: Column) -> Column:
    """Format a date as YYYY-MM, or return null if the date is null."""
    year = F.lpad(F.year(date).cast("string"), 4, "0")
    month = F.lpad(F.month(date).cast("string"), 2, "0")
    return F.concat(year, F.lit("-"), month)


def month_start(year_month: Column) -> Column:
    """Return the first day of a YYYY-MM month, or null for `UNDATED_MONTH`."""
    return F.concat(year_month, F.lit("-01")).try_cast("date")


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` through `end`."""
    return F.explode(F.sequence(start, end))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from `start` through `end`. Both must be the first of a month."""
    return F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two TIMESTAMP_NTZ values, regardless of session time zone."""
    return (end - start).cast("long")


def seconds_since_epoch(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ value to whole seconds since the Unix epoch."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
