"""Column functions for parsing CSV cells into typed values and formatting values as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

from tillroll.functions.dates import ISO_FORMAT, parse_date
from tillroll.functions.money import finite_or_null
from tillroll.functions.text import null_if_in

# Strings that spreadsheets and exporters write for a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Patterns for a single CSV field. A quote opens a quoted section only at the start of a field.
# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
QUOTED_FIELD_PATTERN = f'"{QUOTED_TEXT_PATTERN}"'
FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"

# A cast alone would also accept Java numeric literals such as 12d and 0x1p3.
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_TIME_OF_DAY_PATTERN = r"[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?\z"


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as `data_type`, returning null for missing-value markers and invalid input."""
    if isinstance(data_type, StringType):
        return null_if_in(cell, MISSING_MARKERS)
    if isinstance(data_type, DoubleType):
        return F.when(
            cell.rlike(_DECIMAL_PATTERN), finite_or_null(cell.try_cast(data_type))
        )
    if isinstance(data_type, DateType):
        return parse_date(
            F.regexp_replace(cell, _TIME_OF_DAY_PATTERN, ""), [ISO_FORMAT]
        )
    return cell.try_cast(data_type)


def number_text(number: Column) -> Column:
    """Format a double as a string that round-trips, avoiding scientific notation from 1e7 up."""
    digits = F.regexp_replace(
        number.try_cast("decimal(38,10)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.coalesce(F.when(F.abs(number) >= 1e7, digits), number.cast("string"))
