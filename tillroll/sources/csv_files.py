"""Read and write CSV files and directories, with a header row and RFC 4180 quoting."""

import csv
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.cells import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    parse_cell,
    number_text,
)
from tillroll.operators.sizing import ConfigLimit
from tillroll.schemas import REPORT_SCHEMAS, STRING, build_schema
from tillroll.sources.folders import join_path, materialize

# Maximum records per part file. A file that may contain multiline fields is read by a single task.
PART_ROWS = ConfigLimit("spark.tillroll.csvPartRows", 250_000)

_BLANK_PATTERN = r"\A[\x00-\x20]*+\z"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?!"{QUOTED_TEXT_PATTERN}\z){FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InputError(Exception):
    """Base class for CSV input errors that prevent a job from starting."""


class MissingInputError(InputError):
    """The file or directory does not exist."""


class EmptyInputError(InputError):
    """The input has no header and no records."""


class HeaderOnlyInputError(InputError):
    """The input has a header but no records."""


class MissingColumnsError(InputError):
    """The header is missing a required column."""


class MixedHeadersError(InputError):
    """The files in a directory do not all have the same header."""


class TooManyFieldsError(InputError):
    """A record has more fields than the header, so its values cannot be mapped to columns."""


def csv_path(directory: str, table: str) -> str:
    """Return a table's CSV path, which may be a single file or a directory of part files."""
    return join_path(directory, f"{table}.csv")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, require_rows: bool = True
) -> DataFrame:
    """Read the `schema` columns using `read_records`, raising if a record has too many fields."""
    return read_records(spark, path, schema, require_rows, allow_refused=False).select(
        schema.names
    )


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    require_rows: bool = True,
    allow_refused: bool = True,
) -> DataFrame:
    """Parse a CSV file or directory once into a scratch table with one row per data record.

    The `schema` columns are matched by header name, with missing-value markers and absent fields
    as null. Each row also has `file`, `field_count`, `expected_fields`, a `refused` flag for too
    many fields and, if flagged, the raw text in `record`. LF and CRLF line endings may be mixed.
    Blank lines and repeated headers are skipped, and all files must have the same header.

    Files are split across tasks unless a field contains a line break. In that case each file is
    read by a single task, because a task starting mid-file cannot tell if it is inside quotes.
    """
    path = str(path)
    header, line_sep = _read_header(spark, path)
    if missing_columns := [name for name in schema.names if name not in header]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    parsed_df = _parse_records(spark, path, len(header), line_sep)
    cells = [F.col(f"cell_{index}") for index in range(len(header))]
    has_extra_fields = F.col("field_count") > len(header)
    is_header = F.array(*[F.coalesce(cell, F.lit("")) for cell in cells]) == F.lit(
        header
    )
    records_df = materialize(
        parsed_df.select(
            *[
                parse_cell(cells[header.index(f.name)], f.dataType).alias(f.name)
                for f in schema
            ],
            "file",
            "field_count",
            F.lit(len(header)).alias("expected_fields"),
            has_extra_fields.alias("refused"),
            F.when(has_extra_fields, F.col("record")).alias("record"),
            (is_header & ~has_extra_fields).alias("is_header"),
        ),
        compression="zstd",
    )
    # Safe to collect: there is one row per file, and the driver already holds the file listing.
    agg_exprs = (
        "any(is_header) has_header",
        "any(NOT is_header) has_rows",
        "any(refused) has_refused",
    )
    file_stats = records_df.groupBy("file").agg(*map(F.expr, agg_exprs)).collect()
    if mismatched_files := [row.file for row in file_stats if not row.has_header]:
        raise MixedHeadersError(
            f"{min(mismatched_files)} does not have the header {','.join(header)}"
        )
    if require_rows and not any(row.has_rows for row in file_stats):
        raise HeaderOnlyInputError(f"{path} has a header but no records")
    if not allow_refused and any(row.has_refused for row in file_stats):
        rejected_row = records_df.filter("refused").first()
        raise TooManyFieldsError(
            f"{rejected_row.file} has a record with {rejected_row.field_count} fields instead of "
            f"{rejected_row.expected_fields}: {rejected_row.record[:200]!r}"
        )
    return records_df.filter("NOT is_header").drop("is_header")


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the saved report `name` with its schema. A report may have no rows."""
    return read_csv(spark, path, REPORT_SCHEMAS[name], require_rows=False)


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> DataFrame:
    """Write `rows` as a directory of CSV part files, overwriting existing output, and read it back.

    Sort order is preserved when the part files are read in filename order. The round trip is
    lossless: null is written as an empty field and an empty string as a pair of quotes.
    If `gzip` is set, the files are compressed; this module's readers decompress them automatically.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    formatted_df = rows.withColumns(
        {name: number_text(F.col(name)) for name in double_columns}
    )
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=PART_ROWS.of(rows)
    )
    if gzip:
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "FOUR"
        )
    writer.csv(str(path), mode="overwrite")
    # The reader treats `nullValue` as null even when quoted, so use a sentinel that cannot occur.
    reader = rows.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(rows.schema).csv(str(path))


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line separator: LF, unless the header ends with a bare CR."""
    try:
        first_row = (
            spark.read.text(path, lineSep="\n")
            .filter(~F.col("value").rlike(_BLANK_PATTERN))
            .first()
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"{path} does not exist") from error
        raise
    if first_row is None:
        raise EmptyInputError(f"{path} is empty")
    line, carriage_return, _ = first_row.value.strip("\r").partition("\r")
    return next(csv.reader([line])), carriage_return or "\n"


def _parse_records(
    spark: SparkSession, path: str, num_columns: int, line_sep: str
) -> DataFrame:
    """Parse single-line and multiline records into `file`, `field_count`, `record` and `cell_<n>`."""
    line = F.col("value")
    lines_df = spark.read.text(path, lineSep=line_sep)
    unclosed_quotes_df = lines_df.filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    options = {
        **_CSV_OPTIONS,
        "header": False,
        # Auto-detection would apply the first line's ending to every line.
        "lineSep": line_sep,
        "multiLine": not unclosed_quotes_df.isEmpty(),
        "columnNameOfCorruptRecord": "misfit",
    }
    cell_names = [f"cell_{index}" for index in range(num_columns)]
    string_schema = build_schema(**dict.fromkeys(cell_names, STRING), misfit=STRING)
    # Spark populates the corrupt record column only when the field count differs from the header's.
    corrupt_record = F.btrim("misfit", F.lit("\r\n"))
    field_count = F.regexp_count(
        F.concat(corrupt_record, F.lit(",")), F.lit(rf"\G{FIELD_PATTERN},")
    )

    def strip_trailing_cr(index: int, cell: Column) -> Column:
        has_trailing_cr = (F.col("field_count") == index + 1) & cell.endswith("\r")
        return F.when(has_trailing_cr, F.left(cell, F.length(cell) - 1)).otherwise(cell)

    is_blank = (F.col("field_count") == 1) & F.coalesce(
        "record", cell_names[0], F.lit("")
    ).rlike(_BLANK_PATTERN)
    return (
        spark.read.options(**options)
        .csv(path, string_schema)
        .withColumn("file", F.col("_metadata.file_path"))
        .withColumns(
            {
                "record": corrupt_record,
                "field_count": F.coalesce(field_count, F.lit(num_columns)),
            }
        )
        .filter(~is_blank)
        .withColumns(
            {
                name: strip_trailing_cr(i, F.col(name))
                for i, name in enumerate(cell_names)
            }
        )
    )
