"""Corpus table schemas, and keys that identify documents when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.folders import join_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        join_path(data_dir, f"{table}.parquet")
    )


def text_key() -> Column:
    """Build a non-null `key` column from the id and a hash of the text. It sorts by id first."""
    return _build_key(F.xxhash64("text"))


def row_key(docs: DataFrame) -> Column:
    """Build a `key` column like `text_key`, but with a hash of every column."""
    metadata_cols = [_quoted_column(name) for name in docs.columns if name != "text"]
    return _build_key(F.xxhash64("text", F.to_json(F.struct(*metadata_cols))))


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select the key and a `row` struct of all columns, avoiding clashes with temporary columns."""
    return docs.select(key, F.struct("*").alias("row"))


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return one packed `row` per `row_key`. Duplicates are combined map-side before the shuffle."""
    return pack_rows(docs, row_key(docs)).dropDuplicates(["key"])


def _build_key(content_hash: Column) -> Column:
    # Cast to the type the key has once stored. Mismatched join key types would add a shuffle.
    return (
        F.struct("doc_id", content_hash)
        .cast("struct<doc_id: long, content: long>")
        .alias("key")
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
