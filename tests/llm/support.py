"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, sample_data_dir

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row words fingerprint size number line lines role shard order count a.b".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Null, empty, blank and non-ASCII texts, duplicate rows, duplicate and null ids, and a long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "ÉCOLE École école x 漢字 😀 İ A-B"),
    (904, random_text(1, 60)),
    (904, random_text(1, 60)),
    (904, random_text(2, 60)),
    (None, random_text(3, 60)),
    (None, None),
    (-905, random_text(4, 60_000)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def sample_rows(scale: str, *columns: str) -> list[tuple]:
    """Read the given columns of the sample documents as tuples."""
    return collect_rows(
        pq.read_table(Path(sample_data_dir(scale), "documents.parquet")).select(columns)
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return connection.sql(query).to_arrow_table()


def brute_force_components(nodes: Sequence, has_edge) -> dict:
    """Map each node to its connected component, as a frozenset, by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for node in components:
        for other in components:
            if other not in components[node] and has_edge(node, other):
                merged = components[node] | components[other]
                components.update(dict.fromkeys(merged, merged))
    return components
