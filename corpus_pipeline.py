"""Five-stage pipeline that turns raw documents into shuffled shards of token ids.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns.

No stage truncates or modifies a text, regardless of length. Extra columns pass through whatever
their names, as do nulls in any column, and empty input produces empty output. Ties are broken by
the smaller id, then by hash.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import default_mix_recipe, default_tokenizer_path
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.token_shards import write_token_shards
from tillroll.sources.folders import materialize_with_cleanup, resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, under 50 words or repetitive. Rows are evaluated independently."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with 5% or more of their words in benchmark passages. Keep texts with no words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows that contain words by source weight, at most twice each, and shuffle them."""
    return mix_sources(docs, default_mix_recipe(docs))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows, including duplicates, write binary shards and return the shard index."""
    return write_token_shards(
        docs, resolve_output_dir(spark, out_dir), default_tokenizer_path()
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the shard index.

    Shards are written to `out_dir`, or to a new directory on shared storage. Each stage's output is
    materialized as Parquet, so losing an executor recomputes at most part of one stage. An empty
    input table runs through all stages and produces an empty index.
    """
    *transform_stages, (_, write_stage) = STAGES

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage in transform_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, out_dir)

    return materialize_with_cleanup(spark, run_stages)
