"""Predefined queries that run each operator with default settings on a table in a data directory.

The directory holds the `documents`, `benchmark` and `pages` Parquet tables; see `corpus` for schemas.
"""

import logging
import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.decontamination import benchmark_overlap
from tillroll.llm.language_id import identify_language, train_language_filters
from tillroll.llm.language_model import score_documents
from tillroll.llm.mixing import MixRecipe, list_sources, mix_report
from tillroll.llm.pseudonyms import pseudonymize
from tillroll.llm.quality import assess_quality
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.token_shards import write_token_shards
from tillroll.llm.warc import read_warc, resolve_revisits, write_warc
from tillroll.sources.folders import join_path, resolve_output_dir

log = logging.getLogger(__name__)

# Spark config for the pseudonymization key. Spark redacts configs with "secret" in the name from logs.
PSEUDONYM_SECRET_CONF = "spark.tillroll.pseudonyms.secret"


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, and into which shards."""
    docs = _read_documents(spark, data_dir)
    return mix_report(docs, default_mix_recipe(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    scores = score_documents(_read_documents(spark, data_dir), held_out=_in_fold(0, 10))
    return scores.withColumn("perplexity", 10 ** (-F.col("score") / F.col("n_tokens")))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = write_warc(pages, resolve_output_dir(spark, out_dir))
    return resolve_revisits(read_warc(archives, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the session config."""
    if not (key := spark.conf.get(PSEUDONYM_SECRET_CONF, None)):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return pseudonymize(_read_texts(spark, data_dir), key or "public trial key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, with a maximum Hamming distance of 3."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def training_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled shards of token ids and return a manifest of their slots."""
    output_dir = resolve_output_dir(spark, out_dir)
    return write_token_shards(
        _read_documents(spark, data_dir), output_dir, default_tokenizer_path()
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def default_mix_recipe(docs: DataFrame) -> MixRecipe:
    """Weight sources 3, 1, 2, 3, ... in name order, with a budget of 150% of all words and at most 2 epochs."""
    return MixRecipe(
        dict(zip(list_sources(docs), cycle([3, 1, 2]))), budget=1.5, max_epochs=2
    )


def default_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the multilingual byte-level BPE vocabulary in `folder` or TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return join_path(folder, "byte_bpe_multi_50k.tiktoken")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")
