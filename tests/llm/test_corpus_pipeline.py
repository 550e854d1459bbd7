"""End-to-end tests for the five pipeline stages on a corpus with injected bad rows."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, random_text, with_conflicting_columns
from tests.support import make_df, collect_rows, list_scratch_tables
from tillroll.llm.corpus import TABLE_SCHEMAS
from tillroll.llm.token_shards import read_layout
from tillroll.sources.folders import materialize

PASSAGE = random_text(500, 40)
CLEAN_ROWS = [(n, random_text(100 + n, 2000 if n == 0 else 80)) for n in range(40)]
BAD_ROWS_BY_STAGE = {
    "quality_rules": [(50, "too short"), (51, "buy it now " * 50)],
    "near_dedup": [(60, CLEAN_ROWS[1][1]), (61, CLEAN_ROWS[0][1] + " more")],
    "decontamination": [(70, f"{random_text(600, 100)} {PASSAGE}")],
}


def write_corpus_tables(spark, data_dir: Path, rows: list[tuple]) -> str:
    doc_rows = [
        (doc_id, text, None, "web" if doc_id else None, None) for doc_id, text in rows
    ]
    for table, table_rows in (
        ("documents", doc_rows),
        ("benchmark", [(1, PASSAGE), (None, None)]),
    ):
        make_df(spark, TABLE_SCHEMAS[table], table_rows).write.parquet(
            str(data_dir / f"{table}.parquet")
        )
    return str(data_dir)


def ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))


def test_each_stage_removes_only_its_injected_bad_rows(spark, tmp_path):
    data_dir = write_corpus_tables(
        spark, tmp_path, CLEAN_ROWS + sum(BAD_ROWS_BY_STAGE.values(), [])
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert ids(docs) - ids(filtered_df) == Counter(
            doc_id for doc_id, _ in BAD_ROWS_BY_STAGE[name]
        )
        docs = filtered_df
    mixed_id_counts = ids(corpus_pipeline.source_mixing(spark, docs, data_dir))
    assert set(mixed_id_counts) <= set(range(40)) and set(mixed_id_counts.values()) == {
        1,
        2,
    }
    scratch_tables_before = list_scratch_tables(spark)
    index = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(mixed_id_counts)
    assert (
        sum(row.n_tokens for row in index) == read_layout(tmp_path / "out").token_count
    )
    assert len(list_scratch_tables(spark) - scratch_tables_before) == 1


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus_tables(spark, tmp_path, EDGE_CASE_ROWS)
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    *stage_dfs, index = [
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert [df.count() for df in stage_dfs[:3]] == [5, 6, 10]
    assert set(collect_rows(stage_dfs[3])) == {
        row for row in collect_rows(docs) if (row[1] or "").strip()
    }
    assert {doc_id for row in index.collect() for doc_id in row.doc_ids} == set(
        ids(docs)
    )


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path, []))
        )
        == []
    )
