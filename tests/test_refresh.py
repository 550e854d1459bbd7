"""End-to-end tests of the CSV jobs, reading outputs with plain Python. All data is synthetic."""

import csv
import json
import math
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables
from tillroll.cli import main
from tillroll.functions.cells import MISSING_MARKERS
from tillroll.jobs import refresh
from tillroll.jobs.quarantine import quarantine_orders
from tillroll.queries import loading, reports
from tillroll.queries.shop import Shop
from tillroll.schemas import REPORT_SCHEMAS
from tillroll.sources.csv_files import (
    EmptyInputError,
    HeaderOnlyInputError,
    MissingInputError,
    TooManyFieldsError,
)

RAW_FILES = {
    "customers.csv": """customer_id,name,email,region,signup_date
C1,  Ada  ,ADA@shop.example,North,2023-01-10
C1,Ada,ada@shop.example,South,2022-01-10
C2,"Bø ""B""
Lind",bo-at-shop,,2023-05-01
C3,NA,,East,soon
""",
    "orders.csv": """status,order_id,customer_id,product,amount,order_date
done,O1,C1,Lamp,10.00,2024-01-05
COMPLETED,O2,C2,Lamp,20.01,15/06/2024
completed,O3,C2,Lamp,,06-20-2024
Done,O4,C1,Rake,7,2024-07-01
completed,O5,,Sofa,100,never
completed,,,Lamp,999,2024-01-01
""",
    "products.csv": """product_id,product_name,category,unit_price
P1,Lamp,Home,12
P2,Rake,Yard,7
""",
}


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    directory = tmp_path / "raw"
    directory.mkdir()
    for name, content in RAW_FILES.items():
        (directory / name).write_text(content, encoding="utf-8")
    return directory


def read_stored_records(directory: Path, name: str) -> list[list[str]]:
    """Read a CSV table's records from its part files in filename order, skipping headers."""
    records = []
    for part in sorted((directory / f"{name}.csv").glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    return records


def read_published_records(directory: Path, name: str) -> list[dict]:
    parts = sorted((directory / f"{name}.json").glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def test_full_refresh_overwrites_stale_files_with_expected_outputs(
    spark, raw_dir, tmp_path
):
    out_dir = tmp_path / "out"
    for name in ("orders_clean", "top_customers"):
        (out_dir / f"{name}.csv").mkdir(parents=True)
        (out_dir / f"{name}.csv" / "part-99999.csv").write_text("left\nover\n")
    summary_df = refresh.full_refresh(spark, raw_dir, out_dir)

    assert read_stored_records(out_dir, "customers_clean") == [
        ["C2", 'Bø "B"\nLind', "bo-at-shop", "Unknown", "2023-05-01", "false"],
        ["C1", "Ada", "ada@shop.example", "North", "2023-01-10", "true"],
        ["C3", "", "", "East", "", "false"],
    ]
    expected_revenue = [["2024-01", "10.0"], ["2024-06", "35.015"], ["NaT", "100.0"]]
    assert read_stored_records(out_dir, "monthly_revenue") == expected_revenue
    assert read_stored_records(out_dir, "top_customers") == [
        ["C2", 'Bø "B"\nLind', "Unknown", "35.015", "2024-06-20", "false"],
        ["C1", "Ada", "North", "10.0", "2024-01-05", "true"],
    ]
    assert read_stored_records(out_dir, "category_performance") == [
        ["Home", "45.02", "15.0", "3"]
    ]
    assert read_stored_records(out_dir, "regional_analysis") == [
        ["East", "1", "0", "0.0", "0.0"],
        ["North", "1", "1", "10.0", "10.0"],
        ["Unknown", "1", "2", "35.015", "35.02"],
    ]
    expected_rejected = [["order_date", "never", "1"], ["status", "Done", "1"]]
    assert sorted(read_stored_records(out_dir, "rejected_values")) == expected_rejected
    assert read_stored_records(out_dir, "analysis_notes") == [
        ["5", "1", "1", "1", "1", "2024-07-01"]
    ]
    assert_same_rows(
        summary_df,
        [
            ("customers_clean", 3, 6, None),
            ("orders_clean", 5, 7, 152.015),
            ("monthly_revenue", 3, 2, 145.015),
            ("top_customers", 2, 6, 45.015),
            ("category_performance", 1, 4, 45.02),
            ("regional_analysis", 3, 5, 45.015),
        ],
    )


@pytest.mark.parametrize("name", RAW_FILES)
def test_invalid_input_fails_refresh_before_any_write(spark, raw_dir, tmp_path, name):
    (raw_dir / name).write_text(RAW_FILES[name].splitlines()[0])
    with pytest.raises(HeaderOnlyInputError, match=name):
        refresh.full_refresh(spark, raw_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("header_end, record_end", [("\r\n", "\n"), ("\n", "\r\n")])
def test_mixed_line_endings_preserve_rows_and_dates(
    spark, raw_dir, tmp_path, header_end, record_end
):
    for name, content in RAW_FILES.items():
        header, *lines = content.splitlines()
        mixed_content = header + header_end + record_end.join([*lines, "  ", ""])
        (raw_dir / name).write_bytes(mixed_content.encode())
    refresh.full_refresh(spark, raw_dir, tmp_path)
    assert read_stored_records(tmp_path, "customers_clean") == [
        [
            "C2",
            f'Bø "B"{record_end}Lind',
            "bo-at-shop",
            "Unknown",
            "2023-05-01",
            "false",
        ],
        ["C1", "Ada", "ada@shop.example", "North", "2023-01-10", "true"],
        ["C3", "", "", "East", "", "false"],
    ]
    assert read_stored_records(tmp_path, "category_performance") == [
        ["Home", "45.02", "15.0", "3"]
    ]
    assert read_stored_records(tmp_path, "analysis_notes") == [
        ["5", "1", "1", "1", "1", "2024-07-01"]
    ]


def test_extra_fields_fail_cleaning_and_are_reported_by_validation(
    spark, raw_dir, tmp_path
):
    record = "C4,Doe, Jane,e@x.y,N,2024-01-02"
    path = raw_dir / "customers.csv"
    path.write_text(f"{RAW_FILES[path.name]}{record}\n", encoding="utf-8")
    with pytest.raises(TooManyFieldsError, match=path.name):
        refresh.run_cleaning(spark, raw_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    expected_counts = [("customers", 5, 4, False, 3), ("customers", 6, 1, True, None)]
    expected_counts += [("orders", 6, 6, False, 3), ("products", 4, 2, False, 0)]
    assert_same_rows(
        refresh.validate_raw_files(spark, raw_dir, tmp_path), expected_counts
    )
    assert read_stored_records(tmp_path, "refused_records") == [
        ["customers", f"file:{path}", "6", "5", record]
    ]


def test_cleaning_report_counts_rows_and_nulls_before_and_after_cleaning(
    spark, awkward_dir, tmp_path
):
    def missing_to_null(value):
        is_missing = (
            not math.isfinite(value)
            if isinstance(value, float)
            else value in MISSING_MARKERS
        )
        return None if is_missing else value

    tables = {
        name: [map(missing_to_null, row) for row in rows]
        for name, rows in generate_edge_case_tables().items()
    }
    normalized_dir = write_tables(tmp_path, **tables)
    expected = []
    for table in ("customers", "orders"):
        raw = run_sql(normalized_dir, f"FROM raw_{table}")
        clean = run_sql(normalized_dir, f"-- uses: clean_{table}\nFROM clean_{table}")
        row_counts = raw.num_rows, clean.num_rows, raw.num_rows - clean.num_rows
        for name in clean.column_names:
            nulls_before = raw[name].null_count if name in raw.column_names else 0
            expected.append(
                (table, name, *row_counts, nulls_before, clean[name].null_count)
            )
    assert_same_rows(loading.run_cleaning(spark, awkward_dir), expected)


def test_cleaning_succeeds_when_all_orders_are_dropped(
    spark, raw_dir, tmp_path, either_size
):
    header, *_, invalid_record = RAW_FILES["orders.csv"].splitlines()
    (raw_dir / "orders.csv").write_text(f"{header}\n{invalid_record}")
    report_df = refresh.run_cleaning(spark, raw_dir, tmp_path / "out")[
        "cleaning_report"
    ]
    expected = [("orders", "order_id", 1, 0, 1, 1, 0)]
    assert collect_rows(report_df.filter("column_name = 'order_id'")) == expected


def test_published_json_matches_report_rows_and_order(spark, awkward_dir, tmp_path):
    records = sorted(
        collect_rows(loading.export_reports_json(spark, awkward_dir, tmp_path))
    )
    positions_sql = (
        "-- uses: run_analysis\nSELECT report, position, label FROM run_analysis"
    )
    assert [row[:3] for row in records] == sorted(
        collect_rows(run_sql(awkward_dir, positions_sql))
    )
    for name, schema in REPORT_SCHEMAS.items():
        parsed = [json.loads(row[3]) for row in records if row[0] == name]
        assert parsed == read_published_records(tmp_path / "published", name)
        assert all(list(record) == schema.names for record in parsed)
        source = "read_report" if name == "top_customers" else name
        expected = collect_rows(
            run_sql(awkward_dir, f"-- uses: {source}\nFROM {source}")
        )
        expected_json = json.loads(json.dumps(expected, default=str))
        assert_same_rows([record.values() for record in parsed], expected_json)


def test_publish_accepts_header_only_reports_but_rejects_missing_or_empty_files(
    spark, tmp_path
):
    with pytest.raises(MissingInputError):
        refresh.publish_reports(spark, tmp_path, tmp_path / "out")
    for name, schema in REPORT_SCHEMAS.items():
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names))
    assert refresh.publish_reports(spark, tmp_path, tmp_path / "out").isEmpty()
    (tmp_path / "top_customers.csv").write_text("")
    with pytest.raises(EmptyInputError):
        refresh.publish_reports(spark, tmp_path, tmp_path / "out")


def test_customer_directory_is_written_in_position_order(
    spark, awkward_dir, tmp_path, as_if_large
):
    row_count = reports.customer_directory_export(spark, awkward_dir, tmp_path).count()
    assert [
        int(row[1]) for row in read_stored_records(tmp_path, "customer_directory")
    ] == [*range(1, row_count + 1)]


def test_union_of_valid_and_quarantined_orders_equals_input(
    spark, awkward_dir, tmp_path
):
    shop = Shop(spark, awkward_dir)
    valid_df, quarantined_df = quarantine_orders(
        shop.raw_orders, shop.raw_customers, shop.products, tmp_path
    )
    assert not valid_df.isEmpty()
    assert_same_rows(
        valid_df.union(quarantined_df.select(valid_df.columns)), shop.raw_orders
    )


def test_cli_runs_jobs_in_sequence(spark, raw_dir, tmp_path, capsys):
    raw_path = str(raw_dir)
    out_path = str(tmp_path / "out")
    assert (
        main(
            [
                "analyze",
                "--clean-dir",
                out_path,
                "--raw-dir",
                raw_path,
                "--out-dir",
                out_path,
            ]
        )
        == 1
    )
    assert "MissingInputError" in capsys.readouterr().err
    assert main(["clean", "--raw-dir", raw_path, "--out-dir", out_path]) == 0
    assert (
        main(
            [
                "analyze",
                "--clean-dir",
                out_path,
                "--raw-dir",
                raw_path,
                "--out-dir",
                out_path,
            ]
        )
        == 0
    )
    assert main(["publish", "--report-dir", out_path, "--out-dir", out_path]) == 0
    assert (
        read_published_records(tmp_path / "out", "top_customers")[1]["churned"] is True
    )
