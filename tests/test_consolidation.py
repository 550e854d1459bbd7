"""Test consolidation and repair against reports from manually merged or repaired tables."""

from datetime import datetime

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    customer,
    order,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.test_refresh import read_stored_records
from tests.uploads_by_hand import expected_loaded_rows, read_uploads
from tillroll.queries import loading

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)
REPORT_COLUMNS = (
    "report, position, label, total, average, order_count, customer_count, churned"
)


def test_consolidated_reports_match_manually_merged_tables(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    first_upload_ids = {}
    for upload_id, _, *payload in sorted(
        tables["csv_uploads"], key=lambda row: (row[1], row[0])
    ):
        first_upload_ids.setdefault(tuple(payload), upload_id)
    uploads = [
        upload
        for upload in read_uploads(awkward_dir)
        if upload.upload_id in first_upload_ids.values()
    ]
    deduped_rows = [
        row for row in tables["csv_uploads"] if row[0] in first_upload_ids.values()
    ]
    products_dir = write_tables(
        tmp_path / "lists",
        raw_products=tables["raw_products"],
        csv_uploads=deduped_rows,
    )
    upserted_orders = collect_rows(
        run_sql(awkward_dir, "-- uses: upsert_orders\nFROM upsert_orders")
    )
    customer_versions = (
        tables["raw_customers"]
        + tables["customer_feed"]
        + expected_loaded_rows(uploads, "customers")
    )
    merged_dir = write_tables(
        tmp_path / "merged",
        raw_orders=[row[:6] for row in upserted_orders]
        + [r[1:] for r in expected_loaded_rows(uploads, "orders")],
        raw_customers=[row[-5:] for row in customer_versions],
        raw_products=collect_rows(
            loading.upsert_products(spark, products_dir).drop("upload_id")
        ),
    )
    result = loading.consolidate_sources(spark, awkward_dir).select(
        REPORT_COLUMNS.split(", ")
    )
    expected = run_sql(
        merged_dir, f"-- uses: run_analysis\nSELECT {REPORT_COLUMNS} FROM run_analysis"
    )
    assert_same_rows(result, expected)


def test_rejected_inputs_are_quarantined_with_reason(spark, tmp_path):
    orders_csv = "order_id,customer_id,product,amount,order_date,status\n"
    orders_csv += "O1,C1,Lamp,NA,2024-05-01,done\n,,,,,,\n"
    products_csv = (
        "product_id,product_name,category,unit_price\nP1,Lamp,Light,9\n,Rake,Yard,1\n"
    )
    files = [
        ("orders", orders_csv),
        ("orders", orders_csv),
        ("products", products_csv),
        ("customers", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order(), order()],
        raw_products=[("P1", "Lamp", "Home", 12.0)],
        order_feed=[
            (1, LATE, *order(amount=4.0)),
            (2, EARLY, *order()),
            (3, LATE, *order(None)),
        ],
        csv_uploads=[(upload_id, EARLY, *file) for upload_id, file in enumerate(files)],
    )
    loading.consolidate_sources(spark, data_dir, tmp_path)
    assert read_stored_records(tmp_path, "category_performance") == [
        ["Light", "8.0", "4.0", "2"]
    ]
    assert read_stored_records(tmp_path, "products") == [["P1", "Lamp", "Light", "9.0"]]
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).select(
        "upload_id", "reason"
    )
    reasons = ["too_many_fields", "resent", "no_product_id", "missing"]
    assert_same_rows(quarantined_df, [*enumerate(reasons), (None, "no_order_id")])


def test_repairs_restate_reports_and_write_audit_records(spark, tmp_path, either_size):
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order(), order(), order(customer_id=" c1", product="Lmap")]
        + [order(None, "C2", "Rake", 30.0)] * 2
        + [order("O3", "C9", "Sofa bed", 1.0)],
        raw_customers=[customer(), customer("C2", region="South")],
        raw_products=[("P1", "Lamp", None, 1.0), ("P2", "Lamp", "Light", 1.0)]
        + [("P3", "Lamp", "Home", 1.0), ("P4", "Rake", "Yard", 1.0)],
    )
    assert_same_rows(
        loading.repair_and_restate(spark, data_dir, tmp_path),
        [
            ("monthly_revenue", "2024-05", 131.0, 71.0, 1, 1),
            ("top_customers", "C1", 60.0, 10.0, 1, 2),
            ("top_customers", "C2", 60.0, 60.0, 2, 1),
            ("top_customers", " c1", 10.0, None, 3, None),
            ("top_customers", "C9", 1.0, 1.0, 4, 3),
            ("category_performance", "Yard", 60.0, 60.0, 1, 1),
            ("category_performance", "Home", 20.0, 10.0, 2, 2),
            ("category_performance", "Light", 20.0, None, 3, None),
            ("regional_analysis", "North", 60.0, 10.0, 1, 1),
            ("regional_analysis", "South", 60.0, 60.0, 2, 2),
        ],
    )
    assert len(read_stored_records(tmp_path, "orders_repaired")) == 4
    assert sorted(
        row[7:] for row in read_stored_records(tmp_path, "order_repairs")
    ) == [
        [" c1", "Lmap", "1", "0", "mistyped_customer_id,mistyped_product"],
        ["C1", "Lamp", "2", "2", "repeated_order"],
    ]
    assert sorted(
        row[0] for row in read_stored_records(tmp_path, "product_repairs")
    ) == ["P1", "P2"]
