"""Streaming ingestion jobs for CSV uploads, orders and customers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillroll import schemas
from tillroll.jobs.together import run_together
from tillroll.operators.sizing import measured
from tillroll.plans.cleaning import (
    clean_orders,
    prepare_customer_versions,
    is_recoverable,
    tidy_customers,
)
from tillroll.schemas import LONG, DATE, BOOLEAN, TIMESTAMP_NTZ, STRING, build_schema
from tillroll.sources.batch_tables import AppendTable, KeyedTable, TotalsTable
from tillroll.sources.folders import materialize
from tillroll.sources.uploads import (
    STATUS_OK,
    get_valid_records,
    get_rejected_records,
    parse_upload_records,
)
from tillroll.streaming.job import StatefulJob, StreamJob


class CsvIngestion(StreamJob):
    """Validates uploads, appends their records to one table per dataset and keeps a daily log."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.tables = {
            dataset: AppendTable(
                spark, self.path(dataset), build_schema(schema, upload_id=LONG)
            )
            for dataset, schema in schemas.DATASET_SCHEMAS.items()
        }
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), schemas.UPLOAD_REJECTIONS
        )
        key_schema = build_schema(received_day=DATE, dataset=STRING, verdict=STRING)
        log_schema = build_schema(
            key_schema, rows=LONG, loaded_rows=LONG, rejected_rows=LONG
        )
        self.log = TotalsTable(
            spark, self.path("intake_log"), log_schema, key_schema.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(parse_upload_records(batch_df))
        log_entries = records.select(
            F.col("received_at").cast("date").alias("received_day"),
            "dataset",
            "verdict",
            (F.coalesce("record_no", F.lit(1)) == 1).cast("long").alias("rows"),
            F.isnull("reason").cast("long").alias("loaded_rows"),
            (F.isnotnull("reason") & (F.col("verdict") == STATUS_OK))
            .cast("long")
            .alias("rejected_rows"),
        )
        write_tasks = [
            partial(table.write, get_valid_records(records, dataset), batch_id)
            for dataset, table in self.tables.items()
        ]
        run_together(
            self.spark,
            [
                *write_tasks,
                partial(self.quarantine.write, get_rejected_records(records), batch_id),
            ],
        )
        self.log.add(log_entries, batch_id)

    def result(self) -> DataFrame:
        return self.log.read().withColumnRenamed("rows", "file_count")


class CleanOrders(StreamJob):
    """Cleans order deliveries using fixed per-product `medians` and flags late-arriving rows."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        medians: DataFrame,
        late_days: int = 7,
    ):
        super().__init__(spark, base_path)
        self.medians = measured(medians)
        self.late_days = late_days
        schema = build_schema(
            schemas.DELIVERY_METADATA,
            schemas.CLEAN_ORDERS,
            days_late=IntegerType(),
            is_late=BOOLEAN,
        )
        self.table = AppendTable(spark, self.path("clean_orders"), schema)
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), schemas.ORDER_FEED
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = (
            clean_orders(batch_df, self.medians)
            .withColumn(
                "days_late", F.datediff(F.col("received_at").cast("date"), "order_date")
            )
            .withColumn(
                "is_late", F.coalesce(F.col("days_late") > self.late_days, F.lit(False))
            )
        )
        self.quarantine.write(batch_df.filter(~is_recoverable()), batch_id)
        self.table.write(cleaned_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DistinctOrders(StatefulJob):
    """Deduplicates raw order rows, emitting each one once no matter how late a duplicate arrives.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas partial aggregation
    combines duplicates before the shuffle. A row is new if it appears only in the current batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.table = AppendTable(
            spark, self.path("distinct_orders"), schemas.RAW_ORDERS
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch start time, which is preserved on replay.
        timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
        aggregated_df = timestamped_df.groupBy(*schemas.RAW_ORDERS.names).agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        return aggregated_df.filter("first_seen = last_seen")


class LatestCustomers(StatefulJob):
    """Upserts each customer's latest cleaned record, delivery count and last arrival time."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        schema = build_schema(
            schemas.CLEAN_CUSTOMERS, delivery_count=LONG, last_received_at=TIMESTAMP_NTZ
        )
        self.table = KeyedTable(spark, self.path("customers"), schema, ["customer_id"])

    def plan(self, stream: DataFrame) -> DataFrame:
        # The minimum struct is the version to keep. Structs sort nulls first, so each field is
        # preceded by an is-null flag to rank nulls last.
        sort_keys = [
            sort_key
            for col_name in ("age", "name", "email", "region")
            for sort_key in (F.isnull(col_name).alias(f"no_{col_name}"), col_name)
        ]
        return (
            prepare_customer_versions(stream, keep=["received_at"])
            .withColumn("age", -F.unix_date("signup_date"))
            .groupBy("customer_id")
            .agg(
                F.min(F.struct(*sort_keys, "signup_date")).alias("version"),
                F.count("*").alias("delivery_count"),
                F.max("received_at").alias("last_received_at"),
            )
            .select("*", "version.*")
            .transform(tidy_customers)
        )
