"""Data quality and anomaly monitoring of the order stream to detect upstream exporter failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models import anomalies
from tillroll.operators.sizing import measured
from tillroll.plans.cleaning import is_recoverable
from tillroll.plans.enrichment import deduplicate_products
from tillroll.plans.quality import build_quality_checks
from tillroll.schemas import LONG, TIMESTAMP_NTZ, build_schema
from tillroll.sources.batch_tables import KeyedTable, SnapshotTable, TotalsTable
from tillroll.streaming.job import StatefulJob, StreamJob


class QualityWindows(StatefulJob):
    """Counts deliveries and failed quality checks per sliding window, including late-arriving rows."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        length: str = "6 hours",
        slide: str = "1 hour",
    ):
        super().__init__(spark, base_path)
        self.length = length
        self.slide = slide
        schema = build_schema(
            window_start=TIMESTAMP_NTZ,
            delivery_count=LONG,
            unrecoverable_count=LONG,
            missing_amount_count=LONG,
            bad_date_count=LONG,
            unknown_status_count=LONG,
        )
        self.table = KeyedTable(
            spark, self.path("quality_windows"), schema, ["window_start"]
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        checks = build_quality_checks()
        flags = {
            "unrecoverable_count": ~is_recoverable(),
            "missing_amount_count": checks["no_amount"],
            "bad_date_count": checks["bad_date"],
            "unknown_status_count": checks["unknown_status"],
        }
        return (
            stream.withColumns(flags)
            .groupBy(F.window("received_at", self.length, self.slide))
            .agg(
                F.count("*").alias("delivery_count"),
                *[F.count_if(c).alias(c) for c in flags]
            )
            .withColumn("window_start", F.col("window.start"))
        )


class AnomalyAlerts(StreamJob):
    """Alerts when the daily metrics of a region or category deviate from the historical baseline.

    The baseline is fitted on `history` on the first run and persisted, so it survives restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        history: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        config: anomalies.AnomalyConfig = anomalies.AnomalyConfig(),
    ):
        super().__init__(spark, base_path)
        self.sensitivity = config
        self.regions = measured(customers.select("customer_id", "region"))
        self.categories = measured(deduplicate_products(products))
        self.normal = SnapshotTable(
            spark, self.path("normal"), anomalies.BASELINE_SCHEMA
        )
        self.figures = TotalsTable(
            spark,
            self.path("daily_figures"),
            anomalies.METRICS_SCHEMA,
            anomalies.METRIC_KEYS,
        )
        self.alerts = SnapshotTable(spark, self.path("alerts"), anomalies.ALERTS_SCHEMA)
        if not self.normal.batches():
            baseline = anomalies.fit_baseline(
                history, self.regions, self.categories, config
            )
            self.normal.write(baseline, 0)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        received_date = F.col("received_at").cast("date")
        self.figures.add(
            anomalies.compute_daily_metrics(
                batch_df, received_date, self.regions, self.categories
            ),
            batch_id,
        )
        metrics = self.figures.read(before=batch_id + 1)
        baseline = self.normal.read()
        self.alerts.write(
            anomalies.detect_anomalies(metrics, baseline, self.sensitivity), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
