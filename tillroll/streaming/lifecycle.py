"""Streaming jobs for the order lifecycle: status changes, stalled orders and orders after signup."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import seconds_between, seconds_since_epoch
from tillroll.functions.status import PENDING, STATUSES
from tillroll.operators.columns import normalize_status
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_previous_row
from tillroll.schemas import LONG, BOOLEAN, TIMESTAMP_NTZ, STRING, build_schema
from tillroll.session import get_shuffle_partitions
from tillroll.sources.batch_tables import AppendTable, KeyedTable, SnapshotTable
from tillroll.sources.folders import materialize
from tillroll.streaming.job import StatefulJob, StreamJob

_STATUS_EVENTS_SCHEMA = build_schema(
    delivery_id=LONG, order_id=STRING, received_at=TIMESTAMP_NTZ, status=STRING
)


class StatusChanges(StreamJob):
    """Tracks each order's status transitions and the time spent in the previous status.

    A late event can turn a repeated status into a transition, or vice versa. All events are
    therefore retained: each batch recomputes the transitions of the orders it contains and upserts
    only new or changed rows.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        change_schema = build_schema(from_status=STRING, seconds_in_previous=LONG)
        schema = build_schema(_STATUS_EVENTS_SCHEMA, change=change_schema)
        path = self.path("status_changes")
        self.table = KeyedTable(
            spark, path, schema, ["delivery_id"], sorted_by="order_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = _extract_status_events(batch_df).withColumn("is_new", F.lit(True))
        existing_events = self.table.read(
            before=batch_id, matching=new_events.select("order_id")
        )
        existing_events = existing_events.withColumnRenamed("change", "stored_change")
        recomputed_df = _with_status_transitions(
            new_events.unionByName(existing_events, allowMissingColumns=True)
        )
        self.table.write(
            recomputed_df.filter("is_new OR change IS DISTINCT FROM stored_change"),
            batch_id,
        )

    def result(self) -> DataFrame:
        transitions = self.table.read().filter(F.isnotnull("change"))
        return transitions.select(
            "delivery_id",
            "order_id",
            "received_at",
            "change.from_status",
            F.col("status").alias("to_status"),
            "change.seconds_in_previous",
        )


class StalledOrders(StreamJob):
    """Alerts on orders that were not settled within `timeout` of becoming pending.

    Deadlines are evaluated in event time, defined as the maximum `received_at` seen so far. An
    alert is written once event time passes the deadline, even if the order has no further events.
    A late event can update or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        timeout: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, base_path)
        self.patience = timeout
        self.clock = SnapshotTable(
            spark, self.path("clock"), build_schema(received_at=TIMESTAMP_NTZ)
        )
        self.reports = KeyedTable(
            spark,
            self.path("statuses"),
            _STATUS_EVENTS_SCHEMA,
            ["delivery_id"],
            sorted_by="order_id",
        )
        interval_schema = build_schema(
            order_id=STRING,
            pending_since=TIMESTAMP_NTZ,
            settled_at=TIMESTAMP_NTZ,
            stalled=BOOLEAN,
        )
        self.waits = KeyedTable(
            spark, self.path("waits"), interval_schema, ["order_id"]
        )
        # Every deadline ever scheduled, sorted by time so a batch reads only those expiring in it.
        deadline_schema = build_schema(order_id=STRING, second=LONG)
        self.deadlines = KeyedTable(
            spark,
            self.path("deadlines"),
            deadline_schema,
            deadline_schema.names,
            "second",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_times = batch_df.select("received_at").union(
            self.clock.read(before=batch_id)
        )
        self.clock.write(
            event_times.agg(F.max("received_at").alias("received_at")), batch_id
        )
        self.reports.write(
            _extract_status_events(batch_df).filter(F.col("status").isin(*STATUSES)),
            batch_id,
        )
        affected_ids = (
            self.reports.scan([batch_id])
            .select("order_id")
            .union(self._newly_due(batch_id))
        )
        intervals = _compute_pending_intervals(
            materialize(self.reports.read(before=batch_id + 1, matching=affected_ids))
        )
        max_event_time = self.clock.read(before=batch_id + 1).scalar()
        deadline = F.col("pending_since") + F.lit(self.patience)
        is_unsettled = F.coalesce(F.col("settled_at") > deadline, F.lit(True))
        self.waits.write(
            intervals.withColumn("stalled", is_unsettled & (deadline < max_event_time)),
            batch_id,
        )
        not_yet_due = self.waits.scan([batch_id]).filter(
            is_unsettled & ~F.col("stalled")
        )
        self.deadlines.write(
            not_yet_due.withColumn("second", seconds_since_epoch(deadline)), batch_id
        )

    def result(self) -> DataFrame:
        return self.waits.read().filter("stalled").drop("stalled")

    def _newly_due(self, batch_id: int) -> DataFrame:
        """Return the `order_id` of each deadline between the event times before and after the batch."""
        epoch_seconds = seconds_since_epoch(F.col("received_at"))
        time_bounds = self.clock.read(before=batch_id).union(
            self.clock.read(before=batch_id + 1)
        )
        is_due = F.col("second").between(
            *time_bounds.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
        )
        return self.deadlines.read(before=batch_id, where=is_due).select("order_id")


class OrdersAfterSignup(StatefulJob):
    """Joins each customer event to that customer's order events in the following `join_window`.

    The stream-stream join key is the customer ID, a time bucket (`slot`) and a salt. The time
    bucket keeps state lookups from scanning an account's entire history. The salt mitigates skew by
    spreading a hot account across shuffle partitions in proportion to its share of
    `historical_orders`. Salt counts are persisted on the first run because, like `join_window`,
    they cannot change once the job has state.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        historical_orders: DataFrame,
        join_window: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, base_path)
        self.within = join_window
        salt_schema = build_schema(customer_id=STRING, salts=LONG)
        self.hot_accounts = SnapshotTable(spark, self.path("hot_accounts"), salt_schema)
        if not self.hot_accounts.batches():
            self.hot_accounts.write(_find_hot_accounts(historical_orders), 0)
        schema = build_schema(
            customer_delivery_id=LONG,
            order_delivery_id=LONG,
            customer_id=STRING,
            order_id=STRING,
            status=STRING,
            seconds_after=LONG,
        )
        self.table = AppendTable(spark, self.path("orders_after_signup"), schema)

    def plan(self, customer_stream: DataFrame, order_stream: DataFrame) -> DataFrame:
        registered_at = F.col("registered_at")
        ordered_at = F.col("received_at")
        window_end = registered_at + F.lit(self.within)
        # Safe to broadcast: each hot account exceeds one partition's share of the orders, so there
        # are fewer hot accounts than partitions.
        hot_accounts = F.broadcast(self.hot_accounts.read())
        num_salts = F.coalesce("salts", F.lit(1))
        signups = (
            customer_stream.select("customer_id", "delivery_id", "received_at")
            .toDF("customer_id", "customer_delivery_id", "registered_at")
            .withColumn(
                "slot",
                F.explode(
                    F.sequence(self._slot(registered_at), self._slot(window_end))
                ),
            )
            .join(hot_accounts, "customer_id", "left")
            .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop("salts")
        )
        orders = normalize_status(
            order_stream.join(hot_accounts, "customer_id", "left")
        ).select(
            "customer_id",
            F.col("delivery_id").alias("order_delivery_id"),
            ordered_at,
            "order_id",
            "status",
            self._slot(ordered_at).alias("slot"),
            F.pmod(F.hash("delivery_id"), num_salts).alias("salt"),
        )
        return (
            signups.join(orders, ["customer_id", "slot", "salt"])
            .filter(ordered_at.between(registered_at, window_end))
            .withColumn("seconds_after", seconds_between(registered_at, ordered_at))
        )

    def _slot(self, timestamp: Column) -> Column:
        # Buckets are four times the join window, so only a quarter of signups span two buckets.
        return F.floor(
            seconds_since_epoch(timestamp) / max(4 * self.within.total_seconds(), 1)
        )


def _find_hot_accounts(orders: DataFrame) -> DataFrame:
    """Return accounts exceeding one shuffle partition's share of orders, with their salt counts."""
    order_share = F.count("*") / orders.agg(F.count("*")).scalar()
    num_salts = F.ceil(order_share * get_shuffle_partitions(orders.sparkSession)).alias(
        "salts"
    )
    return orders.groupBy("customer_id").agg(num_salts).filter("salts > 1")


def _extract_status_events(deliveries: DataFrame) -> DataFrame:
    return normalize_status(deliveries.filter(F.isnotnull("order_id"))).select(
        _STATUS_EVENTS_SCHEMA.names
    )


def _with_status_transitions(events: DataFrame) -> DataFrame:
    """Add a `change` struct with the previous status and seconds spent in it (null if unchanged)."""
    sort_cols = ["received_at", "delivery_id"]
    lagged_events = materialize(
        with_previous_row(events, ["order_id"], sort_cols, ["status"])
    )
    is_unchanged = F.col("status").eqNullSafe(F.col("previous.status"))
    transitions = with_previous_row(
        lagged_events.filter(~is_unchanged),
        ["order_id"],
        sort_cols,
        ["status", "received_at"],
    )
    elapsed_seconds = seconds_between(
        F.col("previous.received_at"), F.col("received_at")
    )
    change = F.struct(
        F.col("previous.status").alias("from_status"),
        elapsed_seconds.alias("seconds_in_previous"),
    )
    changes = transitions.withColumn("change", change).drop("previous")
    return changes.unionByName(
        lagged_events.filter(is_unchanged).drop("previous"), allowMissingColumns=True
    )


def _compute_pending_intervals(events: DataFrame) -> DataFrame:
    """Return when each order first became pending and when, if ever, it first settled after that."""
    is_pending = F.col("status") == PENDING
    received_at = F.col("received_at")
    pending_starts = (
        events.filter(is_pending)
        .groupBy("order_id")
        .agg(F.min(received_at).alias("pending_since"))
    )
    is_settled = ~is_pending & (received_at >= F.col("pending_since"))
    return (
        lookup_join(events, pending_starts, ["order_id"], "inner")
        .groupBy("order_id", "pending_since")
        .agg(F.min(F.when(is_settled, received_at)).alias("settled_at"))
    )
