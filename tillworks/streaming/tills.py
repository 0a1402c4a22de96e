"""Streaming jobs for POS transaction headers and their change log.

Duplicates are counted once however far apart they arrive, and late data is never dropped. This
requires one row of state per header.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import epoch_seconds, local_time, month_start
from tillworks.functions.money import cast_decimals_to_double, total
from tillworks.operators.joins import lookup, anti_join, union_all
from tillworks.plans.corrections import TrackedHeaders
from tillworks.plans.masters import get_current_outlets
from tillworks.plans.receipts import with_business_date
from tillworks.sources.extracts import Extracts
from tillworks.sources.tables import Table, TableSpec
from tillworks.streaming.target import StreamTarget, TableUpdate

SESSION_GAP = timedelta(minutes=30)

OUTLET_TOTALS = TableSpec(
    "outlet_totals",
    """retail_id BIGINT, outlet_id BIGINT, business_date DATE, org_id BIGINT,
       n_transactions BIGINT, total_amount DECIMAL(22,2), month DATE""",
    key=("retail_id", "outlet_id", "business_date"),
    partition_by=("month",),
)

# Sessions are partitioned by the month of their last sale.
OUTLET_SESSIONS = TableSpec(
    "outlet_sessions",
    """outlet_id BIGINT, first_sale TIMESTAMP_NTZ, last_sale TIMESTAMP_NTZ, n_transactions BIGINT,
       total_amount DECIMAL(22,2), month DATE""",
    key=("outlet_id", "first_sale"),
    partition_by=("month",),
)

_TRANSACTION_COLUMNS = (
    "transaction_id",
    "retail_id",
    "outlet_id",
    "sold_at",
    "total_amount",
)


def add_to_totals(
    totals: Table, headers: DataFrame, outlet_records: DataFrame
) -> TableUpdate:
    """Return an update that adds new headers to the daily totals of the affected months."""
    group_keys = [*totals.spec.key, "month"]
    increments = with_business_date(headers).withColumn("n_transactions", F.lit(1))
    month_partitions = totals.partitions_of(increments)
    outlet_orgs = get_current_outlets(outlet_records).select("outlet_id", "org_id")
    increments = lookup(
        increments.groupBy(*group_keys).agg(*_build_sum_columns()),
        outlet_orgs,
        "outlet_id",
    )
    combined_df = union_all(
        [totals.read(month_partitions), increments.withColumn("is_new", F.lit(True))]
    )
    latest_org_id = F.max_by("org_id", F.isnotnull("is_new")).alias("org_id")
    return TableUpdate(
        combined_df.groupBy(*group_keys).agg(latest_org_id, *_build_sum_columns()),
        month_partitions,
    )


def add_to_sessions(
    sessions: Table, headers: DataFrame, gap: timedelta = SESSION_GAP
) -> TableUpdate:
    """Return an update for the month partitions where new headers start, extend or merge sessions.

    Only stored sessions within `gap` of the time range of each outlet's new sales are sorted.
    """
    first_sale = F.col("first_sale")
    last_sale = F.col("last_sale")
    new_buckets = _aggregate_by_time_bucket(headers, gap)
    bounds = (F.min(first_sale) - F.lit(gap)).alias("since"), (
        F.max(last_sale) + F.lit(gap)
    ).alias("until")
    start_ts, end_ts = map(local_time, new_buckets.agg(*bounds).first())
    in_range = (
        (F.col("month") >= month_start(start_ts))
        & (last_sale >= start_ts)
        & (first_sale <= end_ts)
    )
    outlet_bounds = new_buckets.groupBy("outlet_id").agg(*bounds)
    candidates_df = lookup(sessions.read().filter(in_range), outlet_bounds, "outlet_id")
    affected_df = candidates_df.filter(
        (last_sale >= F.col("since")) & (first_sale <= F.col("until"))
    )

    partial_sessions = union_all([affected_df, new_buckets])
    month_partitions = sessions.partitions_of(partial_sessions)
    unaffected_df = anti_join(
        sessions.read(month_partitions), affected_df, sessions.spec.key
    )
    return TableUpdate(
        unaffected_df.unionByName(_merge_sessions(partial_sessions, gap)),
        month_partitions,
    )


def stream_outlet_totals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain transaction counts and sales totals per outlet and day as headers arrive.

    A late header updates its own business date, however old. `org_id` is the outlet's org unit as
    of the row's last update.
    """
    source = Extracts(spark, source_dir)
    target = StreamTarget(spark, target_dir, every_seconds)
    build_update = partial(add_to_totals, outlet_records=source["outlet_records"])
    headers = source.stream("pos_transactions").select(*_TRANSACTION_COLUMNS)
    return cast_decimals_to_double(
        target.accumulate(headers, OUTLET_TOTALS, build_update).drop("month")
    )


def stream_change_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Merge the change log stream into a table holding the latest state of each header.

    Changes are ordered by version, not arrival time. A deleted header remains as a tombstone
    marked `deleted`, which prevents an older update from restoring it.
    """
    target = StreamTarget(spark, target_dir, every_seconds)
    headers = TrackedHeaders(spark, target.folder)
    target.for_each_batch(
        Extracts(spark, source_dir).stream("transaction_changes"), headers.merge
    )
    return cast_decimals_to_double(headers.all_rows())


def stream_outlet_sessions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Sessionize each outlet's transactions, splitting on gaps of more than 30 minutes.

    Sessions show when an outlet was actively trading, and gaps indicate possible POS outages.
    The `outlet_sessions` table is updated after every batch. Sessions are never finalized: a late
    header can fill a gap and merge two sessions.
    """
    source = Extracts(spark, source_dir)
    target = StreamTarget(spark, target_dir, every_seconds)
    headers = source.stream("pos_transactions").dropna(subset=["outlet_id", "sold_at"])
    sessions = target.accumulate(
        headers.select(*_TRANSACTION_COLUMNS), OUTLET_SESSIONS, add_to_sessions
    )
    return cast_decimals_to_double(sessions.drop("month"))


def _build_sum_columns() -> list[Column]:
    return [total(name).alias(name) for name in ("n_transactions", "total_amount")]


def _aggregate_sessions(
    partial_sessions: DataFrame, group_key: Column | str
) -> DataFrame:
    first_sale = F.min("first_sale").alias("first_sale")
    last_sale = F.max("last_sale").alias("last_sale")
    sessions = partial_sessions.groupBy("outlet_id", group_key).agg(
        first_sale, last_sale, *_build_sum_columns()
    )
    sessions = sessions.withColumn("month", month_start("last_sale"))
    return sessions.select(*OUTLET_SESSIONS.schema.names)


def _aggregate_by_time_bucket(headers: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each outlet's sales into `gap`-sized time buckets, each within one session.

    The number of buckets is bounded by the time range, regardless of an outlet's sales volume.
    """
    sold_at = F.col("sold_at")
    session_columns = {
        "first_sale": sold_at,
        "last_sale": sold_at,
        "n_transactions": F.lit(1),
    }
    time_bucket = F.floor(epoch_seconds(sold_at) / int(gap.total_seconds()))
    return _aggregate_sessions(headers.withColumns(session_columns), time_bucket)


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions that overlap or are at most `gap` apart."""
    outlet_window = Window.partitionBy("outlet_id").orderBy("first_sale")
    prev_max_end = F.max("last_sale").over(
        outlet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions.withColumn(
        "after_break", F.col("first_sale") - prev_max_end > F.lit(gap)
    )
    return _aggregate_sessions(
        flagged_df.withColumn("spell", F.count_if("after_break").over(outlet_window)),
        "spell",
    )
