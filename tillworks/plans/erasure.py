"""Erasure of loyalty card ids past their retention period, preserving all sales records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.concurrency import run_together
from tillworks.functions.dates import local_time, month_start
from tillworks.functions.money import cast_decimals_to_double
from tillworks.operators.joins import lookup, probably_among, union_all
from tillworks.operators.merge import insert_missing
from tillworks.sources.extracts import SCHEMAS, Extracts
from tillworks.sources.scratch import materialized
from tillworks.sources.tables import Partition, Table, TableSpec

# Maps each table that contains card ids to its key column and card usage timestamp column.
_CARD_TABLES = {
    "pos_transactions": ("transaction_id", "posted_at"),
    "transaction_changes": ("change_version", "changed_at"),
}


class CardHistory:
    """The transaction header and change log tables in `schema_dir`, with all source columns."""

    def __init__(self, spark: SparkSession, schema_dir: str):
        self._spark = spark
        self._tables = {
            Table(spark, _table_spec(name, key), schema_dir): timestamp_col
            for name, (key, timestamp_col) in _CARD_TABLES.items()
        }

    def add(self, source: Extracts) -> None:
        """Insert new rows only, so a redelivered row does not restore an erased card id."""

        def insert_new_rows(table: Table, timestamp_col: str) -> None:
            metadata_cols = {
                "erased": F.lit(False),
                "month": month_start(timestamp_col),
            }
            insert_missing(
                table, source[table.spec.name].distinct().withColumns(metadata_cols)
            )

        run_together(
            self._spark,
            [partial(insert_new_rows, *item) for item in self._tables.items()],
        )

    def erase(self, cutoff: date) -> None:
        """Null out the card ids that have no activity in either table on or after `cutoff`.

        Both rewrites are staged before either is committed. If the second commit fails, the same
        cards are still expired, so a retry completes the erasure.
        """
        activity = union_all(
            table.read().select("customer_id", F.col(timestamp_col).alias("used_at"))
            for table, timestamp_col in self._tables.items()
        )
        cards = (
            activity.dropna()
            .groupBy("customer_id")
            .agg(F.max("used_at").alias("last_used"))
        )
        expired = cards.filter(F.col("last_used") < local_time(cutoff))
        with materialized(self._spark, expired) as expired_ids:
            tasks = [
                partial(_stage_without_expired, table, expired_ids)
                for table in self._tables
            ]
            staged = run_together(self._spark, tasks)
        for table, (folders, partitions) in zip(self._tables, staged):
            if partitions:
                table.commit(folders, partitions)

    def rows(self) -> DataFrame:
        """Return the card id, total amount and `erased` flag for every row in both tables."""
        return union_all(
            table.read().select(
                F.lit(table.spec.name).alias("table_name"),
                F.col(*table.spec.key).alias("row_id"),
                *("retail_id", "customer_id", "total_amount", "erased"),
            )
            for table in self._tables
        )


def store_card_history(
    spark: SparkSession, source_dir: str, schema_dir: str
) -> DataFrame:
    """Load a delivery's transaction headers and changes into the tables subject to card erasure."""
    history = CardHistory(spark, schema_dir)
    history.add(Extracts(spark, source_dir))
    return cast_decimals_to_double(history.rows())


def erase_expired_cards(
    spark: SparkSession, schema_dir: str, cutoff: date
) -> DataFrame:
    """Erase card ids not used since `cutoff` from the transaction headers and change log.

    All rows and their other values are preserved, and only month partitions with an expired card
    are rewritten. Readers no longer see the ids, but the superseded files still contain them
    because no job deletes data files. Erasure is complete only once the folders that `tidy_table`
    lists for both tables have been deleted.
    """
    history = CardHistory(spark, schema_dir)
    history.erase(cutoff)
    return cast_decimals_to_double(history.rows())


def _table_spec(name: str, key: str) -> TableSpec:
    return TableSpec(
        name, f"{SCHEMAS[name]}, erased BOOLEAN, month DATE", (key,), ("month",)
    )


def _stage_without_expired(
    table: Table, expired: DataFrame
) -> tuple[list[str], list[Partition]]:
    candidates = probably_among(table.read(), expired, "customer_id")
    partitions = table.partitions_of(
        lookup(candidates, expired, "customer_id", "left_semi")
    )
    if not partitions:
        return [], []
    is_expired = F.isnotnull("last_used")
    updates = {
        "customer_id": F.when(~is_expired, F.col("customer_id")),
        "erased": F.col("erased") | is_expired,
    }
    redacted = (
        table.read(partitions).join(expired, "customer_id", "left").withColumns(updates)
    )
    return table.stage(redacted), partitions
