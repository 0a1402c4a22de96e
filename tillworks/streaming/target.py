"""Run streaming queries that store their output and checkpoint in the same folder."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.operators.merge import upsert
from tillworks.session import default_settings
from tillworks.sources.scratch import materialized, create_scratch_folder
from tillworks.sources.tables import Partition, Table, TableSpec

# These streams never drop late data, so their state outgrows the heap and must be stored on disk.
# Values already set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class TableUpdate(NamedTuple):
    """Rows that overwrite a table's `partitions`, or are appended if no partitions are given."""

    rows: DataFrame
    partitions: Collection[Partition] = ()


class StreamTarget:
    """A sink for one streaming query, stored in `folder` or, by default, a scratch folder.

    Output and checkpoint share the folder because neither is safe to use without the other. A run
    processes all available data and stops; the next run on that folder resumes from the checkpoint.
    If `every_seconds` is set, the query keeps running and triggers one batch per interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        every_seconds: int | None = None,
    ):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)
        self.output = f"{self.folder}/output"
        self._every_seconds = every_seconds

    def append(self, stream: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append the stream to Parquet exactly once, and return all committed rows."""
        writer = stream.writeStream.format("parquet").option("path", self.output)
        self._run(writer.partitionBy(*partition_by))
        return self.spark.read.schema(stream.schema).parquet(self.output)

    def upsert(self, aggregates: DataFrame, spec: TableSpec) -> DataFrame:
        """Upsert a streaming aggregation into a table, writing only the groups that changed.

        A replayed batch emits the same totals, so the upsert is idempotent.
        """
        table = Table(self.spark, spec, self.folder)
        self.for_each_batch(aggregates, lambda updates_df: upsert(table, updates_df))
        return table.read()

    def accumulate(
        self,
        stream: DataFrame,
        spec: TableSpec,
        build_update: Callable[[Table, DataFrame], TableUpdate],
    ) -> DataFrame:
        """Deduplicate a stream and apply each first-seen row to a table via `build_update`.

        A streaming `dropDuplicates` would shuffle all duplicates of a hot key to one task, whereas
        an aggregation combines them map-side. Commits store the batch ID, so replays are skipped.
        """
        table = Table(self.spark, spec, self.folder)
        is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
        deduplicated_df = (
            timestamped_df.groupBy(*stream.columns)
            .agg(is_new)
            .filter("_is_new")
            .drop("_is_new")
        )

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.note("last_batch", -1):
                table.replace(*build_update(table, batch_df), last_batch=batch_id)

        self._run_batches(deduplicated_df, apply_batch)
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Materialize each batch's new or updated rows and pass them to an idempotent handler."""
        self._run_batches(stream, lambda batch_df, _batch_id: handler(batch_df))

    def _run_batches(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialized(self.spark, batch_df) as materialized_df:
                handler(materialized_df, batch_id)

        self._run(stream.writeStream.outputMode("update").foreachBatch(handle_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        if self._every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self._every_seconds} seconds")
        # A query copies the session config when it starts, so it can be restored immediately.
        with default_settings(self.spark, STATE_SETTINGS):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        query.awaitTermination()
