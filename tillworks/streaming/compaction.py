"""Small-file compaction for the output of the landing stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.feed.records import CITY_RECORD_SCHEMA
from tillworks.functions.money import total
from tillworks.sources.tables import Table, TableSpec
from tillworks.streaming.target import StreamTarget

TARGET_FILE_BYTES = 128 * 1024 * 1024

COMPACTED_RECORDS = TableSpec("compacted", f"data {CITY_RECORD_SCHEMA}")


class CompactionError(RuntimeError):
    """Raised when the compacted row count does not match the landed row count."""


def compact(
    landed_df: DataFrame, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Incrementally compact landed files into files of about `target_bytes` each.

    Readers of `table` see the new files only after their row count is verified. The commit stores
    a high-water mark (the latest file modification time) and the total row count, so the stream
    can keep running and reruns are idempotent. If the row counts show that a file was committed
    with a timestamp behind the high-water mark, all files are recompacted.
    """
    mtime = F.unix_micros(F.col("_metadata.file_modification_time"))
    high_water_mark = table.note("written_until", 0)
    files = landed_df.groupBy(
        "_metadata.file_path", "_metadata.file_size", mtime.alias("written")
    )
    files = files.count()
    agg_exprs = [F.count("*"), total("file_size"), total("count"), F.max("written")]
    n_covered_rows = (
        files.filter(F.col("written") <= high_water_mark).agg(total("count")).first()[0]
    )
    counts_match = n_covered_rows == table.note("n_rows", 0)
    if counts_match:
        landed_df = landed_df.filter(mtime > high_water_mark)
        files = files.filter(F.col("written") > high_water_mark)
    n_files, n_bytes, n_rows, max_mtime = files.agg(*agg_exprs).first()
    if not n_rows:
        return

    n_output_files = min(math.ceil(n_bytes / target_bytes), n_files - 1)
    staged = table.stage(landed_df.coalesce(max(1, n_output_files)))
    n_staged_rows = table.read_folders(staged).count()
    if n_staged_rows != n_rows:
        raise CompactionError(f"copied {n_staged_rows} of {n_rows} landed rows")
    partitions_to_replace, n_retained_rows = (
        ([], n_covered_rows) if counts_match else (None, 0)
    )
    table.commit(
        staged,
        partitions_to_replace,
        written_until=max_mtime,
        n_rows=n_retained_rows + n_rows,
    )


def compact_landing(spark: SparkSession, target_dir: str) -> DataFrame:
    """Compact the small files written by each micro-batch into larger files for faster scans.

    Writes the `compacted` table in the same folder and returns a summary by country, including
    the file counts before and after compaction.
    """
    # Read the sink folder rather than its files to exclude uncommitted output from failed batches.
    landing_path = StreamTarget(spark, target_dir).output
    landed_df = spark.read.schema(COMPACTED_RECORDS.schema).parquet(landing_path)
    table = Table(spark, COMPACTED_RECORDS, target_dir)
    compact(landed_df, table)
    compacted_df = table.read()
    return compacted_df.groupBy("data.country").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("data.city").alias("n_cities"),
        total("data.count").alias("total_count"),
        F.lit(len(landed_df.inputFiles())).cast("long").alias("files_before"),
        F.lit(len(compacted_df.inputFiles())).cast("long").alias("files_after"),
    )
