"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import SKEW_SETTINGS, default_settings, is_single_machine
from tillworks.sources.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are never read again once a result is materialized, so they can be cleaned up.
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    shared_folder = _get_shared_folder(spark)
    return FileSystem(spark, shared_folder).make_temporary_folder(
        shared_folder, "tillworks"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to scratch space and return the checkpointed copy.

    The copy has no lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return _checkpoint_to_parquet(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but the copy is bound to `spark` and deleted when the context exits."""
    shared_folder = _get_shared_folder(spark)
    with FileSystem(spark, shared_folder).temporary_folder(
        shared_folder, "tillworks"
    ) as folder:
        yield _checkpoint_to_parquet(spark, rows, folder)


class Workspace(ExitStack):
    """Scratch space for large intermediate results that frees disk space as early as possible."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self._versions: dict[str, ExitStack] = {}

    def store(self, rows: DataFrame, replacing: str | None = None) -> DataFrame:
        """Materialize an intermediate result until the workspace closes.

        In a loop, pass the same name as `replacing` to delete the previous iteration's checkpoint.
        """
        cleanup_stack = self.enter_context(ExitStack())
        with default_settings(self.spark, _LOW_DISK_SETTINGS):
            checkpoint = cleanup_stack.enter_context(materialized(self.spark, rows))
        if replacing:
            self._versions.pop(replacing, ExitStack()).close()
            self._versions[replacing] = cleanup_stack
        return checkpoint

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a result that outlives the workspace."""
        with default_settings(self.spark, _LOW_DISK_SETTINGS):
            return materialize(rows)


def _checkpoint_to_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    with default_settings(spark, SKEW_SETTINGS):
        rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillworks-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
