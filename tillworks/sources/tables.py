"""Parquet tables with explicit schemas and atomic commits.

Spark's overwrite mode deletes existing data before writing, so a failed job loses the table.
Instead, each write goes to a new folder, and a small commit file then lists the folders that make
up the table:

    market_basket/write=w1f.../retail_id=11/month=2024-01-01/part-....parquet
    market_basket/_commits/0000000007.json

Overwriting a partition rewrites only that partition. Data is never deleted; `unused_folders` lists
what a retention job can remove. Each table supports one writer at a time.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.session import SKEW_SETTINGS, default_settings
from tillworks.sources.commits import CommitLog
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import create_scratch_folder

_log = logging.getLogger(__name__)

# A full or partial partition spec, such as {"retail_id": 11}.
Partition = Mapping[str, Any]

_NULL_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """Table definition. Partition columns must be integers, dates or booleans."""

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the `columns` DDL string."""
        return StructType.fromDDL(self.columns)


class Table:
    """A table defined by `spec` and stored under `schema_dir`, or in scratch space by default."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, schema_dir: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{schema_dir or create_scratch_folder(spark)}/{spec.name}"
        self._files = FileSystem(spark, self.path)
        self._commits = CommitLog(self._files, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.latest() is not None

    def location(self) -> str:
        """Return the fully qualified URI of the table folder."""
        return self._files.qualify(self.path)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value. Values persist across commits until overwritten."""
        return (self._commits.latest() or {}).get(name, default)

    def folders(self) -> list[str]:
        """Return the committed data folders, relative to the table path."""
        return self.note("folders", [])

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the committed rows, optionally pruned to the given partitions."""
        return self.read_folders(
            filter_folders_by_partition(self.folders(), partitions)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, whether committed or staged."""
        schema = self.spec.schema
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*schema.names)

    def mean_file_bytes(self, partitions: Collection[Partition]) -> float:
        """Return the mean committed file size in the given partitions, or 0 if there are none."""
        folders = filter_folders_by_partition(self.folders(), partitions)
        usage = [self._files.usage(f"{self.path}/{folder}") for folder in folders]
        return sum(n_bytes for _, n_bytes in usage) / max(
            1, sum(n_files for n_files, _ in usage)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`, one small entry per output folder."""
        return [
            row.asDict()
            for row in df.select(*self.spec.partition_by).distinct().collect()
        ]

    def partition_rows(self, partitions: Collection[Partition]) -> DataFrame:
        """Build a DataFrame with one row per partition spec; the inverse of `partitions_of`."""
        names = self.spec.partition_by
        literals = F.lit(
            [
                [_format_partition_value(partition[name]) for name in names]
                for partition in partitions
            ]
        )
        df = self.spark.range(1).select(
            F.explode(literals.cast("array<array<string>>"))
        )
        typed_cols = [
            df[0][i].cast(self.spec.schema[name].dataType)
            for i, name in enumerate(names)
        ]
        return df.select(*typed_cols).toDF(*names)

    def stage(self, df: DataFrame, carried_over: DataFrame | None = None) -> list[str]:
        """Conform `df` to the table schema and write it to new, uncommitted folders.

        `carried_over` holds additional rows from the table's own files, which need no shuffle.
        """
        schema = self.spec.schema
        partition_by = self.spec.partition_by
        df = df.select(*schema.names).to(schema)
        if partition_by:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *partition_by)
        if carried_over is not None:
            df = carried_over.unionByName(df)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        write_folder = f"write=w{uuid.uuid4().hex}"
        with default_settings(self.spark, SKEW_SETTINGS):
            df.write.partitionBy(*partition_by).parquet(f"{self.path}/{write_folder}")
        _log.info("staged %s/%s", self.path, write_folder)
        return self._written_folders(write_folder)

    def commit(
        self,
        staged: Iterable[str],
        replacing: Collection[Partition] | None = None,
        **metadata: Any,
    ) -> None:
        """Commit staged folders, replacing the given partitions or, by default, the whole table."""
        committed = self.folders()
        retained = set(committed) - set(
            filter_folders_by_partition(committed, replacing)
        )
        self._record(
            {
                "spec": asdict(self.spec),
                "folders": sorted(retained.union(staged)),
                **metadata,
            }
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        **metadata: Any,
    ) -> Self:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        self.commit(self.stage(df), partitions, **metadata)
        return self

    def append(self, df: DataFrame) -> list[str]:
        """Append `df` without rewriting existing data and return the new folders."""
        staged = self.stage(df)
        self.commit(staged, replacing=[])
        return staged

    def unused_folders(self) -> list[str]:
        """Return paths of superseded or uncommitted data. Call only while no job is writing."""
        unused = set(self._written_folders("write=*")) - set(self._folders_in_use())
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _record(self, metadata: dict) -> None:
        self._commits.add((self._commits.latest() or {}) | metadata)

    def _folders_in_use(self) -> list[str]:
        return self.folders()

    def _written_folders(self, write_pattern: str) -> list[str]:
        segments = [
            write_pattern,
            *(f"{column}=*" for column in self.spec.partition_by),
        ]
        paths = self._files.glob("/".join([self.path, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]


def store(df: DataFrame, spec: TableSpec, schema_dir: str | None = None) -> DataFrame:
    """Overwrite a table with `df` and read it back."""
    return Table(df.sparkSession, spec, schema_dir).replace(df).read()


def open_table(spark: SparkSession, schema_dir: str, name: str) -> Table:
    """Open an existing table using the spec from its latest commit."""
    metadata = CommitLog(FileSystem(spark, schema_dir), f"{schema_dir}/{name}").latest()
    if metadata is None:
        raise FileNotFoundError(f"{schema_dir} holds no table {name}")
    return Table(spark, TableSpec(**metadata["spec"]), schema_dir)


def read_table(spark: SparkSession, schema_dir: str, name: str) -> DataFrame:
    """Read a table written to `schema_dir` by a batch or streaming job."""
    return open_table(spark, schema_dir, name).read()


def list_partitions(folders: Iterable[str], min_folders: int = 1) -> list[Partition]:
    """Return the partitions that have at least `min_folders` data folders."""
    counts = Counter(
        tuple(parse_folder_values(folder).items())[1:] for folder in folders
    )
    return [
        dict(values) for values, n_folders in counts.items() if n_folders >= min_folders
    ]


def filter_folders_by_partition(
    folders: Iterable[str], partitions: Collection[Partition] | None
) -> list[str]:
    """Return the data folders that match any of `partitions`, or all folders if it is None."""
    if partitions is None:
        return list(folders)
    target_partitions = {
        frozenset(
            (name, _format_partition_value(value)) for name, value in partition.items()
        )
        for partition in partitions
    }
    column_sets = {frozenset(partition) for partition in partitions}

    def matches_partition(folder: str) -> bool:
        values = parse_folder_values(folder)
        return any(
            frozenset((name, values.get(name)) for name in names) in target_partitions
            for names in column_sets
        )

    return [folder for folder in folders if matches_partition(folder)]


def parse_folder_values(folder: str) -> dict[str, str | None]:
    """Parse the `write` ID and partition values from a Hive-style folder path."""
    segments = (segment.split("=") for segment in folder.split("/"))
    return {
        name: None if value == _NULL_FOLDER_VALUE else value for name, value in segments
    }


def _format_partition_value(value: Any) -> str | None:
    return None if value is None else str(value).lower()
