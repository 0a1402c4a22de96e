"""Run vectorized Python functions over size-bounded slices of Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillworks
from tillworks.session import is_single_machine, get_shuffle_partitions

SLICE_BYTES = 3 * 1024**2

type Columns = Mapping[str, object]


def map_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
) -> DataFrame:
    """Apply `work` to each slice of rows to produce the columns declared in `schema`.

    Each slice holds about `SLICE_BYTES` of data in `size_column`. A row is never split.
    """
    return map_partition_slices(
        rows, lambda slices: map(work, slices), schema, size_column
    )


def map_partition_slices(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    size_column: str = "text",
) -> DataFrame:
    """Like `map_slices`, but `work` takes an iterator so it can keep state within a partition."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(_iter_slices(batches, size_column)):
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    by: list[str],
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_slices`, but per group. The caller must ensure each group fits in one task."""
    arrow_schema = _prepare_arrow_schema(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            work(pa.concat_batches(group.to_batches())), schema=arrow_schema
        )

    # Repartition explicitly, or groups colocated by an earlier shuffle would stay in one task.
    repartitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(process_group, schema)


def make_batched_udf(
    spark: SparkSession, work: Callable[[pa.Array], object], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `work` to slices of a text column, one result per row."""
    arrow_type = _prepare_arrow_schema(spark, f"result {result_type}").field(0).type

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = _iter_slices([pa.record_batch({"text": texts})], "text")
        results = pa.concat_arrays(
            [pa.array(work(batch["text"]), arrow_type) for batch in slices]
        )
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(process_batch, result_type)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' PYTHONPATH when running on a single machine.

    On a cluster, the package must be shipped with `--py-files` or installed on the workers.
    """
    if is_single_machine(spark.sparkContext.master):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(tillworks.__file__).parents[1])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to a NumPy array. Strings become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], size_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_bytes = np.cumsum(
            to_numpy(pc.binary_length(batch[size_column]).fill_null(0)), dtype=np.int64
        )
        for start, end in pairwise(find_run_offsets(cumulative_bytes // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    add_package_to_worker_path(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
