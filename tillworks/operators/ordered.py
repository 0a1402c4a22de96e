"""Window operations over groups that may be too large for a single task.

A window function sorts each group in one task. These operators instead range-partition the rows
into slices of roughly equal size, compute within each slice, and propagate one summary row per
slice to later slices. The `order_by` columns sort ascending and must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.operators.skew import has_hot_key
from tillworks.sources.scratch import materialize

_SLICE_ID_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the `rank` column.

    Spark limits each task to `n` rows per group before the shuffle, so no slicing is needed.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add `<amount>_before`, the sum over the group's preceding rows, and `<amount>_total`."""
    sliced = _range_partition(df, group, order_by).withColumn(
        "_group", F.struct(*group)
    )
    group_window = Window.partitionBy("_group")
    preceding_slices = _preceding_frame(group_window.orderBy(_SLICE_ID_COLUMN))
    offsets = (
        sliced.groupBy("_group", _SLICE_ID_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .select(
            "_group",
            _SLICE_ID_COLUMN,
            *[
                F.sum(name).over(preceding_slices).alias(f"{name}_before")
                for name in amount_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amount_cols
            ],
        )
    )
    preceding_rows = _preceding_frame(
        Window.partitionBy(*group, _SLICE_ID_COLUMN).orderBy(*order_by)
    )
    running_sums = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in amount_cols
    }
    return (
        sliced.join(offsets, ["_group", _SLICE_ID_COLUMN])
        .withColumns(running_sums)
        .drop("_group", _SLICE_ID_COLUMN)
    )


def forward_fill(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the column `name` with the last non-null `value` from the group's preceding rows.

    If `value` is never null, such as a struct, this is equivalent to `lag`. Groups are usually
    small, so range partitioning is used only when a hot key is detected.
    """
    df = materialize(df)
    if not has_hot_key(df, *group):
        preceding_rows = _preceding_frame(Window.partitionBy(*group).orderBy(*order_by))
        return df.withColumn(name, F.last(value, ignorenulls=True).over(preceding_rows))

    sliced = _range_partition(df, group, order_by)
    preceding_rows = _preceding_frame(
        Window.partitionBy(*group, _SLICE_ID_COLUMN).orderBy(*order_by)
    )
    boundary_value = F.when(F.struct(*group) == F.col("_group"), F.col("_inherited"))
    # Safe to broadcast: at most one row per slice, and no more slices than shuffle partitions.
    boundaries = F.broadcast(_slice_boundary_values(sliced, group, order_by, value))
    return (
        sliced.withColumn(name, F.last(value, ignorenulls=True).over(preceding_rows))
        .join(boundaries, _SLICE_ID_COLUMN, "left")
        .select(*df.columns, F.coalesce(name, boundary_value).alias(name))
    )


def _range_partition(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to keep slice ids stable across reads.
    partitioned = df.repartitionByRange(*group, *order_by)
    return materialize(partitioned.withColumn(_SLICE_ID_COLUMN, F.spark_partition_id()))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_boundary_values(
    sliced: DataFrame, group: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Return the last non-null value from preceding slices for each slice's first group."""
    sort_key = F.when(value.isNotNull(), F.struct(*group, *order_by))
    summaries = sliced.groupBy(_SLICE_ID_COLUMN).agg(
        F.min(F.struct(*group)).alias("first_group"),
        F.max_by(F.struct(*group), sort_key).alias("last_group"),
        F.max_by(value, sort_key).alias("last_value"),
    )
    start_row = [F.col("first_group"), F.lit(False), F.lit(None)]
    end_row = [F.col("last_group"), F.lit(True), F.col("last_value")]
    window = Window.partitionBy("_group").orderBy(_SLICE_ID_COLUMN, "closes")
    return (
        summaries.select(
            _SLICE_ID_COLUMN,
            F.stack(F.lit(2), *start_row, *end_row).alias("_group", "closes", "held"),
        )
        .withColumn("_inherited", F.last("held", ignorenulls=True).over(window))
        .filter(~F.col("closes"))
        .select(_SLICE_ID_COLUMN, "_group", "_inherited")
    )
