"""Row deduplication and latest-version selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical.

    Duplicates are combined map-side before the shuffle. Unlike `distinct`, this lets Spark prune
    columns that are not used downstream.
    """
    return rows.dropDuplicates(list(key))


def drop_copies_by_group(rows: DataFrame, group: str, position: str) -> DataFrame:
    """Deduplicate on (`group`, `position`) like `drop_exact_duplicates`, for unskewed groups.

    The output is partitioned and sorted by `group`, so a downstream join or aggregation on it needs
    no further shuffle or sort. `position` must not be null.
    """
    previous_position = F.lag(position).over(
        Window.partitionBy(group).orderBy(position)
    )
    is_duplicate = F.col(position).eqNullSafe(previous_position)
    return (
        rows.withColumn("_is_copy", is_duplicate)
        .filter(~F.col("_is_copy"))
        .drop("_is_copy")
    )


def latest(
    rows: DataFrame, key: Sequence[str], version_col: str = "row_version"
) -> DataFrame:
    """Return the full row with the highest version for each key, preserving null values.

    Partial aggregation reduces keys with many versions before the shuffle.
    """
    values = [
        F.max_by(name, version_col).alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*values).select(*rows.columns)
