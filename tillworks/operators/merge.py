"""Table merge operations that read and rewrite only the affected partitions.

Each merge is a single commit, and all except `adjust_totals` are idempotent. Passing `partitions`,
where supported, avoids an extra scan of the input to find them.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import (
    anti_join,
    probably_among,
    surely_not_among,
    union_all,
    build_range_filter,
)
from tillworks.sources.scratch import materialized
from tillworks.sources.tables import (
    Partition,
    Table,
    filter_folders_by_partition,
    list_partitions,
)

# Partitions whose average file size is below this threshold are compacted when rewritten.
SMALL_FILE_BYTES = 2 * 1024**2


def insert_missing(
    table: Table, df: DataFrame, partitions: Collection[Partition] | None = None
) -> list[str]:
    """Append the rows whose key is not yet in the table, and return the folders written.

    Assumes that a key never moves between partitions.
    """
    if table.folders():
        existing = table.read(
            table.partitions_of(df) if partitions is None else partitions
        )
        df = anti_join(df, existing, table.spec.key)
    return table.append(df)


def upsert(table: Table, df: DataFrame) -> None:
    """Insert or replace rows by key. Assumes that a key never moves between partitions."""
    staged_folders = table.stage(df)
    partitions = list_partitions(staged_folders)
    if current_folders := filter_folders_by_partition(table.folders(), partitions):
        updates = table.read_folders(staged_folders)
        existing = table.read_folders(current_folders)
        staged_folders += table.stage(anti_join(existing, updates, table.spec.key))
    table.commit(staged_folders, partitions)


def replace_groups(
    table: Table,
    group_keys: DataFrame,
    df: DataFrame | None = None,
    partitions: Collection[Partition] | None = None,
) -> None:
    """Delete the existing rows that match `group_keys`, and insert `df` if provided.

    `group_keys` must include the table's partition columns.
    """

    def replace_rows(existing: DataFrame) -> DataFrame:
        retained = anti_join(existing, group_keys, group_keys.columns)
        return (
            retained
            if df is None
            else retained.unionByName(df.select(*retained.columns))
        )

    if partitions is None:
        partitions = table.partitions_of(group_keys)
    if partitions:
        _rewrite_partitions(table, group_keys, replace_rows, partitions)


def adjust_totals(
    table: Table,
    added: DataFrame,
    removed: DataFrame,
    count: str,
    partitions: Collection[Partition],
) -> None:
    """Incrementally update each key's totals by adding `added` and subtracting `removed`.

    All columns other than the key and partition columns must be exact sums. A row is deleted when
    its `count` column reaches 0.
    """
    key = list(dict.fromkeys([*table.spec.key, *table.spec.partition_by]))
    measures = [name for name in table.spec.schema.names if name not in key]
    sums = [F.sum(name).alias(name) for name in measures]
    negated = removed.select(*key, *[(-F.col(name)).alias(name) for name in measures])
    has_changed = F.array_contains(
        F.array(*[F.col(name) != 0 for name in measures]), True
    )
    net_changes = (
        union_all([added, negated]).groupBy(*key).agg(*sums).filter(has_changed)
    )
    with materialized(table.spark, net_changes) as deltas:

        def apply_deltas(existing: DataFrame) -> DataFrame:
            totals = existing.unionByName(deltas).groupBy(*key).agg(*sums)
            return totals.filter(F.col(count) != 0)

        _rewrite_partitions(table, deltas.select(*key), apply_deltas, partitions)


def upsert_newer(
    table: Table, df: DataFrame, version_col: str, keep_stored: tuple[str, ...] = ()
) -> None:
    """Insert new keys, and update existing rows only if the incoming version is higher.

    The table's key must be a single numeric column that is unique in `df`. An existing null version
    is treated as the lowest. A row that changes partition is removed from its old one. The columns
    in `keep_stored` retain their values from the key's first insert.
    """
    if not table.folders():
        table.replace(df)
        return
    (key,), partition_by = table.spec.key, table.spec.partition_by
    existing = table.read().filter(build_range_filter(df, key))
    existing = existing.select(
        key, F.struct(version_col, *partition_by, *keep_stored).alias("_old")
    )
    old_row = F.col("_old")
    newer_rows = (
        df.join(existing, key, "left")
        .filter(
            old_row[version_col].isNull() | (F.col(version_col) > old_row[version_col])
        )
        .withColumns(
            {name: F.nvl2(old_row, old_row[name], name) for name in keep_stored}
        )
    )
    with materialized(table.spark, newer_rows) as updates:
        superseded = updates.filter(old_row.isNotNull()).select("_old.*")
        if partitions := table.partitions_of(union_all([updates, superseded])):
            unchanged = anti_join(table.read(partitions), updates, [key])
            table.replace(
                unchanged.unionByName(updates.select(*unchanged.columns)), partitions
            )


def _rewrite_partitions(
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    partitions: Collection[Partition],
) -> None:
    """Rewrite the partitions with `transform`, which must affect only rows that match `keys`.

    For large files, a Bloom filter lets nearly all other rows be copied without a shuffle,
    regardless of the number of keys.
    """
    existing = table.read(partitions)
    # Equal values are only guaranteed the same hash if their data types match.
    types_match = set(keys.dtypes) <= set(existing.dtypes)
    if not types_match or table.mean_file_bytes(partitions) < SMALL_FILE_BYTES:
        table.replace(transform(existing), partitions)
        return
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    candidates, unaffected = (
        filter_fn(existing.select("*", key_hash), keys.select(key_hash), "_hash").drop(
            "_hash"
        )
        for filter_fn in (probably_among, surely_not_among)
    )
    table.commit(
        table.stage(transform(candidates), carried_over=unaffected), partitions
    )
