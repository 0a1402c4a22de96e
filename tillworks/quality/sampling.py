"""Deterministic sampling of complete receipts to populate a test environment."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.ordered import running_totals
from tillworks.operators.versions import drop_exact_duplicates
from tillworks.plans.receipts import LINE_KEY, prefilter_by_receipts, with_business_date
from tillworks.sources.extracts import Extracts, extract_path
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import create_scratch_folder

# Master data that the warehouse load requires in addition to the receipts.
MASTER_EXTRACTS = (
    "retailers",
    "org_units",
    "outlet_records",
    "manufacturer_records",
    "item_records",
)


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, taking the lowest key hashes.

    The sample depends only on the keys and the seed, not on row order or partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    hashed = df.withColumns(
        {"_ticket": F.xxhash64(F.lit(seed), key_col), "_rows": F.lit(1)}
    )
    sample_size = F.col("_rows_total") * F.lit(Decimal(str(fraction)))
    ranked = running_totals(hashed, strata_cols, ["_ticket", key_col], ["_rows"])
    return ranked.filter(F.col("_rows_before") < sample_size).select(*df.columns)


def qa_sample(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a fixed fraction of each retailer's receipts, with all lines, as a test delivery.

    The same seed always selects the same receipts. If given, `target_dir` must not already contain
    a delivery. It also receives the sampled receipts' change records and the full master extracts,
    where present in the source, so that the warehouse jobs can run on it. Returns the sampled
    receipts with their line counts.
    """
    source = Extracts(spark, source_dir)
    sample = Extracts(spark, target_dir or create_scratch_folder(spark))

    def write_extract(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(extract_path(sample.folder, name))
        return sample[name]

    def filter_to_sample(df: DataFrame) -> DataFrame:
        return prefilter_by_receipts(df, headers).join(
            headers, "transaction_id", "left_semi"
        )

    headers = drop_exact_duplicates(source["pos_transactions"], ["transaction_id"])
    headers = stratified_sample(
        headers, ["retail_id"], "transaction_id", fraction, seed
    )
    headers = write_extract("pos_transactions", headers)
    lines = write_extract(
        "pos_lines",
        drop_exact_duplicates(filter_to_sample(source["pos_lines"]), LINE_KEY),
    )
    for name in (*MASTER_EXTRACTS, "transaction_changes"):
        if target_dir and FileSystem(spark, source_dir).exists(
            extract_path(source_dir, name)
        ):
            write_extract(
                name,
                (
                    source[name]
                    if name in MASTER_EXTRACTS
                    else filter_to_sample(source[name])
                ),
            )

    line_counts = lines.groupBy("transaction_id").agg(F.count("*").alias("n_lines"))
    receipts = with_business_date(headers).select(
        "transaction_id", "retail_id", "business_date"
    )
    return receipts.join(line_counts, "transaction_id", "left").fillna({"n_lines": 0})
