"""Store token ids in ORC files that training jobs can read in parallel or by document.

Each row is one document: `doc_id`, `n_tokens` and `token_ids`. ORC stores the token ids as one
run-length-encoded integer stream per stripe, and each stripe can be read independently. Documents
are sorted by `doc_id` within and across files, and that column has row indexes and Bloom filters,
so a document lookup can skip nearly every stripe and row group using metadata alone.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, to_list_array, map_slices
from tillworks.llm.documents import doc_id, text_or_empty
from tillworks.llm.tokenizer import SharedTokenizer
from tillworks.operators.ordered import running_totals

SCHEMA = "doc_id BIGINT, position BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"

STRIPE_BYTES = 32 * 1024**2

# The smallest row index stride that ORC allows.
INDEX_STRIDE = 1000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize every row, append `end_id`, and write the ids to `path`, which must not exist yet.

    A null or empty text yields only `end_id`. Rows with a null id sort first, and rows with
    duplicate ids are all written, consecutively. Row order is also recorded in `position`, which is
    increasing but not contiguous. Spark commits the files only after all tasks have succeeded.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = tokenizer.load().encode(batch["text"], end_id)
        return {
            "doc_id": batch["doc_id"],
            "position": batch["position"],
            "n_tokens": np.diff(offsets),
            "token_ids": to_list_array(token_ids, offsets),
        }

    # The text hash lets a skewed id, such as null, be split across several files.
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = texts.withColumn("position", F.monotonically_increasing_id())
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_slices(texts, encode, SCHEMA).write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only `doc_ids`. Filters on ids are pushed down to the ORC indexes."""
    df = spark.read.schema(SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))


def with_start_offsets(df: DataFrame) -> DataFrame:
    """Add `start`, the sum of `n_tokens` over all preceding rows, ordered by `position`."""
    single_stream = df.withColumn("_stream", F.lit(0))
    with_totals = running_totals(single_stream, ["_stream"], ["position"], ["n_tokens"])
    return with_totals.select(*df.columns, F.col("n_tokens_before").alias("start"))
