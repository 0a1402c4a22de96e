"""Tests for round-tripping token IDs through ORC and for data skipping using ORC metadata."""

import struct
import zlib
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import to_multiset, rows, settings
from tillworks.llm.documents import read_table
from tillworks.llm.queries import TRAINING_TOKENIZER, stored_token_ids
from tillworks.llm.token_files import INDEX_STRIDE, read_token_files, write_token_files

N_DOCS = 12_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write token files with even doc IDs and very small stripes, and return their directory."""
    output_dir = str(tmp_path_factory.mktemp("tokens") / "ids")
    docs = spark.range(0, 2 * N_DOCS, 2).select(F.col("id").alias("doc_id"))
    docs = docs.withColumn(
        "text", F.concat_ws(" ", F.lit("number"), F.xxhash64("doc_id"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_token_files(
            docs.orderBy("text"), output_dir, TRAINING_TOKENIZER, 1, stripe_bytes=2**14
        )
    return output_dir


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("corpus", ["small_dir", "odd_corpus", "empty_corpus"])
def test_round_trip(spark, request, encode, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    encoded = [(doc_id, encode(text)) for doc_id, text in docs]
    stored_rows = sorted(
        stored_token_ids(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        *[(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows]
    ) == to_multiset(
        *[
            (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for doc_id, ids in encoded
        ]
    )
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    offsets = [0, *[row.start + row.n_tokens for row in stored_rows]]
    assert [row.start for row in stored_rows] == offsets[:-1]


def test_pyarrow_reads_stripes_in_doc_id_order(folder, encode):
    files = [orc.ORCFile(path) for path in sorted(Path(folder).glob("*.orc"))]
    stripes = [
        file.read_stripe(i).to_pylist() for file in files for i in range(file.nstripes)
    ]
    assert len(stripes) > len(files) and {file.file_version for file in files} == {
        "0.12"
    }
    assert [row["doc_id"] for stripe in stripes for row in stripe] == [
        *range(0, 2 * N_DOCS, 2)
    ]
    assert {row["token_ids"][0] for row in stripes[-1]} == {encode("number")[0]}


def test_spark_reads_stripes_of_one_file_in_parallel(spark, folder):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        tokens_df = read_token_files(spark, folder)
        file_splits = rows(
            tokens_df.select(F.input_file_name(), F.spark_partition_id())
        )
    assert file_splits.total() == N_DOCS and len(file_splits) > len(
        {file for file, _ in file_splits}
    )


def test_row_indexes_and_bloom_filters_prune_lookups(spark, folder):
    matched_df = read_token_files(spark, folder, [5000])
    assert (
        rows(matched_df, "doc_id") == to_multiset((5000,))
        and count_scanned_rows(matched_df) <= INDEX_STRIDE
    )
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(read_token_files(spark, folder, [5001])) == 0


def test_existing_files_are_not_overwritten(spark, folder, empty_corpus):
    docs = read_table(spark, empty_corpus, "documents")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, folder, TRAINING_TOKENIZER, 1)
