"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Quality filtering runs first because it is the cheapest. PII is masked only after deduplication
and decontamination, so that both stages match against the original published text.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.contamination import drop_contaminated
from tillworks.llm.documents import read_table
from tillworks.llm.near_duplicates import drop_near_duplicates
from tillworks.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillworks.llm.pii import mask_personal_data
from tillworks.llm.quality import drop_low_quality
from tillworks.llm.queries import END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from tillworks.llm.stages import resume_stages, run_stages
from tillworks.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity-type placeholders."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token IDs, to a training sequence."""
    pieces = tokenize_into_pieces(docs, TRAINING_TOKENIZER, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on a corpus, writing each stage's output as Parquet.

    If `work_dir` is set, outputs are kept there and a failed run resumes where it stopped.
    """
    if work_dir:
        return resume_stages(spark, STAGES, sf_dir, work_dir)
    return run_stages(spark, STAGES, sf_dir)


def main() -> None:
    """Turn a corpus folder into a new Parquet folder of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session("corpus pipeline", args.master)
    pieces = run(spark, args.corpus_dir, args.work_dir)
    assemble_sequences(pieces).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
