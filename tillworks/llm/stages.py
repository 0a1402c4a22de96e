"""Run a corpus through pipeline stages, each reading the previous stage's Parquet output."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.documents import read_table
from tillworks.session import SKEW_SETTINGS, default_settings
from tillworks.sources.files import FileSystem
from tillworks.sources.scratch import Workspace

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str
) -> DataFrame:
    """Run the stages in order and return the final output.

    Each intermediate output stays in scratch space until the next one is written.
    """
    docs = read_table(spark, corpus_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(
                stage(spark, docs, corpus_dir), replacing="documents"
            )
        return workspace.keep(final_stage(spark, docs, corpus_dir))


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, work_dir: str
) -> DataFrame:
    """Like `run_stages`, but checkpoint outputs in `work_dir` so a rerun skips completed stages.

    Each attempt writes to a new directory, then records that directory and its row count in the
    manifest `<stage>.json`. Output from a failed attempt is neither read nor deleted. A manifest
    from a different corpus directory or upstream stage raises `ValueError`. The corpus itself must
    not change between runs.
    """
    fs = FileSystem(spark, work_dir)
    docs = read_table(spark, corpus_dir, "documents")
    input_dir = FileSystem(spark, corpus_dir).qualify(corpus_dir)
    for name, stage in stages:
        manifest_path = f"{work_dir}/{name}.json"
        if not fs.exists(manifest_path):
            output_dir = f"{name}-{uuid.uuid4().hex}"
            n_rows = _write_and_count(
                stage(spark, docs, corpus_dir), f"{work_dir}/{output_dir}"
            )
            manifest = {"made_from": input_dir, "folder": output_dir, "n_rows": n_rows}
            fs.publish_text(manifest_path, json.dumps(manifest))
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["made_from"] != input_dir:
            raise ValueError(
                f"{manifest_path} was made from {manifest['made_from']}, not from {input_dir}"
            )
        _log.info("%s gave %d rows", name, manifest["n_rows"])
        input_dir = manifest["folder"]
        docs = spark.read.parquet(f"{work_dir}/{input_dir}")
    return docs


def _write_and_count(df: DataFrame, output_dir: str) -> int:
    with default_settings(df.sparkSession, SKEW_SETTINGS):
        df.write.parquet(output_dir, compression="zstd")
    return df.sparkSession.read.parquet(output_dir).count()
