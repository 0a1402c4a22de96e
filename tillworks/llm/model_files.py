"""Save and load trained models, so that scoring and masking are consistent across crawls.

A model is a directory on any file system that Spark can access. Weights are plain JSON, so loading
executes no code. They are written last, so their presence marks the directory as complete. Existing
files are never overwritten.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillworks.llm.language_model import LanguageModel, UnitEncoder
from tillworks.llm.log_bilinear import LogBilinear
from tillworks.llm.lstm import Lstm
from tillworks.llm.tagger import Tagger
from tillworks.sources.files import FileSystem

_TAGGER_FILE = "tagger.json"
_LANGUAGE_MODEL_FILE = "language_model.json"
_VOCABULARY_DIR = "vocabulary"
_COUNT_FIELDS = ("n_texts", "n_tokens", "n_distinct")


def save_tagger(spark: SparkSession, tagger: Tagger, model_dir: str) -> None:
    """Save a tagger to `model_dir`, which must not already contain one."""
    _write_json(
        spark,
        f"{model_dir}/{_TAGGER_FILE}",
        tagger._asdict() | {"network": tagger.network._asdict()},
    )


def load_tagger(spark: SparkSession, model_dir: str) -> Tagger:
    """Load a saved tagger. Its predictions are identical to the original's."""
    fields = _read_json(spark, f"{model_dir}/{_TAGGER_FILE}")
    network = Lstm(
        **{
            name: np.array(values, np.float32)
            for name, values in fields["network"].items()
        }
    )
    return Tagger(
        tuple(fields["kinds"]), network, np.array(fields["transitions"], np.float32)
    )


def save_language_model(model: LanguageModel, model_dir: str) -> None:
    """Save a language model to `model_dir`, which must not already contain one.

    The word counts are written by the executors.
    """
    model.vocabulary.write.parquet(f"{model_dir}/{_VOCABULARY_DIR}")
    fields = {
        "unigram": model.network.unigram,
        "context_units": model.network.context_units,
        "dimensions": model.network.dimensions,
        "parameters": model.network.parameters,
        "shortlist": model.units.shortlist.to_pylist(),
        "n_classes": model.units.n_classes,
        "context_words": model.units.context_words.to_pylist(),
        "word_offsets": model.network.word_offsets,
        "unit_masses": model.unit_masses,
        **{name: getattr(model, name) for name in _COUNT_FIELDS},
    }
    _write_json(
        model.vocabulary.sparkSession, f"{model_dir}/{_LANGUAGE_MODEL_FILE}", fields
    )


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a saved language model. Its scores are identical to the original's."""
    fields = _read_json(spark, f"{model_dir}/{_LANGUAGE_MODEL_FILE}")
    context_words = pa.array(fields.get("context_words", []), pa.string())
    encoder = UnitEncoder(
        pa.array(fields["shortlist"], pa.string()), fields["n_classes"], context_words
    )
    network = LogBilinear(
        np.array(fields["unigram"]),
        fields["context_units"],
        fields["dimensions"],
        np.array(fields["parameters"], np.float32),
        encoder.of(context_words),
        np.array(fields.get("word_offsets", []), np.float32).reshape(
            -1, fields["dimensions"]
        ),
    )
    return LanguageModel(
        network,
        encoder,
        np.array(fields["unit_masses"], np.int64),
        spark.read.parquet(f"{model_dir}/{_VOCABULARY_DIR}"),
        **{name: fields[name] for name in _COUNT_FIELDS},
    )


def _write_json(spark: SparkSession, path: str, fields: dict) -> None:
    FileSystem(spark, path).publish_text(
        path, json.dumps(fields, default=np.ndarray.tolist)
    )


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(FileSystem(spark, path).read_text(path))
