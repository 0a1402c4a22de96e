"""Small test corpora. All text, including PII, is synthetic."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row copy group words lines windows spans lot size digest term n start length ids piece
    offset position kept score width hash anchor layout host path number""".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long n-grams."""
    rng = Random(seed)
    syllables = "ba ke li mo nu pra ste tri vo zu an en in on".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    """Replace random words, using only two substitutes so that variants often share an edit."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["this", "that"])
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or 0) for row in records
    ]
    return create_df(spark, DOCUMENT_SCHEMA, full_rows).repartition(2, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def run_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a corpus's documents table."""
    path = Path(corpus_dir, "documents.parquet")
    with duckdb.connect() as conn:
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).select("doc_id", "text").create_view("documents")
        return conn.sql(sql).to_arrow_table()


BENCHMARK_ITEM = generate_text(20, 900)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(120, 6)),
    (6, generate_text(120, 6)),
    (6, generate_text(90, 7)),
    (7, generate_text(120, 6), None, None),
    (None, generate_text(120, 6)),
    (None, generate_text(70, 8)),
    (None, None, None, None),
    (-8, "É é İ ß a\xa0b   é 😀 中文 \x00 \x1c ▁ <s> <|endoftext|> <|ENDOFTEXT|>"),
    (9, "spam " * 300),
    (10, "spam " * 80),
    (11, generate_text(30_000, 11)),
    (
        12,
        f"{generate_text(60, 12)} write to ann.lee@example.org\n\n{generate_text(30, 13)} ",
    ),
    (2**62, f"{generate_text(60, 14)}\n{BENCHMARK_ITEM}"),
]
