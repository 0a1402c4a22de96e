"""Helpers for building small test inputs and collecting results as plain Python values."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.session import SINGLE_MACHINE_SETTINGS, build_session
from tillworks.sources.extracts import SCHEMAS

parse_ts = datetime.fromisoformat


class TransactionHeader(NamedTuple):
    """A row of pos_transactions, with defaults so tests set only the relevant fields."""

    transaction_id: int
    retail_id: int = 1
    outlet_id: int | None = 1
    customer_id: int | None = None
    sold_at: datetime | None = parse_ts("2024-01-10 12:00")
    status: str | None = "paid"
    total_amount: Decimal | None = Decimal(1)
    posted_at: datetime = parse_ts("2024-01-10 12:00")


class TransactionLine(NamedTuple):
    """A row of pos_lines."""

    transaction_id: int
    line_number: int = 1
    item_id: int | None = 1
    quantity: int | None = 1
    unit_price: Decimal | None = Decimal(1)
    discount: Decimal | None = None
    posted_at: datetime = parse_ts("2024-01-10 12:00")


class TransactionChange(NamedTuple):
    """A row of transaction_changes."""

    change_version: int
    op: str
    transaction_id: int
    retail_id: int = 1
    outlet_id: int | None = None
    customer_id: int | None = None
    sold_at: datetime | None = None
    status: str | None = None
    total_amount: Decimal | None = None
    changed_at: datetime = parse_ts("2024-07-01")


class ItemRecord(NamedTuple):
    """A row of item_records."""

    row_version: int
    item_id: int
    item_name: str | None = None
    manufacturer_id: int | None = None
    category: str | None = None
    pack_size: str | None = None
    list_price: Decimal | None = None
    barcode: str | None = None
    replaced_by: int | None = None
    updated_at: datetime | None = None


class Message(NamedTuple):
    """A row of topic_messages."""

    msg_offset: int
    msg_partition: int = 0
    topic: str = "test"
    msg_ts: datetime = parse_ts("2024-01-10 12:00")
    msg_value: bytes | None = None


def create_spark_session(folder: Path) -> SparkSession:
    """Create a local session that stores its files in `folder` and retries failed tasks once."""
    java_options = [
        SINGLE_MACHINE_SETTINGS["spark.driver.extraJavaOptions"],
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={folder / 'derby.log'}",
    ]
    conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.extraJavaOptions": " ".join(java_options),
    }
    spark = build_session("tillworks tests", "local[*,2]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def write_extracts(folder: str | Path, **extracts: Iterable[tuple]) -> str:
    """Append one Parquet file to each named extract in `folder`."""
    for name, records in extracts.items():
        extract_dir = Path(folder, f"{name}.parquet")
        extract_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], records), extract_dir / ".arriving"
        )
        (extract_dir / ".arriving").rename(extract_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or the name of an extract."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, optionally selecting `columns`. Arrays become tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in collected
    )


def to_multiset(*records: tuple) -> Counter:
    """Build a multiset of expected records to compare with the output of `rows`."""
    return Counter(records)


def _to_arrow_table(ddl: str, records: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
