"""Readers for raw source system extracts, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

# Maximum input bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 1024**3

SCHEMAS = {
    "retailers": "retail_id BIGINT, schema_name STRING, schema_version STRING",
    "org_units": "org_id BIGINT, retail_id BIGINT, org_name STRING, parent_id BIGINT",
    "outlet_records": """
        row_version BIGINT, outlet_id BIGINT, retail_id BIGINT, outlet_name STRING, org_id BIGINT,
        city STRING, country STRING, updated_at TIMESTAMP_NTZ""",
    "manufacturer_records": """
        row_version BIGINT, manufacturer_id BIGINT, manufacturer_name STRING,
        updated_at TIMESTAMP_NTZ""",
    "item_records": """
        row_version BIGINT, item_id BIGINT, item_name STRING, manufacturer_id BIGINT,
        category STRING, pack_size STRING, list_price DECIMAL(10,2), barcode STRING,
        replaced_by BIGINT, updated_at TIMESTAMP_NTZ""",
    "pos_transactions": """
        transaction_id BIGINT, retail_id BIGINT, outlet_id BIGINT, customer_id BIGINT,
        sold_at TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(12,2),
        posted_at TIMESTAMP_NTZ""",
    "pos_lines": """
        transaction_id BIGINT, line_number INT, item_id BIGINT, quantity INT,
        unit_price DECIMAL(10,2), discount DECIMAL(10,2), posted_at TIMESTAMP_NTZ""",
    "transaction_changes": """
        change_version BIGINT, op STRING, transaction_id BIGINT, retail_id BIGINT,
        outlet_id BIGINT, customer_id BIGINT, sold_at TIMESTAMP_NTZ, status STRING,
        total_amount DECIMAL(12,2), changed_at TIMESTAMP_NTZ""",
    "api_responses": """
        response_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "topic_messages": """
        msg_offset BIGINT, msg_partition INT, topic STRING, msg_ts TIMESTAMP_NTZ,
        msg_value BINARY""",
}


class Extracts:
    """Reader for a folder of extracts, each a Parquet file or folder named `<name>.parquet`.

    `extracts["pos_lines"]` lists the extract's files once, so all steps of a job read the same
    snapshot. Keyword arguments override extracts with DataFrames from other sources, such as a
    database.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._opened = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(extract_path(self.folder, name))
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read the extract as a stream that picks up new files as they arrive."""
        return stream_parquet(
            self.spark, extract_path(self.folder, name), SCHEMAS[name]
        )


def extract_path(folder: str, name: str) -> str:
    """Return the path of the named extract in `folder`."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The streaming file source accepts a single file only through a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")
