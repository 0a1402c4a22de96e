"""Fetch pages from a JSON REST endpoint on the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillworks.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and request headers. Returns (status, body), or raises OSError on no response.
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 60
PAGE_COLUMNS = "url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"

_PAGE_SCHEMA = pa.schema(
    {
        "url": "string",
        "fetched_at": "timestamp[us]",
        "http_status": "int32",
        "body": "string",
    }
)
_PAGES_PER_BATCH = 128
_RETRYABLE_STATUSES = frozenset({None, 429, 500, 502, 503, 504})


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int, str]:
    """Send an HTTP GET. Headers, including the auth token, are not forwarded on redirects."""
    request = Request(url)
    if request.type not in ("http", "https"):
        raise ValueError("only http and https urls are fetched")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=TIMEOUT_SECONDS)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class Endpoint:
    """REST client that retries timeouts, throttling and server errors with exponential backoff."""

    token: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_get
    attempts: int = 3
    backoff_seconds: float = 1.0
    calls_per_task: int = 4

    def fetch(self, url: str) -> dict:
        """Fetch a URL and return the last attempt. Status and body are None on no response."""
        headers = {
            "Accept": "application/json",
            "Authorization": f"Bearer {self.token}",
            **self.headers,
        }
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, headers)
            except (OSError, HTTPException, ValueError):
                # Discard the error message because it can leak request headers.
                status, body = None, None
            if status not in _RETRYABLE_STATUSES:
                break
        now = datetime.now(UTC).replace(tzinfo=None)
        return {"url": url, "fetched_at": now, "http_status": status, "body": body}


def fetch_pages(
    urls: DataFrame, endpoint: Endpoint, n_tasks: int | None = None
) -> DataFrame:
    """Fetch each distinct `url` once and return the responses, including failed requests.

    At most `n_tasks * endpoint.calls_per_task` requests run concurrently. The result is
    materialized, so reusing it does not repeat the requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_urls = (url for batch in batches for url in batch["url"].to_pylist())
        with ThreadPoolExecutor(endpoint.calls_per_task) as pool:
            for chunk in batched(partition_urls, _PAGES_PER_BATCH):
                pages = list(pool.map(endpoint.fetch, chunk))
                yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)

    n_tasks = n_tasks or urls.sparkSession.sparkContext.defaultParallelism
    distinct_urls = urls.select("url").dropna().distinct().repartition(n_tasks, "url")
    return materialize(distinct_urls.mapInArrow(fetch_partition, PAGE_COLUMNS))
