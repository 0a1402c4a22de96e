"""Tests for feed fetching, publishing and encoding. The token and URLs are dummy values."""

import json
from collections import Counter
from contextlib import suppress
from decimal import Decimal
from functools import partial
from io import BytesIO
from urllib.error import HTTPError

from tests.helpers import (
    TransactionHeader,
    Message,
    parse_ts,
    to_multiset,
    write_extracts,
    create_df,
    rows,
)
from tests.odd_rows import HEADERS, EDGE_CASE_EXTRACTS
from tillworks.feed import losses, producer
from tillworks.sources import rest
from tillworks.sources.extracts import Extracts
from tillworks.sources.rest import Endpoint, fetch_pages
from tillworks.sources.topics import KafkaTopic, normalize_kafka_records, open_topic
from tillworks.streaming.landing import crawl_and_land

TOKEN = "made-up-token"


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True)


def test_published_messages_match_fetched_json_elements(spark, odd_dir):
    expected = Counter()
    for *_, body in EDGE_CASE_EXTRACTS["api_responses"]:
        with suppress(TypeError, ValueError):
            for element in json.loads(body)["results"]:
                names = ",".join(sorted(element)) if isinstance(element, dict) else None
                expected["test", to_canonical_json(element), names] += 1

    messages = producer.topic_publish(spark, odd_dir).collect()
    actual = [
        (topic, to_canonical_json(json.loads(value)), names)
        for topic, value, names in messages
    ]
    assert Counter(actual) == expected


def test_header_encoding_preserves_nulls_and_precision(spark, odd_dir):
    decoded = []
    for row in producer.json_encode(spark, odd_dir).collect():
        fields = json.loads(row.value, parse_float=Decimal)
        timestamps = {
            name: fields[name] and parse_ts(fields[name])
            for name in ("sold_at", "posted_at")
        }
        header = TransactionHeader(**fields | timestamps)
        assert row.n_fields == len(fields) == 8
        assert row.total_amount == (header.total_amount and float(header.total_amount))
        for name in ("transaction_id", "customer_id", "sold_at", "status", "posted_at"):
            assert row[name] == getattr(header, name)
        decoded.append(header)
    assert to_multiset(*decoded) == to_multiset(*HEADERS)


def test_feed_gap_repair_is_idempotent(spark, inbox, target):
    delivered = '{"city":"Alta"}'
    missing = '{"city":"Bor","note":null}'
    body = f'{{"results": [{delivered}, {missing}, {missing}]}}'
    responses = [(1, "https://feed.example", parse_ts("2024-01-01"), 200, body)]
    messages = [Message(1, msg_value=delivered.encode())]
    write_extracts(inbox, api_responses=responses, topic_messages=messages)

    for log_dir in (target, inbox):
        assert rows(
            losses.feed_gap_repair(spark, inbox, log_dir), "city"
        ) == to_multiset(("Bor",))
        assert losses.feed_gap_repair(spark, inbox, log_dir).isEmpty()
    values = rows(
        open_topic(inbox, "test").read(spark),
        "msg_partition",
        "msg_offset",
        "msg_value",
    )
    assert values == to_multiset((0, 1, delivered.encode()), (0, 2, missing.encode()))


def test_failed_request_does_not_abort_other_requests(spark):
    def fake_transport(url, headers):
        if url == "silent":
            raise TimeoutError(str(headers))
        expected_headers = {
            "Accept": "application/json",
            "Authorization": f"Bearer {TOKEN}",
            "X-Team": "a",
        }
        return (
            (200, url) if headers == expected_headers and url != "gone" else (404, "no")
        )

    urls_df = create_df(
        spark, "url STRING", [("one",), ("one",), ("silent",), ("gone",), (None,)]
    )
    pages_df = fetch_pages(
        urls_df, Endpoint(TOKEN, {"X-Team": "a"}, fake_transport, backoff_seconds=0)
    )
    assert rows(pages_df, "url", "http_status", "body") == to_multiset(
        ("one", 200, "one"), ("silent", None, None), ("gone", 404, "no")
    )


def test_retries_only_transient_failures():
    responses = iter(
        [(429, ""), (503, ""), (200, "ok"), (404, "no"), *[(500, "down")] * 3]
    )
    endpoint = Endpoint(TOKEN, transport=lambda *_: next(responses), backoff_seconds=0)
    assert [endpoint.fetch("page")["body"] for _ in range(3)] == ["ok", "no", "down"]
    assert TOKEN not in repr(endpoint)


def test_http_errors_are_returned_and_token_is_not_forwarded_on_redirect(monkeypatch):
    def raise_forbidden(request, timeout):
        assert request.unredirected_hdrs["Authorization"] == f"Bearer {TOKEN}"
        assert timeout and not request.headers
        raise HTTPError(request.full_url, 403, "Forbidden", {}, BytesIO(b"no \xff"))

    monkeypatch.setattr(rest, "urlopen", raise_forbidden)
    endpoint = Endpoint(TOKEN, attempts=1)
    page = endpoint.fetch("https://feed.example/cities")
    assert (page["http_status"], page["body"]) == (403, "no \ufffd")
    assert endpoint.fetch("file:///etc/hostname")["body"] is None


def test_crawl_stores_and_publishes_responses(spark, tmp_path, target, monkeypatch):
    def fake_transport(url, headers):
        return 200, json.dumps(
            {"results": [url, headers["Authorization"].endswith(TOKEN)]}
        )

    monkeypatch.setattr(
        producer, "Endpoint", partial(Endpoint, transport=fake_transport)
    )
    (tmp_path / "urls").write_text("one\n\n one \n")
    (tmp_path / "token").write_text(f"{TOKEN}\n")
    for _ in range(2):
        report_df = producer.crawl_endpoint(
            spark, f"{tmp_path}/urls", f"{tmp_path}/token", target
        )
    assert rows(report_df) == to_multiset(("one", 200, 26, 2))
    extracts = Extracts(spark, target)
    assert rows(extracts["api_responses"], "response_id", "url") == to_multiset(
        (1, "one"), (2, "one")
    )
    assert rows(extracts["topic_messages"], "msg_value") == {
        (b'"one"',): 2,
        (b"true",): 2,
    }


def test_crawl_and_land_end_to_end(spark, tmp_path, target, monkeypatch, caplog):
    def fake_transport(url, headers):
        body = json.dumps({"results": [{"city": url, "country": headers["X-Country"]}]})
        return (404, None) if url == "gone" else (200, body)

    monkeypatch.setattr(
        producer, "Endpoint", partial(Endpoint, transport=fake_transport)
    )
    (tmp_path / "token").write_text(TOKEN)
    for run, urls in enumerate(["one\ngone", "one\ntwo"]):
        (tmp_path / f"urls{run}").write_text(urls)
        files = f"{tmp_path}/urls{run}", f"{tmp_path}/token"
        landed_df = crawl_and_land(spark, *files, target, headers=["X-Country: PT"])
    assert rows(landed_df, "city", "country") == to_multiset(
        ("one", "PT"), ("one", "PT"), ("two", "PT")
    )
    assert "1 calls failed" in caplog.text and TOKEN not in caplog.text


def test_kafka_options(spark):
    topic = KafkaTopic(
        "broker.example:9092", "cities", {"kafka.sasl.jaas.config": TOKEN}
    )
    session = spark.newSession()
    session.conf.set("spark.tillworks.topic.kafka.security.protocol", "SASL_SSL")
    assert topic.reader_options(session) == {
        "subscribe": "cities",
        "startingOffsets": "earliest",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": TOKEN,
    }
    offsets = topic.reader_options(spark, {0: 7})["startingOffsets"]
    assert json.loads(offsets) == {"cities": {"0": 7}}
    assert TOKEN not in repr(topic)


def test_kafka_records_are_normalized_to_message_schema(spark):
    records_df = spark.sql(
        """SELECT 'test' AS topic, 3 AS partition, 9L AS offset, CAST('{}' AS BINARY) AS value,
                  TIMESTAMP '2024-01-10 13:00:00+01:00' AS timestamp"""
    )
    assert rows(normalize_kafka_records(records_df), *Message._fields) == to_multiset(
        Message(9, 3, msg_value=b"{}")
    )
