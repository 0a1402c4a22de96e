"""Test that streaming results are independent of micro-batch boundaries, restarts and replays."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.helpers import (
    TransactionHeader,
    Message,
    parse_ts,
    to_multiset,
    write_extracts,
    rows,
)
from tests.odd_rows import MALFORMED_PAYLOADS, EDGE_CASE_EXTRACTS
from tillworks.definitions import load_sql_definition
from tillworks.sources.tables import Table, read_table
from tillworks.sources.topics import FolderTopic
from tillworks.streaming import cities, landing, line_items, tills
from tillworks.streaming.compaction import (
    COMPACTED_RECORDS,
    CompactionError,
    compact_landing,
)
from tillworks.streaming.target import StreamTarget

STREAMED_EXTRACTS = (
    "topic_messages",
    "pos_transactions",
    "pos_lines",
    "transaction_changes",
)


def remove_last_checkpoint_commit(target):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(target, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def run_with_restart(spark, job, inbox, target):
    """Run the job on every other edge-case row, simulate a crash, then add the rest and restart."""
    first, second = (
        {name: EDGE_CASE_EXTRACTS[name][start::2] for name in STREAMED_EXTRACTS}
        for start in (0, 1)
    )
    write_extracts(
        inbox, api_responses=[], outlet_records=EDGE_CASE_EXTRACTS["outlet_records"]
    )
    job(spark, write_extracts(inbox, **first), target)
    remove_last_checkpoint_commit(target)
    return job(spark, write_extracts(inbox, **second), target)


@pytest.mark.parametrize(
    "job",
    [
        landing.parquet_stream_sink,
        landing.stream_dead_letter,
        landing.topic_stream_source,
        cities.stream_city_dedup,
        cities.stream_city_upsert,
        cities.stream_country_windows,
        tills.stream_outlet_totals,
        tills.stream_outlet_sessions,
        line_items.stream_line_items,
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, inbox, target, job):
    result = run_with_restart(spark, job, inbox, target)
    assert_matches_sql(
        result, inbox, load_sql_definition("tillworks.streaming", job.__name__)
    )


def test_change_merge_keeps_highest_version_regardless_of_arrival_order(
    spark, inbox, target
):
    changes = sorted(
        EDGE_CASE_EXTRACTS["transaction_changes"],
        key=lambda change: change.change_version,
    )
    latest_changes = {change.transaction_id: change for change in changes}.values()
    expected = [
        (*change[2:-1], change.change_version, change.op == "D")
        for change in latest_changes
    ]

    run_with_restart(spark, tills.stream_change_merge, inbox, target)
    stored = read_table(spark, target, "tracked_headers").drop("business_date", "month")
    assert rows(stored) == to_multiset(*expected)


def test_late_header_merges_two_sessions(spark, inbox, target):
    first = parse_ts("2024-01-31 23:45")
    between = parse_ts("2024-02-01 00:15")
    last = parse_ts("2024-02-01 00:45")
    write_extracts(
        inbox,
        pos_transactions=[
            TransactionHeader(1, sold_at=first),
            TransactionHeader(2, sold_at=last),
        ],
    )
    assert tills.stream_outlet_sessions(spark, inbox, target).count() == 2
    write_extracts(inbox, pos_transactions=[TransactionHeader(3, sold_at=between)])
    assert rows(tills.stream_outlet_sessions(spark, inbox, target)) == to_multiset(
        (1, first, last, 3, 3.0)
    )


def test_batch_stores_sessions_and_rewrites_only_affected_months(spark, inbox, target):
    def run_batch(*sales):
        headers = [
            TransactionHeader(txn_id, sold_at=parse_ts(time)) for txn_id, time in sales
        ]
        tills.stream_outlet_sessions(
            spark, write_extracts(inbox, pos_transactions=headers), target
        )
        return read_table(spark, target, "outlet_sessions")

    first = run_batch(
        (1, "2024-01-10"), (2, "2024-02-29 23:50"), (3, "2024-03-01 00:15")
    )
    january_files = {file for file in first.inputFiles() if "month=2024-01" in file}
    second = run_batch(
        (3, "2024-03-01 00:15"), (4, "2024-02-29 23:55"), (5, "2024-03-01 00:40")
    )
    assert rows(second, "last_sale", "n_transactions") == to_multiset(
        (parse_ts("2024-01-10"), 1), (parse_ts("2024-03-01 00:40"), 4)
    )
    assert january_files and january_files < set(second.inputFiles())


def test_outlet_totals_include_arbitrarily_late_headers(spark, inbox, target):
    recent = TransactionHeader(2, posted_at=parse_ts("2099-01-01"))
    write_extracts(inbox, outlet_records=[], pos_transactions=[recent])
    tills.stream_outlet_totals(spark, inbox, target)
    write_extracts(inbox, pos_transactions=[recent, *[TransactionHeader(3)] * 5000])
    assert rows(
        tills.stream_outlet_totals(spark, inbox, target), "n_transactions"
    ) == to_multiset((2,))


def test_city_upsert_rewrites_only_affected_buckets(spark, inbox, target):
    def run_batch(offsets):
        payloads = [
            f'{{"country":"PT","city":"{offset % 100}"}}'.encode() for offset in offsets
        ]
        messages = [
            Message(offset, msg_value=value) for offset, value in zip(offsets, payloads)
        ]
        cities.stream_city_upsert(
            spark, write_extracts(inbox, topic_messages=messages), target
        )
        return set(Table(spark, cities.LATEST_CITIES, target).folders())

    before = run_batch(range(100))
    after = run_batch([107])
    assert len(before) > 20 and len(before - after) == 1


def test_dead_letters_preserve_raw_bytes(spark, inbox, target):
    messages = [
        Message(offset, msg_value=value)
        for offset, value in enumerate(MALFORMED_PAYLOADS)
    ]
    landing.stream_dead_letter(
        spark, write_extracts(inbox, topic_messages=messages), target
    )
    dead_letters = spark.read.parquet(f"{target}/output").filter(
        "route = 'dead_letter'"
    )
    assert rows(dead_letters, "msg_offset", "msg_value") == to_multiset(
        *enumerate(MALFORMED_PAYLOADS)
    )


def test_topic_source_respects_starting_offsets(spark, inbox):
    write_extracts(
        inbox,
        topic_messages=[
            Message(n, partition) for n in (1, 2, 5) for partition in (0, 1)
        ],
    )
    progress = landing.topic_stream_source(spark, inbox, starting_offsets={0: 2})
    assert rows(progress, "msg_partition", "first_offset", "n_missing") == to_multiset(
        (0, 2, 2), (1, 1, 2)
    )


def test_running_stream_picks_up_new_files(spark, inbox, target):
    write_extracts(inbox, topic_messages=[Message(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            landing.topic_stream_source, spark, inbox, target, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_extracts(inbox, topic_messages=[Message(2)])
                query.processAllAvailable()
            finally:
                query.stop()
    assert rows(future.result(), "n_messages") == to_multiset((2,))


def land_in_batches(spark, inbox, target, messages):
    for batch_index in range(3):
        write_extracts(inbox, topic_messages=messages[batch_index::3])
    topic = FolderTopic(f"{inbox}/topic_messages.parquet", files_per_batch=1)
    return landing.land_records(topic, StreamTarget(spark, target))


def test_compaction_keeps_each_committed_row_exactly_once(spark, inbox, target):
    messages = EDGE_CASE_EXTRACTS["topic_messages"]
    land_in_batches(spark, inbox, target, messages[:200])
    output_dir = Path(target, "output")
    shutil.copy(
        next(output_dir.glob("*.parquet")),
        output_dir / "left-by-a-failed-batch.parquet",
    )
    assert set(rows(compact_landing(spark, target), "files_before", "files_after")) == {
        (3, 1)
    }

    landed = land_in_batches(spark, inbox, target, messages[200:])
    for _ in range(2):
        assert set(
            rows(compact_landing(spark, target), "files_before", "files_after")
        ) == {(6, 2)}
    compacted = read_table(spark, target, "compacted")
    assert compacted.columns == landed.columns == ["data"]
    assert rows(compacted) == rows(landed)
    last_commit = max(Path(target, "compacted", "_commits").glob("*.json"))
    assert ".parquet" not in last_commit.read_text()


def test_compaction_includes_files_older_than_high_water_mark(spark, inbox, target):
    messages = EDGE_CASE_EXTRACTS["topic_messages"]
    land_in_batches(spark, inbox, target, messages[:200])
    compact_landing(spark, target)
    land_in_batches(spark, inbox, target, messages[200:])
    table = Table(spark, COMPACTED_RECORDS, target)
    table.commit([], replacing=[], written_until=2**62)
    compact_landing(spark, target)
    assert rows(table.read()) == rows(spark.read.parquet(f"{target}/output"))


def test_compacted_files_with_missing_rows_are_not_published(
    spark, inbox, target, monkeypatch
):
    land_in_batches(spark, inbox, target, EDGE_CASE_EXTRACTS["topic_messages"])
    original_stage = Table.stage
    monkeypatch.setattr(
        Table, "stage", lambda table, df: original_stage(table, df.limit(1))
    )
    with pytest.raises(CompactionError):
        compact_landing(spark, target)
    with pytest.raises(FileNotFoundError):
        read_table(spark, target, "compacted")
