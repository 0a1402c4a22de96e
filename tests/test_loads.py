"""Tests for single-table loads: incremental appends, backfills, upserts and inferred members."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.helpers import (
    TransactionHeader,
    ItemRecord,
    TransactionLine,
    parse_ts,
    to_multiset,
    write_extracts,
    create_df,
    rows,
)
from tests.odd_rows import EDGE_CASE_EXTRACTS
from tillworks.plans import dimensions, masters
from tillworks.plans.header_load import HeaderArchive, backfill_month, load_headers
from tillworks.sources.tables import Table, filter_folders_by_partition, read_table

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
WATERMARK = parse_ts("2024-03-10 12:00")


def test_initial_load_overwrites_rows_from_incomplete_run(
    spark, inbox, target, monkeypatch
):
    stale_df = create_df(
        spark,
        "pos_transactions",
        [TransactionHeader(8), TransactionHeader(9, retail_id=2)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(HeaderArchive, "advance_marks", lambda *_: None)
        HeaderArchive(spark, target).load(stale_df)

    write_extracts(
        inbox,
        pos_transactions=[TransactionHeader(1, sold_at=WATERMARK)] * 2
        + [TransactionHeader(2, sold_at=None)],
    )
    assert rows(load_headers(spark, inbox, target)) == to_multiset(
        (1, MARCH, 1, 1.0, WATERMARK), (1, None, 1, 1.0, WATERMARK)
    )


def test_incremental_load_applies_lookback_to_each_retailer_watermark(
    spark, inbox, target, monkeypatch
):
    load_headers(
        spark,
        write_extracts(
            inbox, pos_transactions=[TransactionHeader(1, sold_at=WATERMARK)]
        ),
        target,
        1,
    )
    late_headers = [
        TransactionHeader(2, sold_at=parse_ts("2024-03-07 12:00")),
        TransactionHeader(3, sold_at=parse_ts("2024-03-07 11:59:59.999999")),
        TransactionHeader(4, sold_at=None),
        TransactionHeader(5, retail_id=2, sold_at=None),
        TransactionHeader(6, sold_at=parse_ts("2024-06-01")),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(HeaderArchive, "advance_marks", lambda *_: None)
        load_headers(
            spark, write_extracts(inbox, pos_transactions=late_headers), target, 2
        )
    summary_df = load_headers(spark, inbox, target, 3)

    stored_df = read_table(spark, target, "loaded_headers")
    assert rows(stored_df, "transaction_id", "loaded_in_run") == to_multiset(
        (1, 1), (2, 2), (5, 2), (6, 2)
    )
    assert set(rows(summary_df, "retail_id", "high_water_mark")) == {
        (1, parse_ts("2024-06-01")),
        (2, None),
    }


def test_load_fails_on_corrupt_watermark_table(spark, inbox, target):
    commits_dir = Path(target, "high_water_marks", "_commits")
    commits_dir.mkdir(parents=True)
    # Deliberately corrupted for the test.
    (commits_dir / "0000000001.json").write_text("{")
    with pytest.raises(ValueError):
        load_headers(
            spark,
            write_extracts(inbox, pos_transactions=[TransactionHeader(1)]),
            target,
        )
    assert not HeaderArchive(spark, target).headers.exists()


def test_backfill_overwrites_only_target_month_partition(spark, inbox, target):
    write_extracts(
        inbox,
        pos_transactions=[
            TransactionHeader(1),
            TransactionHeader(2, sold_at=WATERMARK),
        ],
    )
    load_headers(spark, inbox, target)
    headers_table = HeaderArchive(spark, target).headers
    january_folders = filter_folders_by_partition(
        headers_table.folders(), [{"month": JANUARY}]
    )
    timestamps = [
        "2024-01-05",
        "2024-03-01",
        "2024-03-31 23:59:59.999999",
        "2024-04-01",
    ]
    write_extracts(
        inbox,
        pos_transactions=[
            TransactionHeader(10 + n, sold_at=parse_ts(t))
            for n, t in enumerate(timestamps)
        ],
    )

    report_df = backfill_month(spark, inbox, target, date(2024, 3, 15))
    assert rows(report_df) == to_multiset(
        (1, JANUARY, 1, 1, 1.0), (1, MARCH, 1, 3, 3.0)
    )
    assert (
        filter_folders_by_partition(headers_table.folders(), [{"month": JANUARY}])
        == january_folders
    )


def test_catalog_upsert_ignores_stale_records(spark, tmp_path, target):
    batches = {
        1: [ItemRecord(5, 1, "new", list_price=Decimal(2)), ItemRecord(6, 2, "first")],
        2: [ItemRecord(4, 1, "old"), ItemRecord(7, 2, None), ItemRecord(1, 3, "late")],
    }
    for batch_id in (1, 2, 1):
        input_dir = write_extracts(
            tmp_path / str(batch_id), item_records=batches[batch_id]
        )
        catalog_df = dimensions.upsert_catalog(spark, input_dir, target, batch_id)
    assert rows(
        catalog_df, "item_id", "item_name", "first_delivery", "last_delivery"
    ) == to_multiset((1, "new", 1, 1), (2, None, 1, 2), (3, "late", 2, 2))


def test_infer_members_is_idempotent(spark, inbox, target):
    pos_extracts = {
        "pos_transactions": [
            TransactionHeader(1),
            TransactionHeader(2, outlet_id=70),
            TransactionHeader(3, 3, outlet_id=70),
        ],
        "pos_lines": [
            TransactionLine(1),
            TransactionLine(1, 2, None),
            *[TransactionLine(9, item_id=700)] * 2,
        ],
    }
    write_extracts(inbox, **EDGE_CASE_EXTRACTS | pos_extracts)
    initial_item_count = masters.item_master(spark, inbox, target).count()
    masters.outlet_master(spark, inbox, target)
    for _ in range(2):
        members_df = dimensions.infer_members(spark, inbox, target)
    assert rows(members_df, "master", "member_id", "n_rows") == to_multiset(
        ("item", 700, 1), ("outlet", 70, 2)
    )
    assert read_table(spark, target, "item_master").count() == initial_item_count + 1
