"""Erasure of expired cards preserves all sales, recovers from failures and survives a reload."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    TransactionChange,
    TransactionHeader,
    parse_ts,
    to_multiset,
    write_extracts,
    rows,
)
from tillworks.plans.erasure import erase_expired_cards, store_card_history
from tillworks.plans.upkeep import tidy_table
from tillworks.sources.tables import Table

CUTOFF = date(2024, 5, 1)


def test_interrupted_erasure_completes_on_retry_and_survives_reload(
    spark, inbox, target, monkeypatch
):
    # Card 7 has expired. Card 8 was last used in a change record exactly at the cutoff.
    headers = [
        TransactionHeader(1, customer_id=7),
        TransactionHeader(2, customer_id=8),
        TransactionHeader(3),
    ]
    changes = [
        TransactionChange(
            11, "U", 1, customer_id=7, changed_at=parse_ts("2024-04-30 23:59:59.999999")
        ),
        TransactionChange(12, "U", 2, customer_id=8, changed_at=parse_ts("2024-05-01")),
    ]
    write_extracts(inbox, pos_transactions=headers * 2, transaction_changes=changes)
    store_card_history(spark, inbox, target)
    original_commit = Table.commit

    def fail_change_log_commit(table, *args):
        if table.spec.name == "transaction_changes":
            raise OSError("storage is gone")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", fail_change_log_commit)
        erase_expired_cards(spark, target, CUTOFF)
    erase_expired_cards(spark, target, CUTOFF)
    reloaded_df = store_card_history(spark, inbox, target)
    assert rows(reloaded_df, "row_id", "customer_id", "erased") == to_multiset(
        (1, None, True),
        (2, 8, False),
        (3, None, False),
        (11, None, True),
        (12, 8, False),
    )

    def contains_expired_card(file):
        return 7 in pq.ParquetFile(file).read()["customer_id"].to_pylist()

    expired_card_dirs = {
        str(file.parent)
        for file in Path(target).rglob("*.parquet")
        if contains_expired_card(file)
    }
    cleanup_reports = [
        tidy_table(spark, target, name)
        for name in ("pos_transactions", "transaction_changes")
    ]
    assert expired_card_dirs <= {
        row.unused_folder
        for report_df in cleanup_reports
        for row in report_df.collect()
    }
