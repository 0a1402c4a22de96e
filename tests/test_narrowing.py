"""Jobs scoped to one retailer or a few days filter out most unneeded lines before the shuffle."""

import pytest

from tests.helpers import (
    TransactionHeader,
    TransactionLine,
    parse_ts,
    write_extracts,
    rows,
)
from tests.odd_rows import EDGE_CASE_EXTRACTS
from tillworks.plans import receipts
from tillworks.plans.warehouse_load import retail_warehouse_load
from tillworks.streaming.line_items import stream_line_items

N_RECEIPTS = 10_000


@pytest.fixture
def crowded(inbox):
    """Write single-line receipts, with 1% assigned to retailer 1 and 1% to each outlet."""
    headers = [
        TransactionHeader(n, 3 if n % 100 else 1, outlet_id=n % 100)
        for n in range(N_RECEIPTS)
    ]
    pos_extracts = {
        "pos_transactions": headers,
        "pos_lines": [*map(TransactionLine, range(N_RECEIPTS))],
    }
    return write_extracts(
        inbox, **EDGE_CASE_EXTRACTS | pos_extracts | {"transaction_changes": []}
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input line count of each shuffle by receipt."""
    counts = []
    deduplicate = receipts.drop_copies_by_group

    def spy_deduplicate(lines_df, *keys):
        counts.append(lines_df.count())
        return deduplicate(lines_df, *keys)

    monkeypatch.setattr(receipts, "drop_copies_by_group", spy_deduplicate)
    return counts


def test_initial_and_incremental_loads_limit_shuffle_despite_old_transaction_id(
    spark, crowded, target, shuffled
):
    march = {"posted_at": parse_ts("2024-03-01")}
    april = {"posted_at": parse_ts("2024-04-01")}
    write_extracts(
        crowded,
        pos_transactions=[TransactionHeader(N_RECEIPTS, **march)],
        pos_lines=[TransactionLine(-1, **march)],
    )
    retail_warehouse_load(spark, crowded, target)
    write_extracts(
        crowded,
        pos_lines=[
            TransactionLine(0, 2, **april),
            TransactionLine(N_RECEIPTS, **april),
        ],
    )
    row_counts = rows(
        retail_warehouse_load(spark, crowded, target), "table_name", "n_rows"
    )
    assert ("transaction_line_item", 102) in row_counts
    assert shuffled == pytest.approx([100, 3], abs=2)


def test_streamed_lines_are_deduplicated_in_shuffle_by_receipt(
    spark, crowded, shuffled
):
    write_extracts(crowded, pos_lines=[TransactionLine(0)])
    assert stream_line_items(spark, crowded).count() == N_RECEIPTS
    assert shuffled == [N_RECEIPTS + 1]
