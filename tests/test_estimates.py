"""Tests that validate sketch estimates and samples against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest

from tests.helpers import (
    TransactionHeader,
    TransactionLine,
    parse_ts,
    to_multiset,
    write_extracts,
    rows,
)
from tests.odd_rows import HEADERS, LINES, EDGE_CASE_EXTRACTS
from tillworks.plans.warehouse_load import retail_warehouse_load
from tillworks.quality.sampling import qa_sample
from tillworks.reports import estimates
from tillworks.sources.extracts import Extracts


def generate_high_cardinality_receipts():
    """Generate enough single-line receipts to force every sketch to approximate."""
    rng = Random(8)
    days = [parse_ts("2024-01-10"), parse_ts("2024-02-10")]
    headers = [
        TransactionHeader(
            transaction_id, 1, 1, rng.randrange(30_000), rng.choice(days)
        )._replace(total_amount=Decimal(int(rng.expovariate(1e-4))) / 100)
        for transaction_id in range(10_000, 70_000)
    ]
    items = [1, 2, 3, 4, None]
    sampled_items = rng.choices(
        items, weights=[330, 2.6, 1.5, 0.6, 665], k=len(headers)
    )
    return headers, [
        TransactionLine(h.transaction_id, 1, item or h[0])
        for h, item in zip(headers, sampled_items)
    ]


CROWD_HEADERS, CROWD_LINES = generate_high_cardinality_receipts()


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    input_dir = write_extracts(tmp_path_factory.mktemp("crowded"), **EDGE_CASE_EXTRACTS)
    for batch in range(2):
        write_extracts(
            input_dir,
            pos_transactions=CROWD_HEADERS[batch::2],
            pos_lines=CROWD_LINES[batch::2],
        )
    return input_dir


def test_buyer_estimates_are_within_tolerance_and_line_counts_are_exact(
    spark, crowded_dir
):
    headers_by_id = {
        header.transaction_id: header for header in HEADERS + CROWD_HEADERS
    }
    buyers = defaultdict(list)
    for line in LINES + CROWD_LINES:
        header = headers_by_id.get(line.transaction_id, TransactionHeader(0))
        is_complete = None not in (
            line.item_id,
            line.quantity,
            header.customer_id,
            header.sold_at,
        )
        if is_complete and line.quantity > 0:
            for period in ("all", f"{header.sold_at:%Y-%m}"):
                buyers[line.item_id, period].append(header.customer_id)

    actual = estimates.approx_item_buyers(spark, crowded_dir).collect()
    assert to_multiset(*[row[:3] for row in actual]) == to_multiset(
        *[(*key, len(buyers[key])) for key in buyers]
    )
    for item_id, period, _, n_buyers in actual:
        exact_count = len(set(buyers[item_id, period]))
        assert abs(n_buyers - exact_count) <= 0.03 * exact_count


def test_incremental_sketches_do_not_double_count_repeat_buyers_or_reruns(
    spark, tmp_path, target
):
    for batch, customer_ids in enumerate([(7, 8), (8, 9)]):
        headers = [
            TransactionHeader(10 * batch + customer_id, customer_id=customer_id)
            for customer_id in customer_ids
        ]
        lines = [TransactionLine(header.transaction_id) for header in headers]
        input_dir = write_extracts(
            tmp_path / str(batch), pos_transactions=headers, pos_lines=lines
        )
        estimates.approx_item_buyers(spark, input_dir, target, extend=True)
    result_df = estimates.approx_item_buyers(
        spark, f"{tmp_path}/0", target, extend=True
    )
    assert rows(result_df) == to_multiset((1, "2024-01", 4, 3), (1, "all", 4, 3))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, crowded_dir):
    amounts = defaultdict(list)
    for header in HEADERS + CROWD_HEADERS:
        if header.sold_at and header.total_amount is not None:
            month = header.sold_at.date().replace(day=1)
            amounts[header.retail_id, month].append(float(header.total_amount))

    actual = estimates.approx_basket_quantiles(spark, crowded_dir).collect()
    assert to_multiset(*[row[:3] for row in actual]) == to_multiset(
        *[(*key, len(amounts[key])) for key in amounts]
    )
    for row in actual:
        values = sorted(amounts[row.retail_id, row.month])
        tolerance = 0.001 * len(values) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_items_and_no_rare_items(spark, crowded_dir):
    counts = Counter(
        line.item_id for line in EDGE_CASE_EXTRACTS["pos_lines"] + CROWD_LINES
    )
    del counts[None]
    n = counts.total()

    actual = estimates.approx_heavy_items(spark, crowded_dir).collect()
    assert {row.item_id for row in actual} >= {
        item for item in counts if counts[item] >= 0.002 * n
    }
    for item_id, est_rows, total_rows in actual:
        assert counts[item_id] >= 0.001 * n
        assert abs(est_rows - counts[item_id]) <= 0.0005 * n + 1
        assert total_rows == n


def test_sample_takes_exact_fraction_per_retailer_with_all_lines(
    spark, odd_dir, target
):
    sample = qa_sample(spark, odd_dir, target).collect()
    sizes = Counter(header.retail_id for header in HEADERS)
    assert Counter(row.retail_id for row in sample) == {
        r: math.ceil(sizes[r] / 10) for r in sizes
    }

    n_lines = Counter({row.transaction_id: row.n_lines for row in sample})
    lines = [line for line in LINES if line.transaction_id in n_lines]
    assert rows(Extracts(spark, target)["pos_lines"]) == to_multiset(*lines)
    assert n_lines == Counter(line.transaction_id for line in lines)

    row_counts = dict(
        retail_warehouse_load(spark, target).select("table_name", "n_rows").collect()
    )
    assert row_counts["transaction_line_item"] == sum(
        row.n_lines for row in sample if row.retail_id == 1
    )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir, inbox):
    reordered_dir = write_extracts(
        inbox, pos_transactions=HEADERS[::-1], pos_lines=LINES[::-1]
    )
    sample = rows(qa_sample(spark, odd_dir, fraction=0.5))
    assert rows(qa_sample(spark, reordered_dir, fraction=0.5)) == sample
    assert rows(qa_sample(spark, odd_dir, fraction=0.5, seed=1)) != sample


def test_sample_is_unbiased_across_months(spark, crowded_dir):
    sample_counts = rows(qa_sample(spark, crowded_dir), "business_date")
    for sold_at, n in Counter(header.sold_at for header in CROWD_HEADERS).items():
        assert abs(sample_counts[sold_at.date(),] - n / 10) <= 2 * math.sqrt(n)
