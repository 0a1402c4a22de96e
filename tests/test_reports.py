"""Test reports on boundary cases small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest

from tests.helpers import (
    TransactionHeader,
    ItemRecord,
    TransactionLine,
    Message,
    parse_ts,
    to_multiset,
    write_extracts,
    rows,
)
from tillworks.feed.audits import city_name_variants
from tillworks.functions.dates import month_start
from tillworks.plans.trade import items_by_date
from tillworks.quality.receipts import double_posted_baskets
from tillworks.reports.availability import stockout_alerts
from tillworks.reports.customers import return_matching
from tillworks.reports.growth import price_index, sales_bridge

NOON = parse_ts("2024-01-10 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def two_months(inbox):
    """Write extracts for two months of sales.

    Item 1 rises in price and sells fewer units, 2 is unchanged, 3 is discontinued and 4 is new.
    """
    sales = {
        1: [(1, 10, 1), (2, 10, 1), (3, 1, 7)],
        2: [(1, 5, 2), (2, 10, 1), (4, 1, 3)],
    }
    headers = [
        TransactionHeader(month, sold_at=NOON.replace(month=month)) for month in sales
    ]
    lines = [
        TransactionLine(month, item, item, units, Decimal(price))
        for month in sales
        for item, units, price in sales[month]
    ]
    items = [ItemRecord(item, item, category="dairy") for item in range(1, 5)]
    return write_extracts(
        inbox, pos_transactions=headers, pos_lines=lines, item_records=items
    )


def test_sales_bridge_decomposes_month_over_month_change(spark, two_months):
    february = (1, date(2024, 2, 1))
    assert rows(sales_bridge(spark, two_months)) == to_multiset(
        (*february, 27, 5, -5, 3, -7, 0, 23)
    )
    write_extracts(
        two_months,
        pos_lines=[
            TransactionLine(1, 8, item_id=None),
            TransactionLine(2, 9, quantity=-3),
        ],
    )
    assert rows(sales_bridge(spark, two_months)) == to_multiset(
        (*february, 28, 5, -5, 3, -7, -4, 20)
    )


def test_sales_bridge_reconciles_with_daily_sales_to_the_cent(spark, small_dir):
    daily_sales = items_by_date(spark, small_dir).withColumn(
        "month", month_start("business_date")
    )
    monthly_sales = daily_sales.groupBy("retail_id", "month").sum("net_sales")
    joined = (
        sales_bridge(spark, small_dir)
        .join(monthly_sales, ["retail_id", "month"])
        .collect()
    )
    assert joined
    for _, _, *components, sales, net_sales in joined:
        assert round(sum(components), 2) == sales == round(net_sales, 2)


def test_price_index_is_geometric_mean_of_laspeyres_and_paasche(spark, two_months):
    (february,) = price_index(spark, two_months).collect()
    assert february.n_items == 2
    assert february.price_index == pytest.approx(100 * (30 / 20 * 20 / 15) ** 0.5)


def test_sales_gap_is_stockout_only_while_outlet_is_open(spark, inbox):
    # Ten receipts a day, all with item 1 except on days 5-7. The outlet is closed on days 10-29.
    ids, headers, lines = count(), [], []
    for day in [*range(10), *range(30, 35)]:
        for _ in range(10):
            headers.append(TransactionHeader(next(ids), sold_at=NOON + timedelta(day)))
            lines.append(
                TransactionLine(
                    headers[-1].transaction_id, item_id=2 if 5 <= day <= 7 else 1
                )
            )
    alerts = stockout_alerts(
        spark, write_extracts(inbox, pos_transactions=headers, pos_lines=lines)
    )
    assert rows(alerts) == to_multiset(
        (1, 1, date(2024, 1, 14), date(2024, 1, 18), False, 30, 24.0),
        (1, 2, date(2024, 1, 17), None, True, 70, 21.0),
    )


def test_return_matching_excludes_own_receipt_and_looks_back_exactly_thirty_days(
    spark, inbox
):
    cutoff = NOON - timedelta(hours=720)
    times = {
        1: cutoff - ONE_MICROSECOND,
        2: cutoff,
        3: NOON,
        4: NOON,
        5: NOON + ONE_MICROSECOND,
    }
    receipts_by_item = {10: [1], 20: [2, 3], 30: [2, 3, 4], 40: [3, 5]}
    headers = [
        TransactionHeader(txn_id, customer_id=7, sold_at=time)
        for txn_id, time in times.items()
    ]
    lines = [
        TransactionLine(txn_id, item, item)
        for item in receipts_by_item
        for txn_id in receipts_by_item[item]
    ]
    lines += [TransactionLine(3, -item, item, quantity=-1) for item in receipts_by_item]

    matches = return_matching(
        spark, write_extracts(inbox, pos_transactions=headers, pos_lines=lines)
    )
    assert rows(matches, "item_id", "purchase_id", "days_held") == to_multiset(
        (10, None, None), (20, 2, 30), (30, 4, 0), (40, None, None)
    )


def test_basket_is_duplicate_within_two_minutes_of_previous_match(spark, inbox):
    max_gap = timedelta(seconds=120)
    times = [
        NOON,
        NOON,
        NOON + max_gap,
        NOON + 2 * max_gap,
        NOON + 3 * max_gap + ONE_MICROSECOND,
    ]
    headers = [
        TransactionHeader(txn_id, sold_at=time) for txn_id, time in enumerate(times)
    ]
    write_extracts(
        inbox,
        pos_transactions=headers,
        pos_lines=map(TransactionLine, range(len(times))),
    )
    duplicates = double_posted_baskets(spark, inbox)
    assert rows(duplicates, "transaction_id", "previous_id") == to_multiset(
        (1, 0), (2, 1), (3, 2)
    )


def test_city_name_variants_are_merged_only_within_a_country(spark, inbox):
    canonical = "S\xe9 Alta"
    decomposed = "Se\N{COMBINING ACUTE ACCENT} Alta"
    names = [
        ("ES", "se alta"),
        *[("PT", city) for city in (canonical, canonical, decomposed, " SE  ALTA")],
    ]
    payloads = [
        f'{{"country":"{country}","city":"{city}"}}'.encode() for country, city in names
    ]
    write_extracts(
        inbox,
        topic_messages=[
            Message(n, msg_value=value) for n, value in enumerate(payloads)
        ],
    )
    assert rows(city_name_variants(spark, inbox)) == to_multiset(
        ("PT", decomposed, canonical, 1), ("PT", " SE  ALTA", canonical, 1)
    )
