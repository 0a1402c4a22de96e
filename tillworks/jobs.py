"""Registry of jobs that can be run from the command line.

A job is a function that takes a Spark session and plain arguments, and returns a DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.catalog import duplicates, lineage
from tillworks.feed import audits, losses, producer, records
from tillworks.mining import communities, itemsets, partners
from tillworks.models import categories, forecasts, lapse, recommendations, segments
from tillworks.plans import (
    access,
    corrections,
    dimensions,
    erasure,
    header_load,
    masters,
    publishing,
    relational,
    reruns,
    tenants,
    trade,
    upkeep,
    warehouse_load,
)
from tillworks.quality import deliveries, extracts, receipts, sampling
from tillworks.reports import (
    availability,
    customers,
    estimates,
    growth,
    items,
    prices,
    sales,
)
from tillworks.sources import tables
from tillworks.streaming import cities, compaction, landing, line_items, tills

Job = Callable[..., DataFrame]

JOBS: dict[str, tuple[Job, ...]] = {
    "Warehouse": (
        warehouse_load.retail_warehouse_load,
        warehouse_load.all_tenants_load,
        warehouse_load.master_tables_load,
        reruns.run_tenant_job,
        access.query_warehouse,
        access.register_warehouse,
        upkeep.tidy_warehouse,
        tenants.tenant_lookup,
        tenants.tenant_scope,
        tenants.tenant_table_write,
    ),
    "Single tables": (
        masters.item_master,
        masters.outlet_master,
        masters.manufacturer_master,
        masters.organization_master,
        trade.transaction_master,
        trade.market_basket,
        trade.transaction_line_item,
        trade.outlets_by_date,
        trade.items_by_date,
        trade.transactions_by_date,
        tables.read_table,
        upkeep.tidy_table,
    ),
    "Keeping tables current": (
        header_load.load_headers,
        header_load.backfill_month,
        corrections.derive_changes,
        corrections.merge_changes,
        corrections.daily_series_refresh,
        dimensions.upsert_catalog,
        dimensions.item_history,
        dimensions.infer_members,
        erasure.store_card_history,
        erasure.erase_expired_cards,
    ),
    "Relational databases": (
        publishing.extract_table,
        publishing.publish_headers,
        publishing.publish_daily_totals,
        relational.publish_warehouse,
        relational.load_and_publish,
    ),
    "Feed": (
        producer.crawl_endpoint,
        producer.topic_publish,
        producer.json_encode,
        records.payload_decode,
        records.json_parse,
        records.json_results_explode,
        audits.feed_delivery_audit,
        audits.feed_schema_drift,
        audits.city_count_growth,
        audits.city_name_variants,
        losses.crawl_health,
        losses.topic_offset_gaps,
        losses.feed_gap_repair,
    ),
    "Streams": (
        landing.crawl_and_land,
        landing.stream_json_ingest,
        landing.parquet_stream_sink,
        landing.stream_dead_letter,
        landing.topic_stream_source,
        compaction.compact_landing,
        cities.stream_city_dedup,
        cities.stream_city_upsert,
        cities.stream_country_windows,
        tills.stream_outlet_totals,
        tills.stream_outlet_sessions,
        tills.stream_change_merge,
        line_items.stream_line_items,
    ),
    "Data quality": (
        extracts.constraint_check,
        extracts.source_profile,
        deliveries.validate_warehouse,
        deliveries.late_arrival_profile,
        deliveries.outlet_reporting_gaps,
        deliveries.daily_traffic_anomalies,
        receipts.line_quarantine,
        receipts.header_line_reconciliation,
        receipts.double_posted_baskets,
        sampling.qa_sample,
    ),
    "Catalog": (
        lineage.item_succession,
        lineage.item_barcode_groups,
        duplicates.near_duplicate_items,
    ),
    "Reports": (
        sales.sales_cube,
        sales.manufacturer_share,
        sales.top_items_per_outlet,
        sales.same_outlet_growth,
        sales.org_sales_rollup,
        sales.reorganization_effect,
        growth.sales_bridge,
        growth.price_index,
        items.item_abc_classes,
        items.item_rolling_sales,
        items.item_distribution,
        availability.stockout_alerts,
        prices.list_price_at_sale,
        prices.promotion_lift,
        prices.price_elasticity,
        customers.customer_rfm,
        customers.cohort_retention,
        customers.manufacturer_switching,
        customers.return_matching,
        estimates.approx_item_buyers,
        estimates.approx_basket_quantiles,
        estimates.approx_heavy_items,
    ),
    "Basket analysis": (
        itemsets.basket_itemsets,
        itemsets.basket_rules,
        partners.item_pair_affinity,
        communities.item_communities,
    ),
    "Models": (
        forecasts.outlet_traffic_forecast,
        forecasts.item_demand_forecast,
        segments.customer_segments,
        lapse.customer_lapse_risk,
        recommendations.item_recommendations,
        categories.item_category_fill,
    ),
}
