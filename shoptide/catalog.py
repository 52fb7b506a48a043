"""Registry of the jobs, rebuilds, reports and layers that can be run or read by name."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.dimensions import products, routing, rules, sku_changes, store
from shoptide.plans.feeds import attributes
from shoptide.plans.members import interactions, registrations
from shoptide.plans.models import risks
from shoptide.plans.quality import app_health, audits, intake
from shoptide.plans.reports import (
    baskets,
    conversion,
    customers,
    engagement,
    statuses,
    turnaround,
)
from shoptide.plans.reports import sales as sales_reports
from shoptide.plans.search import keywords, outcomes, word_cuts
from shoptide.plans.trade import (
    buyers,
    carts,
    coupons,
    line_versions,
    order_tracking,
    orders,
    payments,
    refunds,
    sales,
    stock,
)
from shoptide.plans.trade.chain import TRADE_CHAIN, trade_layer_totals
from shoptide.plans.traffic import (
    backfill,
    bounces,
    identity,
    lateness,
    log_split,
    new_visitors,
    sessions,
    sketches,
    unique_visitors,
    windows,
)
from shoptide.plans.traffic.chain import TRAFFIC_CHAIN, traffic_layer_totals
from shoptide.streaming.tables import Table
from shoptide.streaming.warehouse import Job, Warehouse, get_stage_jobs

# Streaming jobs in dependency order. Each reads raw topics or layers written by earlier stages.
STAGES: tuple[tuple[Job, ...], ...] = (
    (
        log_split.start_log_split,
        routing.start_dimension_upserts,
        routing.start_live_routing,
        rules.start_current_rules,
        sku_changes.start_line_enrichment,
        intake.start_quarantine,
        intake.start_change_landing,
        carts.start_cart_additions,
        carts.start_click_match,
        orders.start_wide_orders,
        order_tracking.start_current_orders,
        order_tracking.start_lifecycles,
        order_tracking.start_overdue_alerts,
        line_versions.start_join_changelog,
        refunds.start_refund_requests,
        refunds.start_refund_payouts,
        coupons.start_collected_coupons,
        coupons.start_applied_coupons,
        coupons.start_spent_coupons,
        interactions.start_favourites,
        interactions.start_reviews,
        registrations.start_registrations,
        keywords.start_frequent_keywords,
        attributes.start_feed_parsing,
        attributes.start_feed_interval_join,
        attributes.start_feed_left_join,
    ),
    (
        unique_visitors.start_unique_visitors,
        bounces.start_bounces,
        keywords.start_keyword_window,
        word_cuts.start_cut_keyword_window,
        windows.start_key_page_window,
        windows.start_login_window,
        registrations.start_registration_window,
        carts.start_cart_user_window,
        orders.start_placed_lines,
        orders.start_cancelled_lines,
        payments.start_paid_lines,
        line_versions.start_version_hold,
        sales.start_province_window,
        sales.start_refund_window,
    ),
    (
        windows.start_traffic_window,
        buyers.start_order_user_window,
        buyers.start_payment_user_window,
        sales.start_sku_window,
        stock.start_stock_alerts,
    ),
)

JOBS = {job.__name__.removeprefix("start_"): job for stage in STAGES for job in stage}
CHAINS = {"traffic": TRAFFIC_CHAIN, "trade": TRADE_CHAIN, "all": STAGES}
CONTROL_TOTALS = {"traffic": traffic_layer_totals, "trade": trade_layer_totals}

# Batch jobs that refresh a warehouse table.
REBUILDS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dimension_tables": store.prepare_dimensions,
    "merged_skus": sku_changes.merge_sku_changes,
    "sku_history": sku_changes.rebuild_sku_history,
    "wide_skus": products.rebuild_wide_skus,
    "device_visits": new_visitors.rebuild_device_visits,
    "visitor_sketches": sketches.rebuild_visitor_sketches,
    "search_lexicon": word_cuts.rebuild_lexicon,
    "open_refunds": turnaround.rebuild_open_refunds,
    "traffic_summary": backfill.backfill_traffic,
}

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        sessions.visit_sessions,
        sessions.page_transitions,
        sessions.channel_daily_report,
        lateness.traffic_window_lateness,
        identity.visitor_identity_groups,
        sketches.approx_visitor_rollup,
        sketches.approx_dwell_quantiles,
        keywords.top_keywords_daily,
        word_cuts.keyword_dictionary_split,
        word_cuts.keyword_natural_segmentation,
        outcomes.search_conversion,
        engagement.keyword_source_counts,
        engagement.user_funnel_daily,
        engagement.sku_engagement_report,
        conversion.display_click_through,
        conversion.cart_abandonment_daily,
        conversion.order_outcomes_daily,
        customers.order_channel_attribution,
        customers.user_value_profile,
        baskets.cart_daily_snapshot,
        baskets.sku_bought_together,
        turnaround.refund_turnaround,
        stock.stock_count_drift,
        registrations.register_retention,
        sales_reports.province_daily_ranking,
        sales_reports.category_sales_rollup,
        sales_reports.trademark_trade_report,
        sales_reports.coupon_usage_report,
        sales_reports.activity_subsidy_report,
        statuses.status_transitions,
        store.dim_lookup_by_fields,
        audits.join_loss_audit,
        audits.lookup_miss_audit,
        audits.order_amount_reconciliation,
        app_health.app_version_health,
        risks.bounce_propensity_model,
        risks.order_cancel_risk_model,
    )
}

_LAYER_TABLES: tuple[Callable[[Warehouse], Table], ...] = (
    intake.quarantine_log,
    intake.landing_table,
    log_split.dirty_log,
    unique_visitors.unique_visitor_log,
    bounces.bounce_log,
    carts.cart_add_log,
    carts.click_match_table,
    carts.cart_user_table,
    orders.wide_log,
    orders.placed_table,
    orders.cancelled_table,
    payments.paid_table,
    refunds.refund_log,
    refunds.payout_log,
    turnaround.open_refund_table,
    stock.level_table,
    stock.alert_table,
    order_tracking.current_order_table,
    order_tracking.lifecycle_table,
    order_tracking.overdue_table,
    line_versions.changelog_table,
    line_versions.held_table,
    coupons.collected_log,
    coupons.applied_log,
    coupons.spent_log,
    interactions.favourite_log,
    interactions.review_log,
    registrations.registration_log,
    registrations.registration_table,
    attributes.feed_log,
    attributes.simultaneous_log,
    attributes.profile_table,
    keywords.keyword_table,
    keywords.counter_table,
    word_cuts.lexicon_table,
    word_cuts.cut_keyword_table,
    windows.traffic_table,
    windows.key_page_table,
    windows.login_table,
    sketches.visitor_sketch_table,
    buyers.order_user_table,
    buyers.payment_user_table,
    sales.province_table,
    sales.sku_table,
    sales.refund_table,
    rules.rule_table,
    routing.dirty_changes,
    routing.routed_log,
    products.wide_sku_table,
    sku_changes.merged_sku_table,
    sku_changes.sku_history_table,
    sku_changes.enriched_line_log,
    new_visitors.device_visit_table,
)


def layers(warehouse: Warehouse) -> dict[str, Table]:
    """Return the warehouse layers by name, even if not yet written. Excludes routed dimensions."""
    logs = [log_split.traffic_log(warehouse, output) for output in log_split.OUTPUTS]
    tables = [*logs, *(table_factory(warehouse) for table_factory in _LAYER_TABLES)]
    return {table.name: table for table in sorted(tables, key=lambda table: table.name)}


def resolve_stages(names: Iterable[str]) -> list[list[Job]]:
    """Resolve job and chain names to stages of jobs in dependency order."""
    requested_stages = [
        stage for name in names for stage in CHAINS.get(name) or [JOBS[name]]
    ]
    selected_jobs = {job for stage in requested_stages for job in get_stage_jobs(stage)}
    stages = [[job for job in stage if job in selected_jobs] for stage in STAGES]
    return [stage for stage in stages if stage]
