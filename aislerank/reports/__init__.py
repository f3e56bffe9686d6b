"""Reports on scores, segments, sales and input data quality."""

from aislerank.reports.journeys import gateway_categories, segment_return_rates
from aislerank.reports.movement import (
    dropped_customers,
    frozen_cut_drift,
    sales_by_segment_asof,
    segment_backtest,
    segment_migration,
)
from aislerank.reports.quality import (
    fanout_audit,
    hierarchy_conflicts,
    input_quality_report,
    sales_arrival_delays,
    scope_funnel,
)
from aislerank.reports.reach import category_reach_approx
from aislerank.reports.revenue import (
    category_sales_rollup,
    outlier_accounts,
    value_concentration,
)
from aislerank.reports.rhythm import (
    active_customers_daily,
    cohort_retention,
    overdue_customers,
    repurchase_intervals,
    second_purchase_survival,
)
from aislerank.reports.scores import (
    product_levels,
    rfm_cuts_approx,
    rfm_cuts_hier,
    rfm_cuts_l1,
    rfm_labels_approx,
    rfm_labels_hier,
    rfm_labels_l1,
    rfm_scores_cleaned,
    rfm_values_hier,
    rfm_values_l1,
    rfm_values_rollup,
    sales_scope,
)
from aislerank.reports.segments import (
    category_vs_whole_base,
    high_value_overlap,
    leaf_segment_fallback,
    next_label_gap,
    segment_summary,
    segment_top_items,
)
from aislerank.reports.tuning import recency_scheme_comparison, window_sensitivity

__all__ = [
    "active_customers_daily",
    "category_reach_approx",
    "category_sales_rollup",
    "category_vs_whole_base",
    "cohort_retention",
    "dropped_customers",
    "fanout_audit",
    "frozen_cut_drift",
    "gateway_categories",
    "hierarchy_conflicts",
    "high_value_overlap",
    "input_quality_report",
    "leaf_segment_fallback",
    "next_label_gap",
    "outlier_accounts",
    "overdue_customers",
    "product_levels",
    "recency_scheme_comparison",
    "repurchase_intervals",
    "rfm_cuts_approx",
    "rfm_cuts_hier",
    "rfm_cuts_l1",
    "rfm_labels_approx",
    "rfm_labels_hier",
    "rfm_labels_l1",
    "rfm_scores_cleaned",
    "rfm_values_hier",
    "rfm_values_l1",
    "rfm_values_rollup",
    "sales_arrival_delays",
    "sales_by_segment_asof",
    "sales_scope",
    "scope_funnel",
    "second_purchase_survival",
    "segment_backtest",
    "segment_migration",
    "segment_return_rates",
    "segment_summary",
    "segment_top_items",
    "value_concentration",
    "window_sensitivity",
]
