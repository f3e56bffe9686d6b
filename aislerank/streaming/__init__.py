"""Structured Streaming jobs that update results incrementally as data arrives."""

from aislerank.streaming.conversions import stream_campaign_conversions
from aislerank.streaming.ingest import stream_sales_ingest
from aislerank.streaming.segments import stream_segment_refresh
from aislerank.streaming.totals import stream_category_daily, stream_rfm_values
from aislerank.streaming.triggers import stream_lapse_alerts, stream_spend_upgrades

__all__ = [
    "stream_campaign_conversions",
    "stream_category_daily",
    "stream_lapse_alerts",
    "stream_rfm_values",
    "stream_sales_ingest",
    "stream_segment_refresh",
    "stream_spend_upgrades",
]
