"""Models trained on sales data: forecasting, propensity, clustering and nearest neighbours."""

from aislerank.models.alive import customer_alive_model
from aislerank.models.bands import learned_recency_bands
from aislerank.models.clusters import rfm_clusters
from aislerank.models.lookalikes import lookalike_audience
from aislerank.models.next_period import (
    future_spend_model,
    repurchase_outlook,
    repurchase_propensity,
)
from aislerank.models.recommendations import category_recommendations
from aislerank.models.transitions import segment_forecast, segment_lifetime_value
from aislerank.models.uplift import campaign_uplift_model

__all__ = [
    "campaign_uplift_model",
    "category_recommendations",
    "customer_alive_model",
    "future_spend_model",
    "learned_recency_bands",
    "lookalike_audience",
    "repurchase_outlook",
    "repurchase_propensity",
    "rfm_clusters",
    "segment_forecast",
    "segment_lifetime_value",
]
