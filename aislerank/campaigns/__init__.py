"""Audience selection and performance measurement for category campaigns."""

from aislerank.campaigns.allocation import campaign_allocation
from aislerank.campaigns.audiences import (
    campaign_holdout_split,
    cross_sell_audience,
    winback_audience,
)
from aislerank.campaigns.bundles import basket_rules
from aislerank.campaigns.measurement import campaign_attribution, campaign_lift

__all__ = [
    "basket_rules",
    "campaign_allocation",
    "campaign_attribution",
    "campaign_holdout_split",
    "campaign_lift",
    "cross_sell_audience",
    "winback_audience",
]
