"""The service's property graph model and graph analytics jobs."""

from sobremesa.graph.baskets import basket_rules, co_purchase_neighbors, co_purchase_top
from sobremesa.graph.model import graph_census, graph_load
from sobremesa.graph.rankings import (
    best_sellers_by_restaurant,
    restaurant_revenue,
    user_activity_ranking,
)
from sobremesa.graph.referrals import referral_reach, referral_trees, top_referrers

__all__ = [
    "basket_rules",
    "best_sellers_by_restaurant",
    "co_purchase_neighbors",
    "co_purchase_top",
    "graph_census",
    "graph_load",
    "referral_reach",
    "referral_trees",
    "restaurant_revenue",
    "top_referrers",
    "user_activity_ranking",
]
