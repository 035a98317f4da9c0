"""Catalog search: documents, the inverted index and batch evaluation of logged queries."""

from sobremesa.search.index import (
    search_index_update,
    search_reindex,
    search_reindex_if_changed,
    search_term_index,
)
from sobremesa.search.lookups import menu_category_search, restaurant_finder
from sobremesa.search.relevance import menu_search

__all__ = [
    "menu_category_search",
    "menu_search",
    "restaurant_finder",
    "search_index_update",
    "search_reindex",
    "search_reindex_if_changed",
    "search_term_index",
]
