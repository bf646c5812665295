"""Source tables: reading, conforming and staging."""

from atelier.sources.conform import conform_catalog, conform_feed, conform_shop, conform_wide
from atelier.sources.staging import Extractions, conformed_sources, latest_rows, split_rejects, stage_orders, union_all
from atelier.sources.tables import Sources, read_raw, table_path

__all__ = [
    "Extractions",
    "Sources",
    "conform_catalog",
    "conform_feed",
    "conform_shop",
    "conform_wide",
    "conformed_sources",
    "latest_rows",
    "read_raw",
    "split_rejects",
    "stage_orders",
    "table_path",
    "union_all",
]
