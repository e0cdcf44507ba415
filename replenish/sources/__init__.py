"""Raw feed readers and the table store."""

from replenish.sources.feeds import (
    FEED_SCHEMAS,
    FEED_NAMES,
    read_feed,
    read_feed_csv,
    blank_feed,
    blanked_feed,
)
from replenish.sources.store import TableStore

__all__ = [
    "FEED_SCHEMAS", "FEED_NAMES", "read_feed", "read_feed_csv", "blank_feed",
    "blanked_feed", "TableStore",
]
