"""Domain constants and canonical definitions of the core metrics.

Codes are matched exactly: ``View`` and ``like `` are treated as other actions. Duplicate rows are
counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.numbers import safe_divide

FEED, MESSENGER = "feed", "messenger"
SERVICES = (FEED, MESSENGER)
VIEW, LIKE = "view", "like"
ACTIONS = (VIEW, LIKE)
ORGANIC, ADS = "organic", "ads"
SOURCES = (ORGANIC, ADS)
ATTRIBUTES = ("gender", "age", "os", "source")
UNKNOWN = "unknown"
CTR_DIGITS = 4


def in_feed() -> Column:
    """Return whether a row of the combined event logs comes from the feed."""
    return F.col("service") == FEED


def active_users() -> Column:
    """Return the exact distinct count of active users. Receiving a message is not activity."""
    return F.count_distinct("user_id")


def view_and_like_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` count aggregates."""
    return [
        F.count(F.when(F.col("action") == action, 1)).alias(f"{action}s")
        for action in ACTIONS
    ]


def messages_sent() -> Column:
    """Count messages with a non-null ``receiver_id``."""
    return F.count("receiver_id")


def ctr(digits: int | None = None) -> Column:
    """Return the click-through rate: the ``likes`` column divided by ``views``."""
    return safe_divide("likes", "views", digits)


def label(attribute: str) -> Column:
    """Cast an attribute to string without normalizing it, replacing nulls with ``unknown``."""
    return F.coalesce(F.col(attribute).cast("string"), F.lit(UNKNOWN))
