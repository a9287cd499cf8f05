"""Quarter-hour metrics and the detectors that watch them.

A series has key columns, a bucket start ``ts`` and a ``value``. Its length is set by the calendar,
not by the traffic, so a window over one series stays small however large the logs grow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlens.functions.clock import (
    interval,
    iso_weekday,
    timestamp_ntz_lit,
    time_of_day,
)
from feedlens.functions.measures import (
    ATTRIBUTES,
    CTR_DIGITS,
    FEED,
    MESSENGER,
    active_users,
    ctr,
    messages_sent,
    view_and_like_counts,
)
from feedlens.functions.numbers import deviation
from feedlens.operators.events import (
    SEGMENT_KEYS,
    unpivot_metrics,
    explode_segments,
    bucket_by_quarter_hour,
    mask_single_row_users,
    count_segment_users,
)
from feedlens.operators.spines import (
    left_join_to_spine,
    expand_by_service,
    build_quarter_hour_spine,
)
from feedlens.periods import DAY, QUARTER_HOUR, QuarterHourRange

MONITORED_METRICS = {
    FEED: ["users", "views", "likes", "ctr"],
    MESSENGER: ["users", "sent_messages"],
}
COUNT_COLUMNS = ["users", "views", "likes", "sent_messages"]
SERIES_KEYS = ["service", "metric"]
VERDICT_COLUMNS = [*SERIES_KEYS, "ts", "value", "bottom", "top", "deviation"]

# A band reaches FACTOR interquartile ranges beyond the quartiles of the last WINDOW buckets.
IQR_MULTIPLIER = 4
WINDOW_SIZE = 5
TOLERANCE = 1e-9


def _with_time_labels(buckets: DataFrame) -> DataFrame:
    figures = [name for name in buckets.columns if name != "ts"]
    day = F.col("ts").cast("date").alias("date")
    return buckets.select("ts", day, time_of_day("ts").alias("hm"), *figures)


def feed_buckets(feed: DataFrame, buckets: QuarterHourRange) -> DataFrame:
    """Users, views, likes and CTR of the feed's quarter-hours that have events."""
    events = bucket_by_quarter_hour(feed, buckets.start, buckets.end)
    counted = events.groupBy("ts").agg(
        active_users().alias("users"), *view_and_like_counts()
    )
    return _with_time_labels(counted.withColumn("ctr", ctr(CTR_DIGITS)))


def message_buckets(messages: DataFrame, buckets: QuarterHourRange) -> DataFrame:
    """Senders and messages of the messenger's quarter-hours that have events."""
    events = bucket_by_quarter_hour(messages, buckets.start, buckets.end)
    figures = [active_users().alias("users"), messages_sent().alias("sent_messages")]
    return _with_time_labels(events.groupBy("ts").agg(*figures))


def bucket_counts(bucketed: DataFrame) -> DataFrame:
    """The ``COUNTS`` per service and quarter-hour, from both logs with a column ``ts``."""
    return bucketed.groupBy("service", "ts").agg(
        active_users().alias("users"),
        *view_and_like_counts(),
        messages_sent().alias("sent_messages"),
    )


def to_metric_series(counts: DataFrame) -> DataFrame:
    """One row per bucket and watched metric."""
    with_ctr = counts.withColumn("ctr", ctr(CTR_DIGITS))
    metrics = unpivot_metrics(with_ctr, ["service", "ts"], [*COUNT_COLUMNS, "ctr"])
    watched = [
        f"{service}.{name}"
        for service, names in MONITORED_METRICS.items()
        for name in names
    ]
    return metrics.filter(F.concat_ws(".", *SERIES_KEYS).isin(watched)).select(
        *SERIES_KEYS, "ts", "value"
    )


def build_monitored_series(
    events: DataFrame, buckets: QuarterHourRange, *, fill_gaps: bool = False
) -> DataFrame:
    """The series of all watched metrics.

    Without ``fill_gaps`` a silent bucket has no row, and so a total outage cannot raise an alert.
    """
    counts = bucket_counts(bucket_by_quarter_hour(events, buckets.start, buckets.end))
    if fill_gaps:
        spine = expand_by_service(
            build_quarter_hour_spine(events.sparkSession, buckets)
        )
        counts = left_join_to_spine(counts, spine, COUNT_COLUMNS)
    return to_metric_series(counts)


def required_lookback(window: int = WINDOW_SIZE) -> int:
    """How many earlier buckets a verdict depends on."""
    return window + window // 2


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ts")


def _with_quartiles(series: DataFrame, keys: Sequence[str], window: int) -> DataFrame:
    """Add ``q25``, ``q75`` and ``iqr`` of the ``window`` values before, if none is missing."""
    recent = F.col("recent")

    def quartile(share: float) -> Column:
        index, fraction = divmod((window - 1) * share, 1)
        low = recent[int(index)]
        value = low + (recent[int(index) + 1] - low) * fraction if fraction else low
        # Nulls sort first, so one look tells whether the window is complete.
        return F.when(recent[0].isNotNull(), value.cast("double"))

    history = _time_ordered_window(keys)
    earlier = F.array(
        *[F.lag("value", back).over(history) for back in range(1, window + 1)]
    )
    return (
        series.withColumn("recent", F.sort_array(earlier))
        .withColumns({"q25": quartile(0.25), "q75": quartile(0.75)})
        .withColumn("iqr", F.col("q75") - F.col("q25"))
        .drop("recent")
    )


def _band_bounds(
    keys: Sequence[str], factor: float, window: int, ahead: int = 0
) -> dict[str, Column]:
    """``top`` and ``bottom``: the raw bands averaged over half a window back and ``ahead``."""
    nearby = _time_ordered_window(keys).rowsBetween(-(window // 2), ahead)
    reach = F.col("iqr") * factor
    return {
        "top": F.avg(F.col("q75") + reach).over(nearby),
        "bottom": F.avg(F.col("q25") - reach).over(nearby),
    }


def _is_outside_band(top: Column, bottom: Column) -> Column:
    """Whether ``value`` lies outside a band; null if either is missing."""
    value = F.col("value")
    return (value - top > TOLERANCE) | (bottom - value > TOLERANCE)


def chart_bands(
    series: DataFrame, factor: float = IQR_MULTIPLIER, window: int = WINDOW_SIZE
) -> DataFrame:
    """Rolling quartiles, and bands smoothed over the buckets on both sides.

    These bands look ahead, so they are for charts. Verdicts come from ``judge``.
    """
    centred = _band_bounds(SERIES_KEYS, factor, window, ahead=(window - 1) // 2)
    return _with_quartiles(series, SERIES_KEYS, window).withColumns(centred)


def detect_anomalies(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Say of every bucket whether it lay outside the band that was known at the time.

    ``deviation`` is the change on the previous bucket. A missing value or band never alerts.
    """
    change = deviation(F.col("value"), F.lag("value").over(_time_ordered_window(keys)))
    return (
        _with_quartiles(series.withColumn("deviation", change), keys, window)
        .withColumns(_band_bounds(keys, factor, window))
        .withColumn(
            "alert",
            F.coalesce(_is_outside_band(F.col("top"), F.col("bottom")), F.lit(False)),
        )
    )


def alerts(
    series: DataFrame, factor: float = IQR_MULTIPLIER, window: int = WINDOW_SIZE
) -> DataFrame:
    """Every alert that the rule raises on ``series``."""
    return (
        detect_anomalies(series, SERIES_KEYS, factor, window)
        .filter("alert")
        .select(*VERDICT_COLUMNS)
    )


def merge_alerts_into_incidents(raised: DataFrame) -> DataFrame:
    """Merge a service's alerts in consecutive quarter-hours into one incident.

    Sessions that touch are merged, and a bucket's session ends where the next bucket starts.
    """
    return (
        raised.groupBy("service", F.session_window("ts", "15 minutes").alias("span"))
        .agg(
            F.count("*").alias("alerts"),
            F.array_join(F.sort_array(F.collect_set("metric")), ",").alias("metrics"),
            F.max("deviation").alias("max_deviation"),
        )
        .select(
            "service",
            F.col("span.start").alias("start_ts"),
            F.col("span.end").alias("end_ts"),
            "alerts",
            "metrics",
            "max_deviation",
        )
    )


def threshold_sweep(
    series: DataFrame, factors: Sequence[int], windows: Sequence[int]
) -> DataFrame:
    """The buckets judged and the alerts raised with each factor ``a`` and window ``n``."""

    def trials(window: int) -> DataFrame:
        verdicts = F.array(
            *[
                _is_outside_band(**_band_bounds(SERIES_KEYS, factor, window))
                for factor in factors
            ]
        )
        return (
            _with_quartiles(series, SERIES_KEYS, window)
            .withColumn("verdicts", F.map_from_arrays(F.lit(list(factors)), verdicts))
            .select(*SERIES_KEYS, F.explode("verdicts").alias("a", "alert"))
            .groupBy(*SERIES_KEYS, "a", F.lit(window).alias("n"))
            .agg(F.count("alert").alias("judged"), F.count_if("alert").alias("alerts"))
        )

    return reduce(DataFrame.unionByName, map(trials, windows))


def _fill_nearby_gaps(
    series: DataFrame, buckets: QuarterHourRange, reach: int
) -> DataFrame:
    """Fill the empty buckets that can matter to a verdict.

    A zero that follows ``reach`` zeros never alerts, and to later buckets a longer silence looks
    just the same. So a rare segment costs a few rows per event, not a row per bucket.
    """
    history = Window.partitionBy(*SEGMENT_KEYS).orderBy("ts")
    ts = F.col("ts")
    step = interval(QUARTER_HOUR)
    margin = interval(reach * QUARTER_HOUR)
    lead_in = F.greatest(ts - margin, timestamp_ntz_lit(buckets.start))
    following = F.coalesce(F.lead(ts).over(history), timestamp_ntz_lit(buckets.end))
    spans = series.withColumns(
        {
            "first": F.when(F.lag(ts).over(history).isNull(), lead_in).otherwise(ts),
            "last": F.least(ts + margin, following - step),
        }
    )
    filled = spans.withColumn("slot", F.explode(F.sequence("first", "last", step)))
    value = F.when(F.col("slot") == ts, F.col("value")).otherwise(0)
    return filled.select(*SEGMENT_KEYS, F.col("slot").alias("ts"), value.alias("value"))


def segment_alerts(
    feed: DataFrame,
    buckets: QuarterHourRange,
    factor: float = IQR_MULTIPLIER,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Alerts on the active users of every segment, with empty buckets counting as zero."""
    events = bucket_by_quarter_hour(feed, buckets.start, buckets.end)
    visits = mask_single_row_users(
        events.select("ts", "user_id", *ATTRIBUTES).distinct(), "ts"
    )
    busy = (
        explode_segments(visits)
        .groupBy(*SEGMENT_KEYS, "ts")
        .agg(count_segment_users().alias("value"))
    )
    series = _fill_nearby_gaps(busy, buckets, required_lookback(window))
    verdicts = detect_anomalies(series, SEGMENT_KEYS, factor, window)
    return verdicts.filter("alert").select(
        *SEGMENT_KEYS, "ts", "value", "bottom", "top"
    )


def same_slot_yesterday(series: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compare each bucket with the one exactly a day earlier. No other stands in for it."""
    same_slot = Window.partitionBy(*SERIES_KEYS, F.hour("ts"), F.minute("ts")).orderBy(
        "ts"
    )
    was_yesterday = F.lag("ts").over(same_slot) == F.col("ts") - interval(DAY)
    return (
        series.withColumn(
            "value_yesterday", F.when(was_yesterday, F.lag("value").over(same_slot))
        )
        .withColumn("deviation", deviation(F.col("value"), F.col("value_yesterday")))
        .withColumn(
            "alert",
            F.coalesce(F.col("deviation") - threshold > TOLERANCE, F.lit(False)),
        )
    )


def weekly_profile(series: DataFrame) -> DataFrame:
    """Exact quartiles of each metric per weekday and time of day, from one value per week."""
    slots = [
        *SERIES_KEYS,
        iso_weekday("ts").alias("weekday"),
        time_of_day("ts").alias("hm"),
    ]
    quartiles = [
        F.percentile("value", share / 100).alias(f"q{share}") for share in (25, 50, 75)
    ]
    return series.groupBy(*slots).agg(F.count("value").alias("buckets"), *quartiles)
