"""DuckDB reference queries for the 15-minute metric series and the anomaly detectors."""

from __future__ import annotations

from feedlens.plans.shared_sql import (
    ALL_EVENTS,
    CTR,
    LIKES,
    QUARTER_HOUR,
    VIEWS,
    quarter_hours,
    round_half_even_sql,
    segments_sql,
)

BUCKETED_LOGS = f"(SELECT *, {QUARTER_HOUR} AS ts FROM {ALL_EVENTS})"

_SINCE_YESTERDAY = "time >= '2023-10-19' AND time < '2023-10-20 18:00:00'"
_HISTORY_SPINE = quarter_hours("2023-08-21 00:00:00", "2023-10-20 17:45:00")
_TIME_COLUMNS = "ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm"
_ALERT_COLUMNS = "service, metric, ts, value, bottom, top, deviation"


def fill_empty_buckets_sql(events: str, spine: str) -> str:
    """Build SQL that gap-fills bucketed events with a null row per service and empty bucket."""
    return f"""(
        SELECT * FROM (SELECT ts, unnest(['feed', 'messenger']) AS service FROM {spine})
        LEFT JOIN {events} USING (service, ts))"""


def _series_sql(events: str, predicate: str = "true") -> str:
    return f"""(
        SELECT service, unnest(metrics) AS metric, ts, unnest(figures) AS value FROM (
            SELECT service, ts,
                if(service = 'feed', ['users', 'views', 'likes', 'ctr'], ['users', 'sent_messages'])
                    AS metrics,
                if(service = 'feed',
                    [count(DISTINCT user_id), {VIEWS}, {LIKES}, {round_half_even_sql(CTR, 4)}],
                    [count(DISTINCT user_id), count(receiver_id)]) AS figures
            FROM {events} WHERE {predicate} GROUP BY service, ts))"""


def _bands_sql(
    series: str,
    partition_keys: str = "service, metric",
    a: int = 4,
    n: int = 5,
    ahead: int = 0,
) -> str:
    window_spec = f"PARTITION BY {partition_keys} ORDER BY ts"
    return f"""(
        SELECT *, coalesce(value - top > 1e-9 OR bottom - value > 1e-9, false) AS alert FROM (
            SELECT *, avg(q75 + {a} * iqr) OVER nearby AS top,
                avg(q25 - {a} * iqr) OVER nearby AS bottom
            FROM (
                SELECT *, if(len(recent) = {n}, recent[{(n + 3) // 4}], NULL) AS q25,
                    if(len(recent) = {n}, recent[{(3 * n + 1) // 4}], NULL) AS q75, q75 - q25 AS iqr
                FROM (
                    SELECT *, abs(1 - value / nullif(lag(value) OVER ({window_spec}), 0)) AS deviation,
                        list_sort(list(value) FILTER (value IS NOT NULL)
                            OVER ({window_spec} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)) AS recent
                    FROM {series}))
            WINDOW nearby AS ({window_spec} ROWS BETWEEN {n // 2} PRECEDING AND {ahead} FOLLOWING)))"""


def build_alerts_sql(events: str) -> str:
    """Build SQL that selects all alerts on the metric series of bucketed ``events``."""
    return f"SELECT {_ALERT_COLUMNS} FROM {_bands_sql(_series_sql(events))} WHERE alert"


_GAP_FILLED_HISTORY = fill_empty_buckets_sql(BUCKETED_LOGS, _HISTORY_SPINE)

FEED_15MIN_METRICS = f"""
    SELECT {_TIME_COLUMNS}, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
        {round_half_even_sql(CTR, 4)} AS ctr
    FROM {BUCKETED_LOGS} WHERE service = 'feed' AND {_SINCE_YESTERDAY} GROUP BY ts"""

MESSAGE_15MIN_METRICS = f"""
    SELECT {_TIME_COLUMNS}, count(DISTINCT user_id) AS users, count(receiver_id) AS sent_messages
    FROM {BUCKETED_LOGS} WHERE service = 'messenger' AND {_SINCE_YESTERDAY} GROUP BY ts"""

ANOMALY_ALERT_RUN = f"""
    SELECT {_ALERT_COLUMNS}, alert FROM {_bands_sql(_series_sql(BUCKETED_LOGS, _SINCE_YESTERDAY))}
    QUALIFY ts = max(ts) OVER (PARTITION BY service)"""

IQR_BANDS = f"""
    SELECT service, metric, ts, value, q25, q75, iqr, top, bottom
    FROM {_bands_sql(_series_sql(BUCKETED_LOGS, _SINCE_YESTERDAY), ahead=2)}"""

ALERT_BACKTEST = build_alerts_sql(_GAP_FILLED_HISTORY)

ALERT_INCIDENTS = f"""
    SELECT service, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS alerts,
        string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics, max(deviation) AS max_deviation
    FROM (
        SELECT *,
            ts - dense_rank() OVER (PARTITION BY service ORDER BY ts) * INTERVAL 15 MINUTE AS run
        FROM ({ALERT_BACKTEST}))
    GROUP BY service, run"""

_SWEEP_QUERIES = " UNION ALL ".join(
    f"""SELECT service, metric, {a} AS a, {n} AS n, count(value + top) AS judged,
            count(*) FILTER (alert) AS alerts
        FROM {_bands_sql("series", a=a, n=n)} GROUP BY service, metric"""
    for a in (2, 3, 4, 6)
    for n in (5, 9, 17)
)

ALERT_THRESHOLD_SWEEP = (
    f"WITH series AS MATERIALIZED {_series_sql(_GAP_FILLED_HISTORY)} {_SWEEP_QUERIES}"
)

SEGMENT_ALERTS = f"""
    WITH busy AS (
        SELECT dimension, dimension_value, {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS users
        FROM {segments_sql("feed_actions")} GROUP BY ALL),
    slots AS (
        SELECT *, unnest((SELECT list(ts) FROM {_HISTORY_SPINE})) AS ts
        FROM (SELECT DISTINCT dimension, dimension_value FROM busy)),
    series AS (
        SELECT dimension, dimension_value, ts, coalesce(users, 0) AS value
        FROM slots LEFT JOIN busy USING (dimension, dimension_value, ts))
    SELECT dimension, dimension_value, ts, value, bottom, top
    FROM {_bands_sql("series", "dimension, dimension_value")} WHERE alert"""

SAME_SLOT_YESTERDAY = f"""
    WITH series AS {_series_sql(BUCKETED_LOGS, "time < '2023-10-20 18:00:00'")}
    SELECT *, abs(1 - value / nullif(value_yesterday, 0)) AS deviation,
        coalesce(deviation - 0.5 > 1e-9, false) AS alert
    FROM series LEFT JOIN (
        SELECT service, metric, ts + INTERVAL 24 HOUR AS ts, value AS value_yesterday FROM series)
    USING (service, metric, ts)"""

METRIC_WEEKLY_PROFILE = f"""
    SELECT service, metric, isodow(ts)::INT AS weekday, strftime(ts, '%H:%M') AS hm,
        count(value) AS buckets, quantile_cont(value, 0.25) AS q25,
        quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
    FROM {_series_sql(_GAP_FILLED_HISTORY)} GROUP BY ALL"""

SILENT_PERIODS = f"""
    SELECT service, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS buckets
    FROM (
        SELECT service, ts,
            ts - row_number() OVER (PARTITION BY service ORDER BY ts) * INTERVAL 15 MINUTE AS run
        FROM {_GAP_FILLED_HISTORY} WHERE user_id IS NULL)
    GROUP BY service, run"""

LATE_ARRIVAL_AUDIT = f"""
    SELECT service, ts,
        count(*) FILTER (loaded_at < ts + INTERVAL 15 MINUTE) AS rows_seen,
        count(DISTINCT user_id) FILTER (loaded_at < ts + INTERVAL 15 MINUTE) AS users_seen,
        count(*) AS rows_final, count(DISTINCT user_id) AS users_final,
        floor(max(epoch_us(loaded_at) - epoch_us(time)) / 1e6)::BIGINT AS max_delay_seconds
    FROM {BUCKETED_LOGS} WHERE ts < '2023-10-20 18:00:00' GROUP BY ALL"""
