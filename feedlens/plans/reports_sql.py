"""DuckDB SQL queries for the report metrics."""

from __future__ import annotations

from feedlens.plans.shared_sql import CTR, LIKES, VIEWS, days, round_half_even_sql

_LOOKBACK = "time::DATE BETWEEN '2023-09-01' AND '2023-10-19'"
_DAU_BY_SOURCE = """
    count(DISTINCT user_id) FILTER (source = 'organic') AS dau_organic,
    count(DISTINCT user_id) FILTER (source = 'ads') AS dau_ads"""


def feed_daily_sql(predicate: str) -> str:
    """Build a query for the daily feed KPIs over the rows matching ``predicate``."""
    return f"""
        SELECT time::DATE AS date, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
            {VIEWS} AS views, {LIKES} AS likes, {round_half_even_sql(CTR, 4)} AS ctr, {_DAU_BY_SOURCE}
        FROM feed_actions WHERE {predicate} GROUP BY ALL"""


def _message_daily_sql(predicate: str) -> str:
    return f"""
        SELECT time::DATE AS date, count(DISTINCT user_id) AS dau,
            count(receiver_id) AS messages_sent, {_DAU_BY_SOURCE}
        FROM message_actions WHERE {predicate} GROUP BY ALL"""


def _series_sql(predicate: str) -> str:
    daily_queries = {
        "feed": feed_daily_sql(predicate),
        "messenger": _message_daily_sql(predicate),
    }
    return " UNION ALL ".join(
        f"""SELECT '{service}' AS service, date, metric, value
            FROM (SELECT date, COLUMNS(* EXCLUDE (date))::DOUBLE FROM ({query}))
            UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (date))))"""
        for service, query in daily_queries.items()
    )


def _day_over_day_sql(predicate: str) -> str:
    return f"""
        SELECT *, {round_half_even_sql("value * 100 / nullif(prev_value, 0) - 100", 2)} AS change_pct FROM (
            SELECT service, metric, date, lag(date) OVER history AS prev_date,
                value, lag(value) OVER history AS prev_value
            FROM ({_series_sql(predicate)}) WHERE metric NOT IN ('dau_organic', 'dau_ads')
            WINDOW history AS (PARTITION BY service, metric ORDER BY date))"""


def _feed_reports_sql(start_date: str, end_date: str) -> str:
    return f"""
        SELECT *, date::VARCHAR AS date_text, format('{{:,}}', dau) AS dau_text,
            format('{{:,}}', views) AS views_text, format('{{:,}}', likes) AS likes_text,
            concat_ws(chr(10), 'Feed report for ' || date_text, 'DAU: ' || dau_text,
                'Views: ' || views_text, 'Likes: ' || likes_text,
                'CTR: ' || coalesce(printf('%.2f', ctr), 'n/a')) AS message
        FROM (
            SELECT date, count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes,
                {round_half_even_sql(CTR, 2)} AS ctr
            FROM {days(start_date, end_date)} LEFT JOIN feed_actions ON time::DATE = date GROUP BY date)"""


APP_FEED_DAILY = feed_daily_sql(_LOOKBACK)

APP_MESSAGE_DAILY = _message_daily_sql(_LOOKBACK)

KPI_DAY_OVER_DAY = _day_over_day_sql("time < '2023-10-20'")

APP_DAILY_REPORT = f"""
    SELECT * FROM ({_day_over_day_sql(_LOOKBACK)}) QUALIFY date = max(date) OVER (PARTITION BY service)"""

REPORT_CHART_SERIES = f"""
    SELECT * FROM ({_series_sql(_LOOKBACK)}) WHERE metric <> 'dau'
    QUALIFY dense_rank() OVER (PARTITION BY service ORDER BY date DESC) <= 7"""

FEED_DAILY_REPORT = f"""
    SELECT 'headline' AS section, date, dau, views, likes, ctr, message
    FROM ({_feed_reports_sql("2023-10-19", "2023-10-19")})
    UNION ALL
    SELECT 'trend', date, dau, views, likes, ctr, NULL
    FROM ({feed_daily_sql("time::DATE BETWEEN '2023-10-13' AND '2023-10-19'")})"""

REPORT_OUTBOX_CATCHUP = f"""
    SELECT date, date_text, dau_text, views_text, likes_text, ctr, message
    FROM ({_feed_reports_sql("2023-08-21", "2023-10-19")})"""

_REPORT_CUTOFF_FILTER = "loaded_at < '2023-10-20 11:00'"
_LAST_WEEK = "time::DATE BETWEEN '2023-10-13' AND '2023-10-19'"

DELIVERED_CHARTS = f"""
    SELECT report, service, date, month(date) AS month, metric, value FROM (
        SELECT 'feed_report' AS report, * FROM ({_series_sql(f"{_LAST_WEEK} AND {_REPORT_CUTOFF_FILTER}")})
        WHERE service = 'feed' AND metric IN ('dau', 'views', 'likes', 'ctr')
        UNION ALL
        SELECT 'app_report', * FROM ({_series_sql(f"{_LOOKBACK} AND {_REPORT_CUTOFF_FILTER}")})
        WHERE metric <> 'dau'
        QUALIFY dense_rank() OVER (PARTITION BY service ORDER BY date DESC) <= 7)"""
