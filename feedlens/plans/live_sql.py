"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from __future__ import annotations

from feedlens.plans.alerts_sql import (
    BUCKETED_LOGS,
    build_alerts_sql,
    fill_empty_buckets_sql,
)
from feedlens.plans.cube_sql import build_cube_sql
from feedlens.plans.experiments_sql import ASSIGNED_EVENTS
from feedlens.plans.ingest_sql import CLASSIFIED_LINES
from feedlens.plans.reports_sql import feed_daily_sql
from feedlens.plans.retention_sql import COHORT_RETENTION
from feedlens.plans.shared_sql import (
    CTR,
    LIKES,
    VIEWS,
    quarter_hours,
    round_half_even_sql,
)

_ON_TIME_EVENTS = f"""(
    SELECT * FROM {BUCKETED_LOGS} WHERE loaded_at >= ts AND loaded_at < ts + INTERVAL 30 MINUTE)"""

STREAM_15MIN_METRICS = f"""
    SELECT service, ts, count(DISTINCT user_id) AS users,
        if(service = 'feed', {VIEWS}, NULL) AS views, if(service = 'feed', {LIKES}, NULL) AS likes,
        {round_half_even_sql(CTR, 4)} AS ctr, if(service = 'feed', NULL, count(receiver_id)) AS sent_messages
    FROM {_ON_TIME_EVENTS} WHERE ts <= '2023-10-20 17:30:00' GROUP BY service, ts"""

STREAM_ALERTS = build_alerts_sql(
    fill_empty_buckets_sql(
        _ON_TIME_EVENTS, quarter_hours("2023-08-21 00:00:00", "2023-10-20 17:30:00")
    )
)

STREAM_DAILY_KPIS = (
    f"SELECT date, dau, posts, views, likes, ctr FROM ({feed_daily_sql('true')})"
)

STREAM_CUBE_UPSERT = build_cube_sql("true")

STREAM_AUDIENCE_BOTH = """
    SELECT time::DATE AS date, user_id FROM feed_actions
    INTERSECT
    SELECT time::DATE, user_id FROM message_actions"""

STREAM_COHORT_RETENTION = f"SELECT * EXCLUDE (churn_rate) FROM ({COHORT_RETENTION})"

STREAM_EXPERIMENT_MONITOR = f"""
    SELECT experiment_id, side, count(DISTINCT user_id) AS users, {LIKES} AS likes,
        {VIEWS} AS views, {CTR} AS pooled_ctr
    FROM {ASSIGNED_EVENTS} GROUP BY ALL"""

STREAM_LINES_INGEST = f"""
    SELECT file_name, service, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM {CLASSIFIED_LINES} GROUP BY ALL"""
