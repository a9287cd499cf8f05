"""DuckDB SQL for user sessionization."""

from __future__ import annotations

from feedlens.plans.shared_sql import ALL_EVENTS, LIKES, VIEWS

USER_SESSIONS = f"""
    SELECT user_id, min(time) AS start_ts, max(time) AS end_ts,
        first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS source,
        count(*) AS events, {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages_sent
    FROM (
        SELECT *, count(*) FILTER (time > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY time) AS number
        FROM (
            SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS previous
            FROM {ALL_EVENTS}))
    GROUP BY user_id, number"""
