"""DuckDB reference queries for the cube and the per-user tables."""

from __future__ import annotations

from feedlens.plans.shared_sql import ALL_EVENTS, LIKES, VIEWS, segments_sql

_COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
_KEY_COLUMNS = "event_date, dimension, dimension_value"


def _unit_join_condition(table: str) -> str:
    join_keys = ("event_date", "user_id", "gender", "age", "os")
    return " AND ".join(
        f"units.{key} IS NOT DISTINCT FROM {table}.{key}" for key in join_keys
    )


def build_cube_sql(predicate: str, everyone: bool = False) -> str:
    """Build the cube query over the log rows that match ``predicate``."""
    receive_only_sql = """
        UNION ALL SELECT event_date, user_id, NULL, NULL, NULL
        FROM received ANTI JOIN actors USING (event_date, user_id)"""
    aggs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in _COUNTERS
    )
    return f"""
    WITH reading AS (
        SELECT time::DATE AS event_date, user_id, gender, age, os,
            {VIEWS} AS views, {LIKES} AS likes
        FROM feed_actions WHERE {predicate} GROUP BY ALL),
    sent AS (
        SELECT time::DATE AS event_date, user_id, gender, age, os,
            count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM message_actions WHERE {predicate} GROUP BY ALL),
    received(event_date, user_id, messages_received, users_received) AS (
        SELECT time::DATE, receiver_id, count(*), count(DISTINCT user_id)
        FROM message_actions WHERE {predicate} AND receiver_id IS NOT NULL GROUP BY ALL),
    actors AS (
        SELECT event_date, user_id, gender, age, os FROM reading
        {"UNION" if everyone else "INTERSECT"}
        SELECT event_date, user_id, gender, age, os FROM sent),
    units AS (SELECT * FROM actors {receive_only_sql if everyone else ""}),
    counted AS (
        SELECT units.*, {", ".join(_COUNTERS)}
        FROM units
        LEFT JOIN reading ON {_unit_join_condition("reading")}
        LEFT JOIN sent ON {_unit_join_condition("sent")}
        LEFT JOIN received
            ON units.event_date = received.event_date AND units.user_id = received.user_id)
    SELECT {_KEY_COLUMNS}, {aggs} FROM {segments_sql("counted", ("gender", "age", "os"))} GROUP BY ALL"""


USER_FEED_DAILY = f"""
    SELECT time::DATE AS event_date, user_id, gender, age, os, {VIEWS} AS views, {LIKES} AS likes
    FROM feed_actions GROUP BY ALL"""

USER_MESSAGE_DAILY = """
    WITH sent(event_date, user_id, messages, users) AS (
        SELECT time::DATE, user_id, count(receiver_id), count(DISTINCT receiver_id)
        FROM message_actions GROUP BY ALL),
    received(event_date, user_id, messages, users) AS (
        SELECT time::DATE, receiver_id, count(*), count(DISTINCT user_id)
        FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY ALL)
    SELECT event_date, user_id,
        coalesce(sent.messages, 0) AS messages_sent,
        coalesce(sent.users, 0) AS users_sent,
        coalesce(received.messages, 0) AS messages_received,
        coalesce(received.users, 0) AS users_received
    FROM sent FULL JOIN received USING (event_date, user_id)"""

CUBE_ALL_USERS = build_cube_sql("true", everyone=True)

CUBE_TSV_EXPORT = build_cube_sql("true")

DAILY_CUBE_LOAD = build_cube_sql("time::DATE = '2023-10-19'")

CUBE_BACKFILL = build_cube_sql("time::DATE BETWEEN '2023-08-21' AND '2023-10-19'")

LAST_WEEK_CUBE = build_cube_sql("time::DATE BETWEEN '2023-10-13' AND '2023-10-19'")

CUBE_ARCHIVE_MERGE = f"""
    SELECT * FROM ({LAST_WEEK_CUBE})
    UNION ALL
    SELECT {_KEY_COLUMNS}, {", ".join(f"max({name})" for name in _COUNTERS)}
    FROM cube_archive WHERE event_date NOT BETWEEN '2023-10-13' AND '2023-10-19' GROUP BY ALL"""

_LOADED_DAYS_FILTER = "time::DATE BETWEEN '2023-08-21' AND '2023-10-18'"

CUBE_LATE_RESTATEMENT = f"""
    WITH rebuilt AS ({build_cube_sql(_LOADED_DAYS_FILTER)}),
    first_load AS ({build_cube_sql(_LOADED_DAYS_FILTER + " AND loaded_at < time::DATE + INTERVAL 47 HOUR")})
    SELECT differing.*, if(first_load.views IS NULL, 'added', 'changed') AS status
    FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM first_load) AS differing
    LEFT JOIN first_load USING ({_KEY_COLUMNS})"""

_LATEST_ATTRIBUTES = ", ".join(
    f"first({name} ORDER BY time DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("gender", "age", "os", "source")
)

USER_PROFILE_UPSERT = f"""
    SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
        count(*) FILTER (service = 'feed') AS feed_rows,
        count(*) FILTER (service = 'messenger') AS message_rows,
        {_LATEST_ATTRIBUTES}
    FROM {ALL_EVENTS} GROUP BY user_id"""
