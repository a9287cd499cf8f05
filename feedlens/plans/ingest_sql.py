"""DuckDB SQL for export line validation and log data quality checks."""

from __future__ import annotations

from feedlens.plans.shared_sql import ALL_EVENTS

_FIELDS = (
    "user_id, post_id, receiver_id, action, time, gender, age, os, source, exp_group"
)
_NUMERIC_TYPES = {
    **dict.fromkeys(("user_id", "post_id", "receiver_id"), "BIGINT"),
    **dict.fromkeys(("gender", "age", "exp_group"), "INT"),
}
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"({name} IS NOT NULL AND NOT (regexp_full_match({name}, '-?[0-9]+')"
    f" AND try_cast({name} AS {sql_type}) IS NOT NULL))"
    for name, sql_type in _NUMERIC_TYPES.items()
)
_NUMERIC_CASTS = ", ".join(
    f"try_cast({name} AS {sql_type}) AS {name}"
    for name, sql_type in _NUMERIC_TYPES.items()
)

CLASSIFIED_LINES = rf"""(
    WITH split AS (
        SELECT *, service = 'feed' AS feed,
            [nullif(part, '\N') FOR part IN string_split(raw_line, chr(9))] AS f
        FROM event_lines),
    named AS (
        SELECT *,
            f[1] AS user_id,
            if(feed, f[2], NULL) AS post_id,
            if(feed, NULL, f[2]) AS receiver_id,
            if(feed, f[3], NULL) AS action,
            if(feed, f[4], f[3]) AS time,
            if(feed, f[5], f[4]) AS gender,
            if(feed, f[6], f[5]) AS age,
            if(feed, f[7], f[6]) AS os,
            if(feed, f[8], f[7]) AS source,
            if(feed, f[9], NULL) AS exp_group
        FROM split)
    SELECT *, CASE
        WHEN service NOT IN ('feed', 'messenger') THEN 'unknown_service'
        WHEN raw_line IS NULL OR raw_line = '' THEN 'empty'
        WHEN len(f) <> if(feed, 9, 7) THEN 'field_count'
        WHEN user_id = 'user_id' THEN 'header'
        WHEN user_id IS NULL OR time IS NULL THEN 'missing_value'
        WHEN {_INVALID_NUMBER_CONDITION} THEN 'bad_number'
        WHEN len(time) <> 19 OR time < '0001'
            OR strftime(try_cast(time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
            THEN 'bad_time'
        WHEN feed AND coalesce(action, '') NOT IN ('view', 'like') THEN 'bad_action'
    END AS reason
    FROM named)"""

EVENT_LINES_INGEST = f"""
    SELECT line_id, service, {_FIELDS} FROM (
        SELECT * REPLACE ({_NUMERIC_CASTS}, try_cast(time AS TIMESTAMP) AS time)
        FROM {CLASSIFIED_LINES} WHERE reason IS NULL)"""

EVENT_LINES_QUARANTINE = f"""
    SELECT line_id, file_name, reason, raw_line FROM {CLASSIFIED_LINES} WHERE reason IS NOT NULL"""

EVENT_LINES_MERGE = f"""
    WITH stored AS (SELECT service, {_FIELDS} FROM {ALL_EVENTS}),
    inserted AS (SELECT service, {_FIELDS} FROM ({EVENT_LINES_INGEST}) EXCEPT SELECT * FROM stored)
    SELECT service, time::DATE AS event_date,
        count(*) FILTER (NOT is_new) AS rows_before,
        count(*) FILTER (is_new) AS rows_inserted,
        count(*) AS rows_after
    FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM inserted)
    GROUP BY ALL"""

EVENT_LOG_QUALITY = f"""
    SELECT service, time::DATE AS event_date,
        count(*) AS row_count,
        count(*) - count(DISTINCT ({_FIELDS})) AS repeated_rows,
        count(*) FILTER (if(service = 'feed', post_id, receiver_id) IS NULL) AS missing_target,
        count(*) FILTER (gender IS NULL OR age IS NULL OR os IS NULL) AS missing_profile,
        count(*) FILTER (coalesce(source, '') NOT IN ('ads', 'organic')) AS odd_source,
        count(*) FILTER (service = 'feed' AND coalesce(action, '') NOT IN ('view', 'like'))
            AS odd_action,
        count(*) FILTER (time > loaded_at) AS future_rows,
        count(*) FILTER (loaded_at::DATE > time::DATE) AS late_rows
    FROM {ALL_EVENTS} GROUP BY ALL"""

FEED_LOG_COMPACTION = """
    SELECT * EXCLUDE (loaded_at), time::DATE AS event_date,
        min(loaded_at) AS loaded_at, count(*) AS copies
    FROM feed_actions GROUP BY ALL"""

LOGS_BY_DATE = f"""
    SELECT service, time::DATE AS event_date, count(*) AS row_count FROM {ALL_EVENTS} GROUP BY ALL"""
