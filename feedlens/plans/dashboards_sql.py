"""DuckDB reference queries for the dashboards, including exact baselines for the estimates."""

from __future__ import annotations

from feedlens.plans.shared_sql import ALL_EVENTS, CTR, LIKES, VIEWS, days, quarter_hours

KPI_HISTORY = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', time)::DATE AS period_start,
            count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
            count(DISTINCT user_id) FILTER (service = 'messenger') AS messenger_users,
            count(DISTINCT user_id) AS app_users,
            {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages, {CTR} AS ctr
        FROM {ALL_EVENTS} WHERE time < '2023-10-20' GROUP BY ALL"""
    for grain in ("day", "week", "month")
)

KPI_TODAY = f"""
    SELECT ts,
        count(DISTINCT user_id) FILTER (time >= ts) AS users,
        count(*) FILTER (action = 'view' AND time >= ts) AS views,
        count(*) FILTER (action = 'like' AND time >= ts) AS likes,
        count(receiver_id) FILTER (time >= ts) AS messages,
        count(DISTINCT user_id) AS users_so_far, {VIEWS} AS views_so_far, {LIKES} AS likes_so_far,
        count(receiver_id) AS messages_so_far, {CTR} AS ctr_so_far
    FROM {quarter_hours("2023-10-20 00:00:00", "2023-10-20 17:45:00")}
    LEFT JOIN (SELECT * FROM {ALL_EVENTS} WHERE time >= '2023-10-20')
        ON time < ts + INTERVAL 15 MINUTE
    GROUP BY ts"""

KPI_BY_SEGMENT = f"""
    SELECT date,
        coalesce(nullif(concat_ws(',',
            if(grouping(g) = 0, 'gender', NULL),
            if(grouping(o) = 0, 'os', NULL),
            if(grouping(s) = 0, 'source', NULL)), ''), 'total') AS sliced_by,
        coalesce(g, 'all') AS gender, coalesce(o, 'all') AS os, coalesce(s, 'all') AS source,
        count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
    FROM (
        SELECT time::DATE AS date, user_id, action, coalesce(gender::VARCHAR, 'unknown') AS g,
            coalesce(os, 'unknown') AS o, coalesce(source, 'unknown') AS s
        FROM feed_actions WHERE time < '2023-10-20')
    GROUP BY date, CUBE (g, o, s)"""

TOP_POSTS_DAILY = f"""
    SELECT date,
        row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id)::INT AS position,
        post_id, views, likes, reach, ctr
    FROM (
        SELECT time::DATE AS date, post_id, {VIEWS} AS views, {LIKES} AS likes,
            count(DISTINCT user_id) FILTER (action = 'view') AS reach, {CTR} AS ctr
        FROM feed_actions WHERE post_id IS NOT NULL AND time < '2023-10-20' GROUP BY ALL)
    WHERE views > 0
    QUALIFY position <= 10"""

ROLLING_ACTIVE_USERS = f"""
    SELECT date,
        count(DISTINCT user_id) FILTER (day = date) AS dau,
        count(DISTINCT user_id) FILTER (day > date - 7) AS wau,
        count(DISTINCT user_id) AS mau,
        dau / nullif(mau, 0) AS stickiness
    FROM {days("2023-08-21", "2023-10-19")}
    LEFT JOIN (SELECT DISTINCT user_id, time::DATE AS day FROM {ALL_EVENTS})
        ON day BETWEEN date - 29 AND date
    GROUP BY date"""

AUDIENCE_OVERLAP_DAILY = f"""
    SELECT date, readers + senders - total_users AS both_users, total_users - senders AS feed_only,
        total_users - readers AS messenger_only, total_users
    FROM (
        SELECT time::DATE AS date, count(DISTINCT user_id) AS total_users,
            count(DISTINCT user_id) FILTER (service = 'feed') AS readers,
            count(DISTINCT user_id) FILTER (service = 'messenger') AS senders
        FROM {ALL_EVENTS} GROUP BY ALL)"""

FEED_ONLY_USERS = f"""
    SELECT *,
        (SELECT count(*) FROM message_actions WHERE receiver_id = reader.user_id)
            AS messages_received
    FROM (
        SELECT user_id, min(time::DATE) AS first_date, max(time::DATE) AS last_date,
            count(DISTINCT time::DATE) AS active_days, {VIEWS} AS views, {LIKES} AS likes
        FROM feed_actions ANTI JOIN message_actions USING (user_id) GROUP BY ALL) AS reader"""

WEEKLY_AUDIENCE_FLOW = """
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week_start, true AS present
        FROM feed_actions WHERE time < '2023-10-16'),
    last_week AS (SELECT user_id, week_start + 7 AS week_start, true AS was_present FROM active),
    starts AS (SELECT user_id, min(week_start) AS first_week FROM active GROUP BY ALL)
    SELECT week_start,
        count(*) FILTER (week_start = first_week) AS new_users,
        count(*) FILTER (present AND was_present) AS retained_users,
        count(*) FILTER (was_present IS NULL AND week_start > first_week) AS returned_users,
        count(*) FILTER (present IS NULL) AS gone_users
    FROM active FULL JOIN last_week USING (user_id, week_start) JOIN starts USING (user_id)
    WHERE week_start <= '2023-10-09' GROUP BY ALL"""

EXACT_ACTIVE_USERS = f"""
    WITH active AS (
        SELECT DISTINCT service, coalesce(source, 'unknown') AS source, time::DATE AS day, user_id
        FROM {ALL_EVENTS} WHERE time < '2023-10-20')
    SELECT service, source, date,
        count(DISTINCT user_id) FILTER (day = date) AS dau,
        count(DISTINCT user_id) FILTER (day > date - 7) AS wau,
        count(DISTINCT user_id) AS mau
    FROM (SELECT DISTINCT service, source, day AS date FROM active)
    JOIN active USING (service, source)
    WHERE day BETWEEN date - 29 AND date GROUP BY ALL"""

EXACT_AUDIENCE_OVERLAP = f"""
    SELECT date_trunc('week', time)::DATE AS week_start,
        count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
        count(DISTINCT user_id) FILTER (service = 'messenger') AS messenger_users,
        feed_users + messenger_users - count(DISTINCT user_id) AS both_users,
        feed_users - both_users AS feed_only
    FROM {ALL_EVENTS} GROUP BY week_start"""

EXACT_ENTITY_ROWS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {column} AS entity_id, count(*) AS entity_rows,
            sum(count(*)) OVER ()::BIGINT AS all_rows
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for kind, table, column in (
        ("feed_user", "feed_actions", "user_id"),
        ("post", "feed_actions", "post_id"),
        ("sender", "message_actions", "user_id"),
        ("receiver", "message_actions", "receiver_id"),
    )
)
