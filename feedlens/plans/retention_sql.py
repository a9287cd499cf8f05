"""DuckDB SQL queries for retention, user acquisition and audience drop analysis."""

from __future__ import annotations

from feedlens.plans.shared_sql import (
    ALL_EVENTS,
    mann_whitney,
    normal_p_value_sql,
    round_half_even_sql,
    segments_sql,
)

_USER_DAYS = """(
    SELECT *, min(date) OVER (PARTITION BY source, user_id) AS start_date FROM (
        SELECT DISTINCT source, user_id, time::DATE AS date FROM feed_actions
        WHERE time < '2023-10-21' AND source IN ('ads', 'organic')))"""

COHORT_RETENTION = f"""
    SELECT *, {round_half_even_sql("active_users / cohort_size", 3)} AS retention_rate,
        1 - retention_rate AS churn_rate
    FROM (
        SELECT source, start_date, date, cohort_size, count(*) AS active_users
        FROM {_USER_DAYS} JOIN (
            SELECT source, start_date, count(DISTINCT user_id) AS cohort_size
            FROM {_USER_DAYS} GROUP BY ALL) USING (source, start_date)
        WHERE start_date >= '2023-09-20' GROUP BY ALL)"""

_DAY_COLUMNS = ", ".join(
    f"max(retention_rate) FILTER (date = start_date + {day}) AS day_{day}"
    for day in range(31)
)

RETENTION_MATRIX = f"""
    SELECT source, start_date, cohort_size, {_DAY_COLUMNS} FROM ({COHORT_RETENTION}) GROUP BY ALL"""

CHURN_DAILY_MAX = f"""
    SELECT source, date, count(*) AS cohorts, max(churn_rate) AS max_churn_rate
    FROM ({COHORT_RETENTION}) GROUP BY ALL"""

RETENTION_HISTOGRAM = f"""
    WITH rates AS (SELECT source, retention_rate AS x FROM ({COHORT_RETENTION})),
    bins AS (
        SELECT *, unnest(range(if(hi > lo, 50, 1)))::INT AS bin
        FROM (SELECT source, min(x) AS lo, max(x) AS hi FROM rates GROUP BY ALL))
    SELECT source, bin, lo + bin * (hi - lo) / 50 AS bin_low,
        lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
        count(*) FILTER (bin = if(hi > lo, least(floor((x - lo) * 50 / (hi - lo)), 49), 0)) AS cells
    FROM bins JOIN rates USING (source) GROUP BY ALL"""

_RATE_TESTS = mann_whitney(
    "rates", "(SELECT unnest(['retention_rate', 'churn_rate']) AS metric)", "metric"
)

RETENTION_SOURCE_STUDY = f"""
    WITH rates AS (
        SELECT if(source = 'ads', 'control', 'treatment') AS side, metric, value
        FROM ({COHORT_RETENTION}) UNPIVOT (value FOR metric IN (retention_rate, churn_rate)))
    SELECT metric, n_control AS n_ads, n_treatment AS n_organic, u, p_value FROM {_RATE_TESTS}"""

RETENTION_CURVES = f"""
    WITH chances AS (
        SELECT *, start_date + day_offset AS date FROM (
            SELECT source, user_id, start_date,
                unnest(range(DATE '2023-10-20' - start_date))::INT AS day_offset
            FROM {_USER_DAYS} WHERE date = start_date AND date >= '2023-09-20')),
    curves AS (
        SELECT day_offset,
            count(*) FILTER (source = 'ads') AS ads_users,
            count(visits.start_date) FILTER (source = 'ads') AS ads_active,
            count(*) FILTER (source = 'organic') AS organic_users,
            count(visits.start_date) FILTER (source = 'organic') AS organic_active,
            ads_active / nullif(ads_users, 0) AS ads_rate,
            organic_active / nullif(organic_users, 0) AS organic_rate,
            (ads_rate - organic_rate) / sqrt((1 / ads_users + 1 / organic_users)
                * nullif(var_pop((visits.start_date IS NOT NULL)::INT), 0)) AS z
        FROM chances LEFT JOIN {_USER_DAYS} AS visits USING (source, user_id, date)
        GROUP BY day_offset)
    SELECT *, {normal_p_value_sql("abs(z)")} AS p_value FROM curves"""

RETENTION_WEEKDAY_PROFILE = f"""
    SELECT source, isodow(start_date)::INT AS weekday, count(DISTINCT start_date) AS cohorts,
        count(DISTINCT user_id) AS new_users,
        count(*) FILTER (date = start_date + 1) AS returned_users,
        returned_users / new_users AS next_day_retention
    FROM {_USER_DAYS} WHERE start_date BETWEEN '2023-09-20' AND '2023-10-18'
    GROUP BY source, weekday"""

NEW_USERS_DAILY = f"""
    SELECT source, date, count(*) AS dau, count(*) FILTER (date = start_date) AS new_users,
        count(*) FILTER (date > start_date) AS returning_users
    FROM {_USER_DAYS} GROUP BY ALL"""

CAMPAIGN_QUALITY = f"""
    WITH paid AS (
        SELECT * FROM {_USER_DAYS}
        WHERE source = 'ads' AND date < '2023-10-20' AND start_date >= '2023-09-20'),
    members AS (SELECT DISTINCT user_id, start_date FROM paid),
    chances AS (
        SELECT *, unnest(range(DATE '2023-10-20' - start_date))::INT AS day_offset,
            (SELECT start_date FROM members GROUP BY ALL ORDER BY count(*) DESC, start_date LIMIT 1)
                AS campaign_date
        FROM members)
    SELECT day_offset, campaign_date,
        count(*) FILTER (chances.start_date = campaign_date) AS campaign_users,
        count(date) FILTER (chances.start_date = campaign_date) AS campaign_active,
        count(*) FILTER (chances.start_date <> campaign_date) AS other_users,
        count(date) FILTER (chances.start_date <> campaign_date) AS other_active,
        campaign_active / nullif(campaign_users, 0) AS campaign_rate,
        other_active / nullif(other_users, 0) AS other_rate
    FROM chances
    LEFT JOIN paid ON paid.user_id = chances.user_id AND date = chances.start_date + day_offset
    WHERE campaign_date + day_offset <= '2023-10-19'
    GROUP BY day_offset, campaign_date"""

AUDIENCE_DROP_SEGMENTS = f"""
    WITH recent AS (
        SELECT *, time::DATE AS date,
            user_id IN (SELECT user_id FROM feed_actions WHERE time::DATE = '2023-10-12') AS came
        FROM feed_actions WHERE time::DATE BETWEEN '2023-10-05' AND '2023-10-12')
    SELECT dimension, dimension_value, dau, user_days / 7 AS baseline_dau,
        baseline_dau - dau AS lost_users, vanished_users,
        rank() OVER (ORDER BY user_days - 7 * dau DESC) AS loss_rank
    FROM (
        SELECT dimension, dimension_value,
            count(DISTINCT user_id) FILTER (date = '2023-10-12') AS dau,
            count(DISTINCT (date, user_id)) FILTER (date < '2023-10-12') AS user_days,
            count(DISTINCT user_id) FILTER (NOT came) AS vanished_users
        FROM {segments_sql("recent")} GROUP BY ALL)"""

AUDIENCE_DROP_USERS = f"""
    WITH people AS (
        SELECT user_id,
            count(DISTINCT time::DATE) FILTER (time < '2023-10-12') AS prior_days,
            max(time) FILTER (time < '2023-10-12') AS last_seen,
            min(time) FILTER (time >= '2023-10-13') AS next_seen
        FROM {ALL_EVENTS} WHERE time::DATE BETWEEN '2023-10-05' AND '2023-10-19'
        GROUP BY user_id HAVING NOT bool_or(time::DATE = '2023-10-12'))
    SELECT user_id, prior_days, last_seen, max(gender) AS gender, max(age) AS age, max(os) AS os,
        max(source) AS source, next_seen
    FROM people JOIN {ALL_EVENTS} USING (user_id) WHERE time = last_seen GROUP BY ALL"""
