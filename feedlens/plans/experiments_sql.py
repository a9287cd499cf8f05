"""DuckDB SQL for the experiment analyses that do not use random sampling."""

from __future__ import annotations

from feedlens.plans.shared_sql import (
    CTR,
    LIKES,
    VIEWS,
    two_sample_tests_sql,
    mann_whitney,
    normal_p_value_sql,
    round_half_even_sql,
    segments_sql,
    welch,
    with_hash_bucket,
)

_AB_WEEK = "time::DATE BETWEEN '2023-09-28' AND '2023-10-04'"
_AB_SIDE = "if(exp_group = 1, 'control', 'treatment') AS side"
_POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"
_METRIC_AGGS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"
_WELCH_COLUMNS = "n_control, n_treatment, mean_control, mean_treatment, t, p_value"


def _units_sql(predicate: str) -> str:
    return f"(SELECT exp_group, user_id, {_METRIC_AGGS} FROM feed_actions WHERE {predicate} GROUP BY ALL)"


AA_UNITS = _units_sql(
    "time::DATE BETWEEN '2023-09-21' AND '2023-09-27' AND exp_group IN (2, 3)"
)

AB_UNITS = _units_sql(f"{_AB_WEEK} AND exp_group IN (1, 2)")

SMOOTHED_CTR = f"""
    SELECT *, (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr
    FROM {AB_UNITS}
    JOIN (SELECT exp_group, {_POOLED_CTR} AS group_ctr FROM {AB_UNITS} GROUP BY ALL)
    USING (exp_group)"""

BUCKET_CTR = f"""
    SELECT exp_group, bucket, count(*) AS users, sum(likes)::BIGINT AS likes,
        sum(views)::BIGINT AS views, {_POOLED_CTR} AS bucket_ctr
    FROM {with_hash_bucket(AB_UNITS)} GROUP BY exp_group, bucket"""

AB_TEST_REPORT = f"""
    WITH rates AS (
        SELECT 'ctr' AS metric, {_AB_SIDE}, ctr AS value FROM {AB_UNITS}
        UNION ALL SELECT 'smoothed_ctr', {_AB_SIDE}, smoothed_ctr FROM ({SMOOTHED_CTR})
        UNION ALL SELECT 'bucket_ctr', {_AB_SIDE}, bucket_ctr FROM ({BUCKET_CTR})),
    metrics AS (SELECT unnest(['ctr', 'smoothed_ctr', 'bucket_ctr']) AS metric)
    {two_sample_tests_sql("rates", "metrics", "metric")}"""

CTR_HISTOGRAM = f"""
    WITH pooled AS (
        SELECT exp_group, ctr, min(ctr) OVER () AS lo, max(ctr) OVER () AS hi,
            count(*) OVER () AS n,
            quantile_cont(ctr, 0.75) OVER () - quantile_cont(ctr, 0.25) OVER () AS iqr
        FROM {AB_UNITS} WHERE ctr IS NOT NULL),
    placed AS (
        SELECT *,
            least((hi - lo) / (log2(n) + 1), if(iqr > 0, 2 * iqr / cbrt(n), NULL)) AS width,
            if(hi > lo, ceil((hi - lo) / width), 1) AS k,
            if(hi > lo, least(floor((ctr - lo) * k / (hi - lo)), k - 1), 0)::INT AS bin
        FROM pooled)
    SELECT exp_group, bin, lo + bin * (hi - lo) / k AS bin_low,
        lo + (bin + 1) * (hi - lo) / k AS bin_high, count(*) AS users
    FROM placed GROUP BY ALL"""

LINEARIZED_LIKES = f"""
    WITH units AS (
        SELECT *, if(exp_group IN (0, 3), 0, 1) AS control_group
        FROM {_units_sql(_AB_WEEK + " AND exp_group BETWEEN 0 AND 3")}),
    controls(control_group, ctr_control) AS (
        SELECT exp_group, {round_half_even_sql(_POOLED_CTR, 2)} FROM units GROUP BY exp_group)
    SELECT exp_group, user_id, control_group, likes, views, {round_half_even_sql("ctr", 2)} AS ctr, ctr_control,
        {round_half_even_sql("likes - ctr_control * views", 2)} AS linearized_likes
    FROM units LEFT JOIN controls USING (control_group)"""


def _pair_tests_sql(metric_col: str) -> str:
    return welch(
        f"(SELECT *, {metric_col} AS value FROM linear)", "pairs", "control_group"
    )


LINEARIZED_SENSITIVITY = f"""
    WITH pairs(control_group, treatment_group) AS (VALUES (0, 3), (1, 2)),
    linear AS (
        SELECT *, if(exp_group = control_group, 'control', 'treatment') AS side
        FROM ({LINEARIZED_LIKES}))
    SELECT control_group, treatment_group, ctr_control, plain.t AS t_ctr, plain.p_value AS p_ctr,
        additive.t AS t_linearized, additive.p_value AS p_linearized,
        p_linearized < p_ctr AS more_sensitive
    FROM pairs
    LEFT JOIN (SELECT DISTINCT control_group, ctr_control FROM linear) USING (control_group)
    JOIN {_pair_tests_sql("ctr")} AS plain USING (control_group)
    JOIN {_pair_tests_sql("linearized_likes")} AS additive USING (control_group)"""

_SEGMENT_KEYS = "dimension, dimension_value"

EXPERIMENT_SEGMENT_EFFECTS = f"""
    WITH rates AS (
        SELECT {_SEGMENT_KEYS}, {_AB_SIDE}, user_id, {CTR} AS value FROM {segments_sql("feed_actions")}
        WHERE {_AB_WEEK} AND exp_group IN (1, 2) GROUP BY ALL),
    tests AS (SELECT DISTINCT {_SEGMENT_KEYS} FROM rates)
    SELECT {_SEGMENT_KEYS}, {_WELCH_COLUMNS} FROM {welch("rates", "tests", _SEGMENT_KEYS)}"""

AA_DAILY_UNIFORMITY = f"""
    WITH pairs(group_a, group_b) AS (VALUES (0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)),
    rates AS (
        SELECT group_a, group_b, time::DATE AS date,
            if(exp_group = group_a, 'control', 'treatment') AS side, user_id, {CTR} AS value
        FROM feed_actions JOIN pairs ON exp_group IN (group_a, group_b)
        WHERE time < '2023-09-28' GROUP BY ALL),
    pair_days AS (SELECT DISTINCT group_a, group_b, date FROM rates),
    ordered AS (
        SELECT group_a, group_b, p_value AS x,
            row_number() OVER (PARTITION BY group_a, group_b ORDER BY p_value) AS i,
            count(*) OVER (PARTITION BY group_a, group_b) AS n
        FROM {welch("rates", "pair_days", "group_a, group_b, date")} WHERE p_value IS NOT NULL),
    distances AS (
        SELECT group_a, group_b, count(x) AS tests,
            100 * count(*) FILTER (x <= 0.05) / nullif(tests, 0) AS false_positive_pct,
            max(greatest(i / n - x, x - (i - 1) / n)) AS ks_d,
            ks_d * (sqrt(tests) + 0.12 + 0.11 / sqrt(tests)) AS scaled
        FROM pairs LEFT JOIN ordered USING (group_a, group_b) GROUP BY group_a, group_b)
    SELECT *, ks_p < 0.05 AS uniform_rejected FROM (
        SELECT * EXCLUDE (scaled), if(scaled < 0.2, 1, 2 * list_sum(
            [pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)])) AS ks_p
        FROM distances)"""

_ARMS = """(
    SELECT *, 'control' AS side, control_group AS exp_group FROM experiments
    UNION ALL SELECT *, 'treatment', treatment_group FROM experiments)"""

ASSIGNED_EVENTS = f"""(
    SELECT * FROM {_ARMS} JOIN feed_actions USING (exp_group)
    WHERE time::DATE >= start_date AND (end_date IS NULL OR time::DATE <= end_date))"""

EXPERIMENT_UNITS = f"""
    SELECT experiment_id, side, user_id, exp_group, {_METRIC_AGGS}
    FROM {ASSIGNED_EVENTS} GROUP BY ALL"""

EXPERIMENT_ARM_SUMMARY = f"""
    SELECT experiment_id, side, count(user_id) AS users, count(ctr) AS users_with_ctr,
        coalesce(sum(likes), 0)::BIGINT AS likes, coalesce(sum(views), 0)::BIGINT AS views,
        avg(ctr) AS mean_ctr, {_POOLED_CTR} AS pooled_ctr
    FROM {_ARMS} LEFT JOIN ({EXPERIMENT_UNITS}) USING (experiment_id, side)
    GROUP BY experiment_id, side"""

SPLIT_BALANCE_CHECK = f"""
    SELECT *, p_value < 0.05 AS unbalanced FROM (
        SELECT *, {normal_p_value_sql("sqrt(chi_square)")} AS p_value FROM (
            SELECT experiment_id,
                count(DISTINCT user_id) FILTER (side = 'control') AS control_users,
                count(DISTINCT user_id) FILTER (side = 'treatment') AS treatment_users,
                control_users + treatment_users - count(DISTINCT user_id) AS crossover_users,
                (control_users - treatment_users) ** 2 / nullif(control_users + treatment_users, 0)
                    AS chi_square
            FROM experiments LEFT JOIN {ASSIGNED_EVENTS} USING (experiment_id)
            GROUP BY experiment_id))"""

UNIT_VALUES = f"""(
    SELECT experiment_id, side, unnest(['ctr', 'likes', 'views']) AS metric,
        unnest([ctr, likes, views]) AS value
    FROM ({EXPERIMENT_UNITS}))"""

_METRIC_TESTS = """(
    SELECT experiment_id, unnest(['ctr', 'likes', 'views']) AS metric FROM experiments)"""

EXPERIMENTS_WELCH = "SELECT * FROM " + welch(
    UNIT_VALUES, _METRIC_TESTS, "experiment_id, metric"
)

EXPERIMENTS_MANN_WHITNEY = "SELECT * FROM " + mann_whitney(
    UNIT_VALUES, _METRIC_TESTS, "experiment_id, metric"
)

EXPERIMENTS_LINEARIZED = f"""
    WITH rates AS (
        SELECT experiment_id, max(pooled_ctr) FILTER (side = 'control') AS ctr_control,
            max(pooled_ctr) FILTER (side = 'treatment') AS ctr_treatment
        FROM ({EXPERIMENT_ARM_SUMMARY}) GROUP BY ALL),
    linear AS (
        SELECT experiment_id, side, coalesce(likes - ctr_control * views, 0) AS value
        FROM ({EXPERIMENT_UNITS}) JOIN rates USING (experiment_id))
    SELECT experiment_id, n_control, n_treatment, ctr_control, ctr_treatment, t, p_value
    FROM {welch("linear", "experiments", "experiment_id")} JOIN rates USING (experiment_id)"""

EXPERIMENTS_BUCKET_TESTS = f"""
    WITH units AS ({EXPERIMENT_UNITS}),
    rates AS (
        SELECT experiment_id, side, bucket, {_POOLED_CTR} AS value
        FROM {with_hash_bucket("units")} GROUP BY ALL)
    {two_sample_tests_sql("rates", "experiments", "experiment_id")}"""

EXPERIMENT_DAILY_PROGRESS = f"""
    WITH looks AS (
        SELECT experiment_id, unnest(generate_series(
            start_date, least(end_date, DATE '2023-10-19'), INTERVAL 1 DAY))::DATE AS date
        FROM experiments),
    rates AS (
        SELECT experiment_id, date, side, user_id, {CTR} AS value
        FROM looks JOIN {ASSIGNED_EVENTS} USING (experiment_id)
        WHERE time::DATE <= date GROUP BY ALL)
    SELECT experiment_id, date, {_WELCH_COLUMNS}
    FROM {welch("rates", "looks", "experiment_id, date")}"""

EXPERIMENT_POWER_PLAN = f"""
    WITH planned AS (
        SELECT *, least(start_date, DATE '2023-10-20') - 7 AS baseline_start FROM experiments
    ), units AS (
        SELECT experiment_id, side, {CTR} AS ctr, {LIKES} AS likes, {VIEWS} AS views
        FROM planned, (VALUES ('control'), ('treatment')) sides(side), feed_actions
        WHERE exp_group = if(side = 'control', control_group, treatment_group)
            AND time::DATE BETWEEN baseline_start AND baseline_start + 6
        GROUP BY experiment_id, side, user_id
    ), measured AS (
        SELECT experiment_id, metric, baseline_start, side,
            CASE metric WHEN 'ctr' THEN ctr WHEN 'likes' THEN likes ELSE views END AS value
        FROM (SELECT *, unnest(['ctr', 'likes', 'views']) AS metric FROM planned)
            LEFT JOIN units USING (experiment_id)
    )
    SELECT experiment_id, metric, baseline_start,
        count(value) FILTER (side = 'control') AS n_control,
        count(value) FILTER (side = 'treatment') AS n_treatment,
        avg(value) AS mean, stddev_samp(value) AS sd,
        2.801585 * sd * sqrt(1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0))
            AS detectable_change,
        2 * pow(2.801585 * sd / nullif(0.05 * mean, 0), 2) AS users_needed
    FROM measured GROUP BY experiment_id, metric, baseline_start"""
