"""SQL fragments shared by the DuckDB reference queries for the entry points.

The queries read views named after the input tables and use the default settings. They favor
clear correctness over performance and share no code with the Spark operators.
"""

from __future__ import annotations

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"

ALL_EVENTS = """(
    SELECT 'feed' AS service, * FROM feed_actions
    UNION ALL BY NAME
    SELECT 'messenger' AS service, * FROM message_actions)"""

QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, time)"


def round_half_even_sql(expr: str, digits: int) -> str:
    """Build SQL that rounds ``expr`` to ``digits`` decimals, half to even on the scaled double."""
    scaled = f"(({expr}) * 1e{digits})"
    rounded = f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled}))"
    return f"({rounded} / 1e{digits} + 0e0)"


def days(start_date: str, end_date: str) -> str:
    """Build a date spine subquery with one ``date`` per day, bounds inclusive."""
    bounds = f"DATE '{start_date}', DATE '{end_date}'"
    return f"(SELECT unnest(generate_series({bounds}, INTERVAL 1 DAY))::DATE AS date)"


def quarter_hours(start_ts: str, end_ts: str) -> str:
    """Build a time spine subquery with one ``ts`` every 15 minutes, bounds inclusive."""
    bounds = f"TIMESTAMP '{start_ts}', TIMESTAMP '{end_ts}'"
    return f"(SELECT unnest(generate_series({bounds}, INTERVAL 15 MINUTE)) AS ts)"


def segments_sql(
    table: str, dimensions: tuple[str, ...] = ("gender", "age", "os", "source")
) -> str:
    """Build SQL repeating each row per dimension, adding ``dimension`` and ``dimension_value``."""
    queries = [
        f"SELECT '{name}' AS dimension, coalesce({name}::VARCHAR, 'unknown') AS dimension_value, * "
        f"FROM {table}"
        for name in dimensions
    ]
    return "(" + " UNION ALL ".join(queries) + ")"


def _incomplete_beta_sql(x: str, a: str, b: str) -> str:
    """Build SQL for the regularized incomplete beta function.

    Uses backward evaluation of the continued fraction in Abramowitz and Stegun 26.5.8.
    """
    m = "(k // 2)"
    term = (
        f"if(k % 2 = 0, {m} * ({b} - {m}), -({a} + {m}) * ({a} + {b} + {m})) * {x}"
        f" / (({a} + k - 1) * ({a} + k))"
    )
    terms = f"[{term} FOR k IN range(600, 0, -1)]"
    fraction = f"list_reduce({terms}, lambda rest, d: 1 + d / rest, 1e0)"
    scale = f"exp(lgamma({a} + {b}) - lgamma({a}) - lgamma({b}))"
    return f"(pow({x}, {a}) * pow(1 - {x}, {b}) * {scale} / {a} / {fraction})"


STUDENT_T_P_VALUE = f"""CASE
    WHEN t * t > 3 THEN {_incomplete_beta_sql("(dof / (dof + t * t))", "(dof / 2)", "5e-1")}
    WHEN t * t <= 3 THEN 1 - {_incomplete_beta_sql("(t * t / (dof + t * t))", "5e-1", "(dof / 2)")}
END"""


def normal_p_value_sql(z: str) -> str:
    """Build SQL for a two-sided p-value: twice the normal tail above ``z``, capped at 1.

    Uses Abramowitz and Stegun 26.2.10 and 26.2.14.
    """
    term = f"pow(-5e-1, k) * pow({z}, 2 * k + 1) / gamma(k + 1) / (2 * k + 1)"
    series = f"list_sum([{term} FOR k IN range(60)])"
    fraction = (
        f"list_reduce(range(400, 0, -1)::DOUBLE[], lambda rest, k: {z} + k / rest, {z})"
    )
    return f"""CASE
        WHEN {z} <= 0 THEN 1e0
        WHEN {z} < 2 THEN 1 - sqrt(2 / pi()) * {series}
        ELSE sqrt(2 / pi()) * exp(-{z} * {z} / 2) / {fraction}
    END"""


def welch(samples: str, comparisons: str, keys: str) -> str:
    """Build SQL for Welch's t-test of ``value``, control vs. treatment, for each comparison."""
    group_stats = ", ".join(
        f"""count(value) FILTER (side = '{side}') AS n_{side},
            avg(value) FILTER (side = '{side}') AS mean_{side},
            var_samp(value) FILTER (side = '{side}') / n_{side} AS noise_{side},
            count(DISTINCT value) FILTER (side = '{side}') > 1 AS varies_{side}"""
        for side in ("control", "treatment")
    )
    return f"""(
        SELECT *, {STUDENT_T_P_VALUE} AS p_value FROM (
            SELECT {keys}, n_control, n_treatment, mean_control, mean_treatment,
                CASE WHEN n_control > 1 AND n_treatment > 1 AND (varies_control OR varies_treatment)
                    THEN (mean_control - mean_treatment) / sqrt(noise_control + noise_treatment)
                END AS t,
                CASE WHEN t IS NOT NULL THEN (noise_control + noise_treatment) ** 2 / (
                    noise_control ** 2 / (n_control - 1) + noise_treatment ** 2 / (n_treatment - 1))
                END AS dof
            FROM (
                SELECT {keys}, {group_stats}
                FROM {comparisons} LEFT JOIN {samples} USING ({keys}) GROUP BY {keys})))"""


def mann_whitney(samples: str, comparisons: str, keys: str) -> str:
    """Build SQL for the Mann-Whitney U test of each comparison, using the control rank sum."""
    return f"""(
        SELECT *, {normal_p_value_sql("z")} AS p_value FROM (
            SELECT {keys}, n_control, n_treatment,
                CASE WHEN n_control > 0 AND n_treatment > 0 AND levels > 1
                    THEN rank_sum - n_control * (n_control + 1) / 2
                END AS u,
                (abs(u - n_control * n_treatment / 2) - 0.5) / sqrt(greatest(0,
                    n_control * n_treatment / 12 * (n + 1 - ties / nullif(n * (n - 1), 0)))) AS z
            FROM (
                SELECT {keys},
                    count(value) FILTER (side = 'control') AS n_control,
                    count(value) FILTER (side = 'treatment') AS n_treatment,
                    count(value) AS n,
                    count(DISTINCT value) AS levels,
                    sum(first_rank + (tied - 1) / 2) FILTER (side = 'control') AS rank_sum,
                    sum(tied * tied - 1)::DOUBLE AS ties
                FROM {comparisons} LEFT JOIN (
                    SELECT *,
                        rank() OVER (PARTITION BY {keys} ORDER BY value) AS first_rank,
                        count(*) OVER (PARTITION BY {keys}, value) AS tied
                    FROM {samples} WHERE value IS NOT NULL) USING ({keys})
                GROUP BY {keys})))"""


def two_sample_tests_sql(samples: str, comparisons: str, keys: str) -> str:
    """Build SQL returning one Welch and one Mann-Whitney result per row of ``comparisons``."""
    return f"""
        SELECT {keys}, 'welch' AS test, n_control, n_treatment, t AS statistic, p_value
        FROM {welch(samples, comparisons, keys)}
        UNION ALL
        SELECT {keys}, 'mann_whitney', n_control, n_treatment, u, p_value
        FROM {mann_whitney(samples, comparisons, keys)}"""


# The five primes of the XXH64 specification.
XXH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def with_hash_bucket(table: str) -> str:
    """Build a subquery adding ``bucket``: XXH64 (seed 0) of the 8-byte ``user_id``, modulo 50."""
    p1, p2, p3, p4, p5 = (f"{prime}::UHUGEINT" for prime in XXH64_PRIMES)
    modulus = f"{2**64}::UHUGEINT"

    def shift_right(bits: int) -> str:
        return f"(h >> {bits}::UHUGEINT)"

    def rotate_left(bits: int) -> str:
        return f"((h << {bits}::UHUGEINT) | {shift_right(64 - bits)})"

    steps = [
        f"h * {p2}",
        rotate_left(31),
        f"xor(h * {p1} % {modulus}, {p5} + 8::UHUGEINT)",
        rotate_left(27),
        f"h * {p1} + {p4}",
        f"xor(h, {shift_right(33)}) * {p2}",
        f"xor(h, {shift_right(29)}) * {p3}",
        f"xor(h, {shift_right(32)})",
    ]
    hash_query = f"SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {modulus} AS h FROM {table}"
    for step in steps:
        hash_query = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({hash_query})"
    return (
        f"(SELECT * EXCLUDE (h), (h % 50::UHUGEINT)::INT AS bucket FROM ({hash_query}))"
    )
