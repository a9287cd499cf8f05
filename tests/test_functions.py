from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.functions import clock, distributions, numbers, text
from feedlens.functions.daysets import DayBitmap
from feedlens.functions.hashing import hash_bucket
from feedlens.periods import Period, QuarterHourRange
from tests.support import to_datetime, day, make_df, collect_sorted_tuples


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_safe_divide_rounds_scaled_double_and_handles_zero_denominator(spark):
    cases = [(1, 8), (3, 8), (23, 40), (1, 0), (0, 0)]
    ratios = [numbers.safe_divide(F.lit(a), F.lit(b), 2) for a, b in cases]
    assert evaluate(spark, *ratios) == [0.12, 0.38, 0.57, None, None]


def test_rounding_does_not_return_negative_zero(spark):
    (rounded,) = evaluate(spark, numbers.round_half_even(F.lit(-0.001), 2))
    assert math.copysign(1, rounded) == 1


@pytest.mark.parametrize("buckets", [50, 7, 64])
def test_hash_bucket_matches_unsigned_xxhash64(spark, buckets):
    rng = random.Random(0)
    ids = {
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    }
    users_df = make_df(spark, "id bigint", [(user,) for user in ids])
    assert dict(users_df.select("id", hash_bucket("id", buckets)).collect()) == {
        user: xxhash.xxh64_intdigest(user.to_bytes(8, "little", signed=True)) % buckets
        for user in ids
    }


def test_int32_ids_are_hashed_as_four_bytes(spark):
    users_df = make_df(spark, "id int", [(0,), (1,), (2,), (3,)])
    assert collect_sorted_tuples(users_df.select("id", hash_bucket("id", 50))) == [
        (0, 22),
        (1, 47),
        (2, 12),
        (3, 7),
    ]


def test_p_values_match_closed_forms(spark):
    actual = evaluate(
        spark,
        distributions.t_two_sided_p_value(F.lit(-2.0), F.lit(1.0)),
        distributions.t_two_sided_p_value(F.lit(3.0), F.lit(2.0)),
        distributions.t_two_sided_p_value(F.lit(0.0), F.lit(9.0)),
        distributions.t_two_sided_p_value(F.lit(1.959964), F.lit(1e9)),
        distributions.normal_two_sided_p_value(F.lit(10.0)),
        distributions.normal_two_sided_p_value(F.lit(-0.3)),
        distributions.chi_square_1df_p_value(F.lit(3.841459)),
        distributions.ks_p_value(F.lit(1.358099e-6), F.lit(10**12)),
        distributions.ks_p_value(F.lit(0.001), F.lit(100)),
    )
    cauchy_p = 1 - 2 * math.atan(2) / math.pi
    two_dof_p = 1 - 3 / math.sqrt(11)
    normal_tail_p = math.erfc(10 / math.sqrt(2))
    assert actual == pytest.approx(
        [cauchy_p, two_dof_p, 1, 0.05, normal_tail_p, 1, 0.05, 0.05, 1], 1e-5, 0
    )


def test_p_values_propagate_nulls(spark):
    null = F.lit(None).cast("double")
    p_values = [
        distributions.t_two_sided_p_value(null, null),
        distributions.normal_two_sided_p_value(null),
        distributions.ks_p_value(null, F.lit(0)),
    ]
    assert evaluate(spark, *p_values) == [None] * 3


def test_formats_numbers_percentages_and_templates(spark):
    assert evaluate(
        spark,
        text.format_number(F.lit(1234567)),
        text.format_number(F.lit(12045.0)),
        text.format_number(F.lit(0.2113)),
        text.format_percent(F.lit(6.25), 1),
        text.format_percent(F.lit(1.5), 2, signed=True),
        text.format_decimal(F.lit(None).cast("double"), 2),
        text.render_template("{b} is 100% {a}", {"a": F.lit("%s"), "b": F.lit("{a}")}),
    ) == ["1,234,567", "12,045", "0.2113", "6.2%", "+1.50%", "n/a", "{a} is 100% %s"]


def test_timestamp_expressions_ignore_daylight_saving(spark):
    rows = [
        (to_datetime("2023-09-03 00:29:59.5"),),
        (to_datetime("1969-12-31 23:59:59"),),
    ]
    buckets_df = make_df(spark, "time timestamp_ntz", rows).select(
        clock.floor_to_quarter_hour().alias("ts")
    )
    round_trip = clock.timestamp_to_ntz(clock.ntz_to_timestamp(F.col("ts")))
    assert collect_sorted_tuples(
        buckets_df.select(round_trip, clock.time_of_day("ts"), clock.iso_weekday("ts"))
    ) == [
        (to_datetime("1969-12-31 23:45"), "23:45", 3),
        (to_datetime("2023-09-03 00:15"), "00:15", 7),
    ]


def test_day_bitmap_spans_multiple_words(spark):
    start_date = day("2023-01-01")
    bitmap = DayBitmap(Period(start_date, start_date + timedelta(130)))
    active_offsets = [0, 63, 64, 127, 128, 130]
    dates_df = make_df(
        spark,
        "date date",
        [(start_date + timedelta(n),) for n in (-1, *active_offsets, 63, 131)],
    )
    bitmap_df = dates_df.agg(bitmap.gather())
    offsets_df = bitmap_df.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(130))))
    assert collect_sorted_tuples(offsets_df.filter(bitmap.holds(F.col("n"))), "n") == [
        (n,) for n in active_offsets
    ]
    assert bitmap_df.select(bitmap.size()).first()[0] == len(active_offsets)


def test_period_and_quarter_hour_range_bounds():
    run_date = day("2023-10-20")
    assert str(Period.before(run_date, 7)) == "2023-10-13..2023-10-19"
    assert str(Period.before(run_date)) == "..2023-10-19"
    assert str(Period.lookback(run_date, 30)) == "2023-09-20..2023-10-20"
    assert str(Period.month_lookback(run_date)) == "2023-09-01..2023-10-19"
    assert (
        QuarterHourRange.since_yesterday(to_datetime("2023-10-20 18:07")).count
        == 96 + 72
    )
    assert QuarterHourRange.closed(run_date, to_datetime("2023-10-20 00:14")).count == 0
    with pytest.raises(ValueError, match="open end"):
        len(Period.before(run_date).days)
