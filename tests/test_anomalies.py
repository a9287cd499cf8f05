from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from feedlens.operators import anomalies
from feedlens.periods import QUARTER_HOUR
from tests.support import to_datetime, make_df, collect_sorted_tuples

START = to_datetime("2023-10-20 00:00")
SPIKE_SERIES = [10, 12, 11, 15, 14, 18, 13, 40]


def series(spark, **metrics):
    rows = [
        ("feed", name, START + n * QUARTER_HOUR, value)
        for name, values in metrics.items()
        for n, value in enumerate(values)
    ]
    return make_df(
        spark, "service string, metric string, ts timestamp_ntz, value double", rows
    )


def test_spike_triggers_alert_with_bounds_and_deviation(spark):
    (alert,) = anomalies.alerts(series(spark, users=SPIKE_SERIES)).collect()
    assert alert.ts == START + 7 * QUARTER_HOUR
    assert alert[3:] == pytest.approx([40, 1.333333, 25.333333, 2.076923], abs=1e-6)


def test_no_alerts_for_short_constant_or_incomplete_series(spark):
    metrics = {
        "short": [1, 1, 1, 1, 900],
        "flat": [0.1] * 20,
        "gappy": [1, 1, None, 1, 1, 1, 900],
    }
    assert anomalies.alerts(series(spark, **metrics)).isEmpty()


def test_later_buckets_do_not_change_earlier_results(spark):
    expected = collect_sorted_tuples(
        anomalies.detect_anomalies(series(spark, users=SPIKE_SERIES))
    )
    assert (
        collect_sorted_tuples(
            anomalies.detect_anomalies(series(spark, users=[*SPIKE_SERIES, 500, 0]))
        )[:-2]
        == expected
    )


@pytest.mark.parametrize("window", [4, 5, 6])
def test_chart_bands_match_pandas_rolling_quantiles(spark, window):
    values = pd.Series(np.random.default_rng(window).integers(0, 50, 30))
    bands_df = anomalies.chart_bands(series(spark, users=values.tolist()), 3, window)
    q1, q3 = (values.rolling(window, closed="left").quantile(q) for q in (0.25, 0.75))
    expected = (4 * q3 - 3 * q1).rolling(window, center=True, min_periods=1).mean()
    assert np.allclose(
        bands_df.toPandas().sort_values("ts").top, expected, equal_nan=True
    )
