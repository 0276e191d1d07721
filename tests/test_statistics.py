"""Test jobs with no exact SQL equivalent using brute force, error bounds and holdout accuracy."""

import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from statmirror.defaults import QUARTERS
from statmirror.operators import clustering, forecasting
from statmirror.operators.clipping import clip_outliers
from statmirror.operators.quality import estimate_series_counts
from statmirror.plans import models, quality
from statmirror.plans.shared_sql import POPULATION
from statmirror.sources.reports import read_report
from tests.support import model
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import make_df, read_rows


def compute_expected_clipped_stats(values):
    retained, iterations = list(values), 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        len(retained),
        len(values) - len(retained),
        iterations,
        float(statistics.mean(retained)),
        stddev,
    )


def group_quarterly_values(data_dir, by):
    grouped = defaultdict(list)
    for (series_id, year, period), values in model.read_observation_values(
        data_dir
    ).items():
        if period != "Q05":
            grouped[{"series": series_id, "year": year}[by]] += values
    return grouped


def test_clipping_matches_exact_arithmetic(spark, data_dir):
    values_by_series = group_quarterly_values(data_dir, by="series")
    expected = [
        (name, *compute_expected_clipped_stats(values))
        for name, values in values_by_series.items()
    ]
    assert_rows_equal(quality.clipped_series_stats(spark, data_dir), expected)


def test_clipping_handles_floating_point_edge_cases(spark):
    rng = random.Random(3)
    series = {
        "single": [4.2],
        "flat": [0.1] * 30,
        "flat but one": [0.1] * 30 + [1e9],
        "far from zero": [1e9 + step / 8 for step in range(20)] + [1e9 + 50],
        "on the limit": [0.0] * 17 + [1.0, -1.0],
        "nested slips": [round(rng.uniform(9, 11), 1) for _ in range(60)]
        + [100.0, 10_000.0],
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    assert_rows_equal(
        clip_outliers(make_df(spark, "series_id string, value double", rows)),
        [
            (name, *compute_expected_clipped_stats(list(map(Fraction, values))))
            for name, values in series.items()
        ],
    )


def test_quantiles_are_input_values_within_one_percent_rank_error(spark, larger_dir):
    values_by_year = group_quarterly_values(larger_dir, by="year")
    rows = quality.approx_value_quantiles(spark, larger_dir).collect()
    assert {row.year: row.n for row in rows} == {
        year: len(v) for year, v in values_by_year.items()
    }
    for row in rows:
        values = np.array(values_by_year[row.year], dtype=float)
        for probability, quantile in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert quantile in values
            assert (
                np.mean(values < quantile) - 0.01
                <= probability
                <= np.mean(values <= quantile) + 0.01
            )


def test_series_counts_are_within_five_percent_at_every_rollup_level(spark, larger_dir):
    row_counts = Counter()
    series_ids = defaultdict(set)
    for (series_id, year, period), values in model.read_observation_values(
        larger_dir
    ).items():
        for rollup_key in ((year, period), (year, None), (None, None)):
            row_counts[rollup_key] += len(values)
            series_ids[rollup_key].add(series_id)
    actual = quality.approx_series_counts(spark, larger_dir).collect()
    assert {row[:2]: row.n for row in actual} == row_counts
    for row in actual:
        assert row.series_count == pytest.approx(
            len(series_ids[row[:2]]), rel=0.05, abs=2
        )


def test_series_counts_stay_accurate_beyond_sketch_size_and_ignore_duplicates(spark):
    df = spark.range(600_000).selectExpr(
        "string(id div 2) as series_id", "id div 200000 as year", "'Q01' as period"
    )
    counts_df = estimate_series_counts(df.coalesce(1))
    for row in counts_df.collect():
        assert row.series_count == pytest.approx(row.n / 2, rel=0.05)
    counts_with_duplicates_df = estimate_series_counts(df.union(df).repartition(5))
    assert_rows_equal(
        counts_with_duplicates_df.drop("n"), counts_df.drop("n").collect()
    )


def test_audit_sample_draws_twenty_source_rows_uniformly_per_stratum(spark, larger_dir):
    def serialize_row(row):
        return repr(
            [row[c] for c in ("series_id", "year", "period", "value", "footnote_codes")]
        )

    def get_stratum(row):
        return row["year"], (row["period"] or "").strip() == "Q05"

    source_rows = read_rows(larger_dir, "observations")
    sample = quality.audit_sample(spark, larger_dir).collect()
    stratum_sizes = Counter(map(get_stratum, source_rows))
    assert Counter((r.year, r.removed) for r in sample) == {
        g: min(n, 20) for g, n in stratum_sizes.items()
    }
    assert Counter(map(serialize_row, sample)) <= Counter(
        map(serialize_row, source_rows)
    )
    for column in ("series_id", "period"):
        observed, expected = Counter(row[column] for row in sample), Counter()
        for row in source_rows:
            expected[row[column]] += min(1, 20 / stratum_sizes[get_stratum(row)])
        assert all(
            abs(observed[key] - e) <= 5 + 5 * math.sqrt(e)
            for key, e in expected.items()
        )


def test_population_forecast_beats_naive_baseline(spark, larger_dir, tmp_path):
    populations = defaultdict(dict)
    for endpoint, year, count in run_sql(f"WITH {POPULATION} FROM figures", larger_dir)[
        1
    ]:
        populations[endpoint][year] = count
    training_years = {
        e: sorted(year for year in counts if year <= 2018)
        for e, counts in populations.items()
    }
    rows = models.population_forecast(spark, larger_dir, str(tmp_path)).collect()
    horizons = [(2019, 2018), (2020, 2018), (2021, 2020), (2022, 2020)]
    eligible = [
        endpoint for endpoint, years in training_years.items() if len(years) >= 3
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (e, *h) for e in eligible for h in horizons
    )

    errors = []
    for endpoint, year, cutoff, estimate in rows:
        actual = populations[endpoint].get(year, 0)
        baseline = populations[endpoint][training_years[endpoint][-1]]
        if cutoff == 2018 and actual > 0:
            errors.append(
                (abs(estimate - actual) / actual, abs(baseline - actual) / actual)
            )
    forecast_mape, baseline_mape = np.mean(errors, axis=0).tolist()
    assert forecast_mape <= 0.6 * baseline_mape
    report_df = read_report(spark, str(tmp_path), "population_forecast_error")
    assert_rows_equal(
        report_df,
        [(len(errors), forecast_mape, baseline_mape, forecast_mape / baseline_mape)],
    )
    assert read_report(spark, str(tmp_path), "population_estimates").count() == 2 * len(
        eligible
    )


def test_population_forecast_ignores_years_after_cutoff_and_handles_extreme_values(
    spark,
):
    populations = {
        "steady": {2015: 1000, 2016: 1100, 2018: 1331, 2019: 5},
        "negative": {2016: 5, 2017: 0, 2018: -5},
        "ancient": {1: 1, 2: 10**9, 3: 10**18},
        "short": {2017: 1, 2018: 2, 2019: 3},
    }
    rows = [
        (name, *pair) for name, years in populations.items() for pair in years.items()
    ]
    df = make_df(spark, "endpoint string, year bigint, population bigint", rows)
    forecasts_df = forecasting.forecast_population(df, [2018], 1)
    estimates = dict(forecasts_df.select("endpoint", "estimate").collect())
    assert math.isfinite(estimates.pop("ancient"))
    assert estimates == {"steady": pytest.approx(1464.1), "negative": 0.0}


def test_series_forecast_beats_seasonal_naive_baseline(spark, larger_dir, tmp_path):
    means = {
        k: float(statistics.mean(v))
        for k, v in model.read_observation_values(larger_dir).items()
    }
    required_quarters = [
        (year, quarter) for year in (2019, 2020, 2021) for quarter in QUARTERS
    ]
    eligible = [
        s
        for s in {key[0] for key in means}
        if all((s, *q) in means for q in required_quarters)
    ]
    rows = models.series_forecast(spark, larger_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s, q) for s in eligible for q in QUARTERS
    )

    forecast_errors = Counter()
    baseline_errors = Counter()
    for series_id, period, forecast in rows:
        assert math.isfinite(forecast)
        if (actual := means.get((series_id, 2022, period))) is not None:
            forecast_errors[series_id] += abs(forecast - actual)
            baseline_errors[series_id] += abs(means[series_id, 2021, period] - actual)
    ratio = statistics.median(
        forecast_errors[s] / b for s, b in baseline_errors.items() if b >= 1e-6
    )
    assert ratio <= 0.95
    report_row = read_report(spark, str(tmp_path), "series_forecast_error").first()
    assert report_row.ratio == pytest.approx(ratio, abs=0.01)


def test_series_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def compute_true_value(year, quarter):
        return 100 + 0.5 * (4 * (year - 2016) + quarter) + (3, -1, 0, -2)[quarter]

    rows = [
        ("S", y, QUARTERS[q], compute_true_value(y, q))
        for y in range(2016, 2022)
        for q in range(4)
    ]
    rows += [("S", 2022, "Q01", 1e9), ("too short", 2021, "Q01", 1.0)]
    df = make_df(
        spark, "series_id string, year bigint, period string, value double", rows
    )
    assert_rows_equal(
        forecasting.forecast_quarters(df, 2022).select(
            "series_id", "period", "forecast"
        ),
        [("S", QUARTERS[q], compute_true_value(2022, q)) for q in range(4)],
    )


def test_forecasts_use_full_history(spark):
    counts = {year: 1000 * 2 ** (year - 1990) for year in range(1990, 2011)}
    counts |= {**dict.fromkeys(range(2011, 2018), 0), 2018: 1000}
    population_df = make_df(spark, "year bigint, population bigint", counts.items())
    forecasts_df = forecasting.forecast_population(
        population_df.selectExpr("'e' endpoint", "*"), [2018], 1
    )
    assert_rows_equal(forecasts_df.select("estimate"), [(2000.0,)])

    years = [*range(1990, 2016), 2019, 2020, 2021]
    rows = [
        ("S", y, q, 4.0 * (y < 2016 and q == "Q01")) for y in years for q in QUARTERS
    ]
    series_df = make_df(
        spark, "series_id string, year bigint, period string, value double", rows
    )
    forecasts = dict(
        forecasting.forecast_quarters(series_df, 2022)
        .select("period", "forecast")
        .collect()
    )
    assert forecasts["Q01"] - forecasts["Q02"] == pytest.approx(4)


def test_clusters_explain_most_of_the_variance(spark, larger_dir, tmp_path):
    sums = model.yearly_sums(model.read_observation_values(larger_dir))
    years = range(2013, 2023)
    profiles = {}
    for series_id in {key[0] for key in sums}:
        values = np.array([sums.get((series_id, year), np.nan) for year in years])
        if values.min() < values.max():
            profiles[series_id] = (values - values.mean()) / values.std(ddof=1)
    labels = dict(models.series_clusters(spark, larger_dir, str(tmp_path)).collect())
    assert labels.keys() == profiles.keys() and set(labels.values()) <= set(range(6))

    used_labels = set(labels.values())
    members = {
        label: np.array([profiles[s] for s in profiles if labels[s] == label])
        for label in used_labels
    }
    inertia = sum(len(points) * points.var(axis=0).sum() for points in members.values())
    assert (
        inertia <= 0.45 * len(profiles) * np.var(list(profiles.values()), axis=0).sum()
    )
    assert_rows_equal(
        read_report(spark, str(tmp_path), "cluster_profiles"),
        [
            (cluster, year, len(points), mean)
            for cluster, points in members.items()
            for year, mean in zip(years, points.mean(axis=0).tolist())
        ],
    )


def test_equal_profiles_share_a_label_with_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = spark.range(6).selectExpr(
        "id as series_id", "array(double(id > 2)) as profile"
    )
    assignments_df = clustering.assign_clusters(profiles_df, 6, seed=1)
    assert assignments_df.select("profile", "cluster").distinct().count() == 2
