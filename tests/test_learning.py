"""Test ML models against brute-force references and against simple baselines on held-out days."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stridelake.jobs import inputs, users
from stridelake.jobs.inputs import CUTOFF_DAY
from stridelake.jobs.users import RISK_AS_OF_DATE
from stridelake.learning import calories, dropoff, faults, forecast, segments
from stridelake.models.daily import user_day_totals
from stridelake.session import create_dataframe
from tests.comparing import query_to_pandas, collect_sorted
from tests.samples import (
    make_activity_row,
    march_date,
    make_sleep_row,
    make_staged_activity,
    make_staged_sleep,
)
from tests.test_operators import reference_sigma_clip


def load_dated_rows(snapshot: str, condition: str = "true") -> pd.DataFrame:
    activity_pdf = query_to_pandas(
        f"FROM {{landed_activity}} WHERE user_id IS NOT NULL AND {condition}", snapshot
    )
    return activity_pdf.dropna(subset="activity_date")


def reference_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_clipped_steps_match_exact_reference(spark, larger_snapshot):
    activity_pdf = query_to_pandas(
        "FROM raw_activity WHERE id IS NOT NULL AND totalsteps > 0", larger_snapshot
    )
    steps_by_user = activity_pdf.groupby("id").totalsteps
    expected = [
        (user_id, *reference_sigma_clip(steps.tolist()))
        for user_id, steps in steps_by_user
    ]
    assert (
        collect_sorted(users.outlier_clipped_steps(spark, larger_snapshot)) == expected
    )


def test_calorie_model_is_as_accurate_as_least_squares(spark, larger_snapshot):
    features = list(calories.FEATURES)
    pdf = query_to_pandas(
        "FROM {landed_activity} WHERE total_steps BETWEEN 0 AND 100000", larger_snapshot
    )
    pdf = pdf.dropna(subset=["activity_date", *features]).assign(one=1.0)
    is_holdout = pdf.activity_date >= CUTOFF_DAY
    train_pdf = pdf[~is_holdout & (pdf.calories > 0)]
    test_pdf = pdf[is_holdout & (pdf.calories > 0)]
    weights, *_ = np.linalg.lstsq(train_pdf[[*features, "one"]], train_pdf.calories)
    baseline_error = np.linalg.norm(
        test_pdf[[*features, "one"]] @ weights - test_pdf.calories
    )

    result_pdf = users.calorie_model(spark, larger_snapshot).toArrow().to_pandas()
    assert (
        len(result_pdf) == is_holdout.sum()
        and np.isfinite(result_pdf.predicted_calories).all()
    )
    errors = (result_pdf.predicted_calories - result_pdf.calories)[
        result_pdf.calories > 0
    ]
    assert np.linalg.norm(errors) <= 1.01 * baseline_error


@pytest.mark.parametrize("training_days, wanted", [(0, None), (1, 2000), (5, 2000)])
def test_calorie_model_handles_insufficient_or_constant_training_data(
    spark, training_days, wanted
):
    rows = [make_activity_row(1, march_date(-day), 500) for day in range(training_days)]
    rows.append(make_activity_row(1, march_date(1), 9))
    predictions_df = calories.predict_calories(
        make_staged_activity(spark, rows), march_date(1)
    )
    assert collect_sorted(predictions_df, "predicted_calories") == [
        (pytest.approx(wanted),)
    ]


def test_forecast_outperforms_previous_day_baseline(spark, medium_snapshot):
    steps_by_user_day = (
        load_dated_rows(medium_snapshot)
        .groupby(["user_id", "activity_date"])
        .total_steps
    )
    steps_pdf = (
        steps_by_user_day.sum(min_count=1)
        .loc[lambda sums: sums.between(0, 100_000)]
        .reset_index()
    )
    steps_pdf["previous_steps"] = steps_pdf.groupby("user_id").total_steps.shift()
    expected_pdf = steps_pdf[steps_pdf.activity_date >= CUTOFF_DAY].dropna()

    result_pdf = pd.DataFrame(
        collect_sorted(users.next_day_steps_forecast(spark, medium_snapshot))
    )
    assert result_pdf.iloc[:, :4].values.tolist() == expected_pdf.values.tolist()
    actual = result_pdf[2]
    previous = result_pdf[3]
    predicted = result_pdf[4]
    assert (predicted >= 0).all()
    assert (predicted - actual).abs().mean() <= 0.9 * (previous - actual).abs().mean()


def test_forecast_does_not_leak_same_day_or_future_data(spark, odd_snapshot):
    activity_df = inputs.staged_activity(spark, odd_snapshot)
    day = CUTOFF_DAY + timedelta(3)
    perturbed_df = activity_df.withColumn(
        "total_steps", F.expr(f"IF(activity_date < '{day}', total_steps, 7)")
    )
    before, after = (
        collect_sorted(
            forecast.forecast_steps(df, CUTOFF_DAY).where(F.col("activity_date") <= day)
        )
        for df in (activity_df, perturbed_df)
    )
    assert before and [row[-1] for row in before] == pytest.approx(
        [row[-1] for row in after]
    )


def test_dropoff_risk_auc_is_no_worse_than_recent_activity_baseline(
    spark, medium_snapshot
):
    activity_pdf = load_dated_rows(medium_snapshot, "total_steps > 0")
    activity_pdf["offset"] = activity_pdf.activity_date.map(
        lambda day: (day - RISK_AS_OF_DATE).days
    )
    recent_active_days = (
        activity_pdf[activity_pdf.offset.between(-13, 0)]
        .groupby("user_id")
        .offset.nunique()
    )
    retained_users = set(activity_pdf.user_id[activity_pdf.offset.between(1, 28)])

    risk_df = users.dropoff_risk_model(spark, medium_snapshot)
    expected = [
        (user_id, count, user_id not in retained_users)
        for user_id, count in recent_active_days.items()
    ]
    assert collect_sorted(risk_df.drop("risk")) == expected
    risk_pdf = risk_df.toArrow().to_pandas()
    assert risk_pdf.risk.between(0, 1).all()
    baseline_auc = reference_roc_auc(-risk_pdf.recent_active_days, risk_pdf.dropped)
    assert reference_roc_auc(risk_pdf.risk, risk_pdf.dropped) >= baseline_auc - 0.02


def test_dropoff_risk_does_not_leak_future_data(spark, small_snapshot):
    activity_df = inputs.staged_activity(spark, small_snapshot)
    with_future, without_future = (
        dict(
            collect_sorted(dropoff.dropoff_risk(df, RISK_AS_OF_DATE), "user_id", "risk")
        )
        for df in (
            activity_df,
            activity_df.where(F.col("activity_date") <= RISK_AS_OF_DATE),
        )
    )
    assert with_future == pytest.approx(without_future)


def test_segments_converge_with_lower_inertia_than_quartile_splits(
    spark, medium_snapshot
):
    activity_pdf = query_to_pandas(
        "FROM {landed_activity} WHERE total_steps > 0", medium_snapshot
    )
    features = list(segments.MEAN_FEATURES.values())
    means_pdf = activity_pdf.dropna(subset=features).groupby("user_id")[features].mean()
    result_pdf = pd.DataFrame(
        collect_sorted(users.activity_segments(spark, medium_snapshot))
    )
    assert result_pdf.iloc[:, :5].values == pytest.approx(
        means_pdf.reset_index().values, rel=1e-12
    )

    scaled_pdf = means_pdf / means_pdf.std(ddof=0)
    segment_ids = result_pdf[5].values
    assert set(segment_ids) == {0, 1, 2, 3}
    centroids = scaled_pdf.groupby(segment_ids).mean().values
    nearest_ids = np.linalg.norm(scaled_pdf.values[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_ids == segment_ids).mean() >= 0.98

    def compute_inertia(labels) -> float:
        return np.square(
            scaled_pdf - scaled_pdf.groupby(labels).transform("mean")
        ).values.sum()

    for feature in features:
        assert compute_inertia(segment_ids) <= compute_inertia(
            pd.qcut(means_pdf[feature], 4, labels=False)
        )


def test_three_clusters_and_outlier_use_all_four_segments(spark):
    # The outlier's segment starts empty and gains only the outlier, so very few users are reassigned.
    profiles = [
        [float(center), 0.0, 0.0, n / 1e4] for center in (0, 5, 10) for n in range(300)
    ]
    rows = [(profile,) for profile in (*profiles, [5.0, 30.0, 0.0, 0.0])]
    profiles_df = create_dataframe(spark, rows, "profile array<double>")
    centroids = segments._refine_centroids(
        profiles_df, [[float(x), 0.0, 0.0, 0.0] for x in (0, 5, 10, 99)]
    )
    sizes_df = profiles_df.groupBy(segments._nearest_centroid(centroids)).count()
    assert collect_sorted(sizes_df, "count") == [(1,), (300,), (300,), (300,)]


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [
        make_activity_row(user_id, None, 1, minutes=(user_id // 3, 0, 0, 0))
        for user_id in range(5)
    ]
    segments_df = segments.segment_users(make_staged_activity(spark, rows))
    assert collect_sorted(segments_df, "user_id", "segment") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_flags_only_injected_device_faults(spark):
    rng = random.Random(8)

    def make_row(user_id: int, steps: int, **overrides):
        defaults = {
            "distance": steps * rng.uniform(0.00068, 0.00082),
            "minutes": (steps // 500, steps // 400, steps // rng.randint(35, 45), 600),
            "calories": rng.randint(1600, 2000) + steps // 15,
        }
        return make_activity_row(
            user_id, march_date(1), steps, **{**defaults, **overrides}
        )

    activity_rows = [
        make_row(user_id, rng.randrange(20_000)) for user_id in range(10, 500)
    ]
    activity_rows += [
        make_row(1, 9000, distance=400.0),
        make_row(2, 60_000, minutes=(0, 0, 0, 900)),
        make_row(4, 8000),
    ]
    activity_rows += [
        make_row(3, 9000, calories=30_000),
        make_row(5, 200_000, distance=0.0),
        make_row(6, 7000),
    ]
    sleep_rows = [
        make_sleep_row(user_id, march_date(1), 300, rng.randint(380, 520))
        for user_id in range(10, 300)
    ]
    sleep_rows += [
        make_sleep_row(4, march_date(1), 3400, 5000),
        make_sleep_row(6, march_date(1), 5, 450),
    ]

    totals_df = user_day_totals(
        make_staged_activity(spark, activity_rows), make_staged_sleep(spark, sleep_rows)
    )
    ranked_faults = faults.rank_faulty_days(totals_df).collect()
    signals = {row.user_id: row.signal for row in ranked_faults}
    expected = {
        1: "stride",
        2: "pace",
        3: "energy",
        4: "sleep_length",
        6: "sleep_efficiency",
    }
    assert signals == expected
    assert [row.fault_rank for row in ranked_faults] == [1, 2, 3, 4, 5]
    assert sorted(ranked_faults, key=lambda row: -row.fault_score) == ranked_faults
