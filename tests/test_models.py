"""Model tests: exact fits are checked against NumPy, and predictions are scored on holdout trips."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake.models.anomalies import trip_anomaly_scores
from meterlake.models.clusters import zone_demand_clusters
from meterlake.models.duration import predict_minutes
from meterlake.models.fares import fare_elasticities
from meterlake.models.forecast import zone_demand_forecast
from meterlake.models.tips import TIP_RECORDED, predict_tipping, predict_tips
from meterlake.queries import inputs, models
from tests.datasets import MONDAY, make_silver_df, make_trip
from tests.support import assert_same_rows, rows, reference_valid_trips

LAST_WEEK = date(2025, 1, 25)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_fare_elasticities_match_numpy_least_squares(spark, any_data):
    result = {
        row[0]: row[1:]
        for row in rows(models.fare_regression_by_payment(spark, any_data))
    }
    for payment_type, trips in reference_valid_trips(any_data).groupby(
        "payment_type", dropna=False
    ):
        count, *fit = result.pop(None if pd.isna(payment_type) else payment_type)
        assert count == len(trips)
        if count < 30:
            assert fit == [None] * 4
            continue
        design_matrix = np.log(
            np.c_[np.full(count, np.e), trips.trip_distance, trips.exact_duration / 60]
        )
        log_fares = np.log(trips.fare_amount.to_numpy())
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, log_fares)
        assert fit == pytest.approx(
            [*coefficients, 1 - rss / count / log_fares.var()], abs=1e-9
        )
    assert not result


def test_collinear_features_give_null_fit_and_constant_fare_gives_null_r2(spark):
    steps = range(1, 41)
    trips = [
        *(
            make_trip(minutes=3 * n, trip_distance=n / 10, fare_amount=n + 3.0)
            for n in steps
        ),
        *(make_trip(minutes=n, fare_amount=n + 3.0, payment_type=2) for n in steps),
        *(make_trip(minutes=n, trip_distance=1 + n % 7, payment_type=3) for n in steps),
    ]
    assert_same_rows(
        fare_elasticities(make_silver_df(spark, trips)),
        [
            (1, 40, *[None] * 4),
            (2, 40, *[None] * 4),
            (3, 40, np.log(10), 0.0, 0.0, None),
        ],
    )


def test_every_holdout_trip_has_prediction_in_valid_range(spark, awkward_data):
    trips = reference_valid_trips(awkward_data)
    holdout = trips[trips.pickup_date >= LAST_WEEK]
    duration_predictions = table(models.trip_duration_model(spark, awkward_data))
    assert sorted(duration_predictions.actual_minutes) == sorted(holdout.duration / 60)
    assert duration_predictions.predicted_minutes.between(0.1, 1000).all()

    card_trips = holdout[(holdout.payment_type == 1) & holdout.tip.notna()]
    tipping_predictions = table(models.card_tip_classifier(spark, awkward_data))
    assert Counter(tipping_predictions.tipped) == Counter(card_trips.tip > 0)
    assert tipping_predictions.tip_probability.between(0, 1).all()

    tip_estimates = table(models.cash_tip_estimate(spark, awkward_data))
    assert sorted(tip_estimates.location_id) == sorted(set(trips.origin))
    assert tip_estimates.cash_trips.sum() == (trips.payment_type == 2).sum()
    assert tip_estimates.holdout_trips.sum() == len(card_trips)
    assert tip_estimates.holdout_tips.sum() == pytest.approx(card_trips.tip.sum())
    assert tip_estimates.estimated_cash_tips.between(
        0, 300 * tip_estimates.cash_trips
    ).all()


def test_empty_training_set_gives_empty_or_zero_predictions(spark):
    empty_df = make_silver_df(spark, [])
    trips_df = make_silver_df(spark, [make_trip()])
    assert predict_minutes(empty_df, trips_df).isEmpty()
    assert predict_tipping(empty_df, trips_df).isEmpty()
    assert predict_tips(empty_df, trips_df).first().predicted_tip == 0


@pytest.mark.parametrize("tip", [0.0, 2.0])
def test_models_trained_on_single_trip_score_unseen_zone(spark, tip):
    train_df = make_silver_df(spark, [make_trip(tip_amount=tip)])
    unseen_df = make_silver_df(
        spark, [make_trip(datetime(2025, 1, 26), 1, (200, 201), vendorid=None)]
    )
    assert predict_minutes(
        train_df, unseen_df
    ).first().predicted_minutes == pytest.approx(12.5)
    assert predict_tips(train_df, unseen_df).first().predicted_tip == pytest.approx(tip)
    assert (predict_tipping(train_df, unseen_df).first().tip_probability > 0.5) == (
        tip > 0
    )


def test_duration_model_outperforms_median_baseline(spark, medium_data):
    trips = reference_valid_trips(medium_data)
    median_minutes = trips[trips.pickup_date < LAST_WEEK].duration.median() / 60
    result = table(models.trip_duration_model(spark, medium_data))
    median_abs_error = (result.predicted_minutes - result.actual_minutes).abs().median()
    assert (
        median_abs_error
        <= 0.6 * (median_minutes - result.actual_minutes).abs().median()
    )


def test_tip_classifier_meets_auc_and_calibration_thresholds(spark, medium_data):
    result = table(models.card_tip_classifier(spark, medium_data))
    num_positive = result.tipped.sum()
    num_negative = (~result.tipped).sum()
    auc = (
        result.tip_probability.rank()[result.tipped].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.7
    assert result.tip_probability.mean() == pytest.approx(
        result.tipped.mean(), abs=0.02
    )


def test_zone_tip_estimates_outperform_mean_baseline(spark, medium_data):
    trips = reference_valid_trips(medium_data)
    mean_tip = trips[
        (trips.pickup_date < LAST_WEEK) & (trips.payment_type == 1)
    ].tip.mean()
    result = table(models.cash_tip_estimate(spark, medium_data))
    total_abs_error = (result.holdout_predicted - result.holdout_tips).abs().sum()
    assert (
        total_abs_error
        < 0.7 * (mean_tip * result.holdout_trips - result.holdout_tips).abs().sum()
    )


def test_forecast_covers_every_hour_for_every_training_zone(spark, any_data):
    trips = reference_valid_trips(any_data)
    pickup_counts = Counter(zip(trips.origin, trips.pickup_date, trips.pickup_hour))
    start = datetime(2025, 1, 25)
    expected = [
        (
            zone,
            ts,
            *(
                pickup_counts[zone, ts.date() - timedelta(lag_days), ts.hour]
                for lag_days in (0, 7)
            ),
        )
        for zone in set(trips[trips.pickup_date < LAST_WEEK].origin)
        for ts in (start + timedelta(hours=hours) for hours in range(168))
    ]
    result = rows(models.zone_demand_forecast(spark, any_data))
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < np.inf for row in result)


def test_forecast_outperforms_naive_baselines_without_data_leakage(spark, medium_data):
    train_df = inputs.load_silver(spark, medium_data).where(
        F.col("pickup_date") < LAST_WEEK
    )
    train_only_forecast_df = zone_demand_forecast(train_df, date(2025, 1, 1), LAST_WEEK)
    forecast_df = models.zone_demand_forecast(spark, medium_data)
    assert_same_rows(
        forecast_df.drop("actual_trips"), train_only_forecast_df.drop("actual_trips")
    )

    result = table(forecast_df)
    hourly_mean = (
        result.location_id.map(dict(rows(train_df.groupBy("pulocationid").count())))
        / 576
    )
    model_mse, seasonal_naive_mse, hourly_mean_mse = (
        ((predictions - result.actual_trips) ** 2).mean()
        for predictions in (
            result.predicted_trips,
            result.week_before_trips,
            hourly_mean,
        )
    )
    assert model_mse <= 0.7 * seasonal_naive_mse and model_mse <= 0.9 * hourly_mean_mse


def test_every_zone_is_assigned_to_nearest_centroid(spark, any_data):
    trips = reference_valid_trips(any_data)
    counts = {zone: np.zeros(48) for zone in trips.origin}
    for zone, hour, weekday in zip(trips.origin, trips.pickup_hour, trips.pickup_dow):
        counts[zone][hour + 24 * (weekday > 5)] += 1

    result = rows(models.zone_demand_clusters(spark, any_data))
    zones_by_cluster = {}
    for zone, _, _, cluster, _ in result:
        zones_by_cluster.setdefault(cluster, []).append(zone)
    assert len(result) == len(counts) and len(zones_by_cluster) == min(5, len(counts))
    counts_by_cluster = {
        label: sum(counts[zone] for zone in zones)
        for label, zones in zones_by_cluster.items()
    }
    for zone, trip_count, peak_hour, cluster, squared_distance in result:
        zone_counts = counts[zone]
        distances = {
            label: (
                (
                    zone_counts / zone_counts.sum()
                    - cluster_counts / cluster_counts.sum()
                )
                ** 2
            ).sum()
            for label, cluster_counts in counts_by_cluster.items()
        }
        assert (trip_count, peak_hour) == (
            zone_counts.sum(),
            (zone_counts[:24] + zone_counts[24:]).argmax(),
        )
        assert cluster == min(zones_by_cluster[cluster])
        assert squared_distance == pytest.approx(distances[cluster])
        assert distances[cluster] <= min(distances.values()) + 1e-12


def test_identical_demand_profiles_are_not_split_across_clusters(spark):
    evening = MONDAY + timedelta(hours=12)
    trips = [
        make_trip(pickup, route=(n, 1))
        for n in (1, 2, 2, 2)
        for pickup in (MONDAY, evening, evening)
    ]
    clusters_df = zone_demand_clusters(
        make_silver_df(spark, [*trips, make_trip(route=(3, 1))])
    )
    assert_same_rows(
        clusters_df, [(1, 3, 20, 1, 0.0), (2, 9, 20, 1, 0.0), (3, 1, 8, 3, 0.0)]
    )


def test_every_trip_has_finite_anomaly_score(spark, any_data):
    scores = table(models.trip_anomaly_scores(spark, any_data))
    assert len(scores) == len(reference_valid_trips(any_data))
    assert np.isfinite(scores.anomaly_score).all()


def test_injected_meter_faults_are_flagged_with_expected_signal(spark, medium_data):
    trips_df = inputs.load_silver(spark, medium_data)
    sample_df = trips_df.where("pickup_date = DATE '2025-01-15' AND pickup_hour = 17")
    faults = {
        -1: ("fare_too_high", {"fare_amount": F.expr("fare_amount * 10")}),
        -2: ("distance_too_high", {"trip_distance": F.expr("trip_distance * 100")}),
        -3: (
            "duration_too_high",
            {
                "tpep_dropoff_datetime": F.expr(
                    "tpep_dropoff_datetime + INTERVAL 23 HOURS"
                )
            },
        ),
    }
    for vendor_id, (_, overrides) in faults.items():
        trips_df = trips_df.union(
            sample_df.withColumns({**overrides, "vendorid": F.lit(vendor_id)})
        )

    scores = table(trip_anomaly_scores(trips_df))
    assert scores[scores.vendorid > 0].is_anomaly.mean() < 0.02
    for vendor_id, (signal, _) in faults.items():
        fault_scores = scores[scores.vendorid == vendor_id]
        assert fault_scores.is_anomaly.mean() > 0.9
        assert (fault_scores.main_signal == signal).mean() > 0.9


def test_predictions_increase_monotonically_with_distance_and_fare(spark, medium_data):
    train_df = inputs.load_silver(spark, medium_data)
    long_distance_df = make_silver_df(
        spark, [make_trip(trip_distance=miles) for miles in (25.0, 60.0, 120.0, 1e300)]
    )
    high_fare_df = make_silver_df(
        spark, [make_trip(fare_amount=fare) for fare in (150.0, 300.0, 600.0, 1e300)]
    )
    durations_df = predict_minutes(train_df, long_distance_df).select(
        "trip_distance", "predicted_minutes"
    )
    tips_df = predict_tips(train_df.where(TIP_RECORDED), high_fare_df).select(
        "fare_amount", "predicted_tip"
    )
    for predictions_df in (durations_df, tips_df):
        values = np.array(sorted(rows(predictions_df)))[:, 1]
        assert np.isfinite(values).all() and (values[1:] > 1.2 * values[:-1]).all()


def test_tip_classifier_learns_separate_effect_per_vendor(spark):
    trips_df = make_silver_df(
        spark, [make_trip(vendorid=1), make_trip(vendorid=65, tip_amount=0.0)] * 100
    )
    probabilities = dict(
        rows(predict_tipping(trips_df, trips_df).select("vendorid", "tip_probability"))
    )
    assert probabilities[1] > 0.8 and probabilities[65] < 0.2
