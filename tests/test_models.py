"""Tests for ML model accuracy on held-out data and behavior on degenerate input."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NOON, noon_plus, make_facts_df, payment_fact, reading, values
from tidemill.functions.times import HOUR
from tidemill.operators.climate import cluster_devices, forecast_temperature
from tidemill.operators.declines import score_decline_risk, filter_settled_payments
from tidemill.operators.kmeans import cluster_points
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.plans.payments import decline_risk_model
from tidemill.plans.sensors import device_behavior_clusters, temperature_forecast


def make_device_readings_df(spark, climates):
    rows = [
        reading(NOON, f"{i:03d}", temperature_c=temperature, humidity_pct=humidity)
        for i, (temperature, humidity) in enumerate(climates)
    ]
    return make_facts_df(
        spark, rows * 10 + [reading(NOON, "rare", temperature_c=0, humidity_pct=0)]
    )


def test_decline_model_outperforms_base_rate_on_held_out_payments(spark, data_dir):
    scored_pdf = decline_risk_model(spark, data_dir).toArrow().to_pandas()
    declined = scored_pdf.declined.to_numpy()
    risk = scored_pdf.decline_probability.to_numpy()
    train_df = inputs.facts(spark, data_dir).where(
        F.col("event_time") < DEFAULT_AS_OF - 2 * HOUR
    )
    base_rate = np.mean(values(filter_settled_payments(train_df), "declined"))

    def log_loss(probability):
        return -np.mean(np.log(np.where(declined, probability, 1 - probability)))

    roc_auc = (np.sign(risk[declined, None] - risk[None, ~declined]).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert log_loss(risk) < log_loss(base_rate)


@pytest.mark.parametrize(
    "history", [[], ["declined"] * 50, ["approved", "declined"] * 25]
)
def test_scores_unseen_categories_without_label_leakage(spark, history):
    rows = [
        payment_fact(noon_plus(hours=-1), status=status, merchant=status)
        for status in history
    ]
    for status in ("approved", "declined", "pending"):
        rows.append(
            payment_fact(
                NOON, status=status, merchant="never seen", payment_method=None
            )
        )
    first_score, second_score = values(
        score_decline_risk(make_facts_df(spark, rows), NOON), "decline_probability"
    )
    assert 0 < first_score == second_score < 1


def test_learns_per_merchant_risk_at_high_cardinality(spark):
    template_df = make_facts_df(
        spark, [payment_fact(noon_plus(hours=-1))] * 3 + [payment_fact(NOON)]
    )
    merchant_id = F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    facts_df = template_df.withColumn("number", merchant_id).withColumns(
        {
            "merchant": F.col("number").cast("string"),
            "status": F.when(F.col("number") % 2 == 0, "declined").otherwise(
                "approved"
            ),
        }
    )
    risk = F.col("decline_probability")
    risk_ranges_df = (
        score_decline_risk(facts_df, NOON)
        .groupBy("declined")
        .agg(F.min(risk), F.max(risk))
    )
    (_, _, max_approved_risk), (_, min_declined_risk, _) = sorted(
        risk_ranges_df.collect()
    )
    assert max_approved_risk < 0.2 < 0.8 < min_declined_risk


def test_kmeans_raises_when_not_converged(spark):
    points_df = spark.range(9).withColumn("x", F.exp("id"))
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_points(points_df, "id", ["x"], 3, max_iterations=2)


def test_device_clusters_converge_and_outperform_quantile_baseline(spark, data_dir):
    devices_pdf = device_behavior_clusters(spark, data_dir).toArrow().to_pandas()
    devices_pdf = devices_pdf.sort_values(["mean_temperature_c", "device_id"])
    points = devices_pdf[["mean_temperature_c", "mean_humidity_pct"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()

    labels = devices_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert compute_inertia(labels) <= compute_inertia(
        5 * np.arange(len(labels)) // len(labels)
    )


@pytest.mark.parametrize(
    "climates",
    [
        [(20, 50)] * 7,
        [(10, 50), (30, 50), (30, 50)],
        [(20, 50)] * 40 + [(21, 50), (22, 51), (23, 90), (24, 10)],
    ],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, climates):
    clustered_df = cluster_devices(make_device_readings_df(spark, climates))
    actual = values(
        clustered_df, "mean_temperature_c", "mean_humidity_pct", "cluster_id"
    )
    assert len(actual) == len(climates)
    assert sorted(cluster for *_, cluster in set(actual)) == list(
        range(len(set(climates)))
    )


def test_forecast_outperforms_device_mean_baseline(spark, data_dir):
    train_df = inputs.facts(spark, data_dir).where(
        F.col("event_time") < noon_plus(hours=-2)
    )
    baseline_df = train_df.groupBy("device_id").agg(
        F.avg("temperature_c").alias("usual")
    )
    forecast_pdf = (
        temperature_forecast(spark, data_dir)
        .join(baseline_df, "device_id")
        .toArrow()
        .to_pandas()
    )

    assert set(forecast_pdf.hour_start) == {noon_plus(hours=-2), noon_plus(hours=-1)}
    median_abs_error = (
        (forecast_pdf.actual_temp - forecast_pdf.forecast_temp).abs().median()
    )
    assert (
        median_abs_error
        < (forecast_pdf.actual_temp - forecast_pdf.usual).abs().median() / 2
    )


def test_forecast_fits_daily_seasonality_and_ignores_outliers_and_future_data(spark):
    def seasonal_temperature(hours):
        return 20 + 5 * math.cos(math.tau * (hours - 3) / 24)

    hour_offsets = [-0.25 - step / 2 for step in range(96)]
    rows = [
        reading(noon_plus(hours=hours), temperature_c=seasonal_temperature(hours))
        for hours in hour_offsets
    ]
    rows += [reading(noon_plus(hours=-7.5), temperature_c=80)] * 9 + [
        reading(NOON, temperature_c=-40)
    ]
    rows += [reading(noon_plus(hours=-1), "steady", temperature_c=4)] * 20
    rows += [reading(noon_plus(hours=-1), "young", temperature_c=4)] * 19

    forecast_df = forecast_temperature(make_facts_df(spark, rows), NOON)
    assert values(
        forecast_df, "device_id", "hour_start", "actual_temp", "forecast_temp"
    ) == [
        ("d1", NOON, -40, pytest.approx(seasonal_temperature(0.5), abs=0.2)),
        (
            "d1",
            noon_plus(hours=1),
            None,
            pytest.approx(seasonal_temperature(1.5), abs=0.2),
        ),
        ("steady", NOON, None, 4),
        ("steady", noon_plus(hours=1), None, 4),
    ]
