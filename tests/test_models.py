"""Tests that validate the models using brute-force solutions, injected effects and held-out accuracy."""

from __future__ import annotations

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from linepulse.operators import linear
from linepulse.plans.models.anomalies import network_anomaly_detection
from linepulse.plans.models.churn import (
    churn_driver_odds,
    churn_propensity_scores,
    complaint_effect_on_churn,
    technical_complaint_risk,
)
from linepulse.plans.models.clusters import subscriber_usage_clusters
from linepulse.plans.models.forecast import (
    forecast_network_week,
    site_complaint_forecast,
)
from linepulse.plans.models.root_causes import kpi_change_root_causes
from linepulse.plans.models.throughput import (
    missing_throughput_estimates,
    site_device_effects,
)
from tests.comparison import assert_same_rows, run_sql_to_pandas
from tests.datasets import as_history, make_dirty_tables, days_before_end, write_tables


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.fillna(-np.inf).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_site_effects_match_dense_ridge_solution(spark, data_dir):
    lines = run_sql_to_pandas(
        """SELECT site_id, screen_type, ln(dl_throughput_4g) AS y FROM ${subscriber_cx_profile}
           WHERE site_id IS NOT NULL AND dl_throughput_4g > 0
             AND screen_type IN ('Smartphone', 'Feature Phone', 'Tablet', 'IoT Device')""",
        data_dir,
    )
    site_dummies = pd.get_dummies(lines.site_id)
    design = np.hstack([site_dummies, pd.get_dummies(lines.screen_type)]).astype(float)
    target = lines.y - lines.y.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ target
    )
    expected = [
        (
            site,
            int(site_dummies[site].sum()),
            float(np.exp(target[site_dummies[site]].mean())),
            float(np.exp(effect)),
        )
        for site, effect in zip(site_dummies.columns, effects)
    ]
    assert_same_rows(site_device_effects(spark, data_dir).collect(), expected)


def test_churn_odds_minimise_penalised_loss(spark, data_dir):
    lines = run_sql_to_pandas(
        """SELECT true AS intercept, technical_tickets > 0 AS technical, volte_drop_ratio > 0.03 AS high_drop,
               line_type = 'PP' AS prepaid, tenure_days <= 180 AS short_tenure,
               p_segment = 'High Value' AS high_value, churned
           FROM ${subscriber_cx_profile}""",
        data_dir,
    ).eq(True)
    odds = churn_driver_odds(spark, data_dir).toPandas()
    design = lines[odds.term].to_numpy(float)
    coefficients = np.log(odds.odds_ratio.to_numpy())
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ coefficients)) - lines.churned)
        + coefficients
    )
    assert np.abs(gradient).max() < 1e-8
    assert list(odds.subs) == list(design.sum(axis=0))


def test_churn_scores_beat_drop_ratio_baseline_on_held_out_lines(spark, large_dir):
    profiles = run_sql_to_pandas(
        "SELECT msisdn, volte_drop_ratio, churned FROM ${subscriber_cx_profile}",
        large_dir,
    )
    scored = (
        churn_propensity_scores(spark, large_dir)
        .toPandas()
        .merge(profiles, on=["msisdn", "churned"])
    )
    held_out = scored[scored.held_out]
    auc = area_under_roc(held_out.churned, held_out.churn_score)
    assert len(scored) == len(profiles) and scored.churn_score.between(0, 1).all()
    assert auc >= area_under_roc(held_out.churned, held_out.volte_drop_ratio) + 0.04
    assert held_out.churn_score.mean() == pytest.approx(
        held_out.churned.mean(), abs=0.03
    )
    assert spark.table(
        "quality.churn_propensity_report"
    ).first().area_under_roc == pytest.approx(auc)


def test_held_out_churn_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = make_dirty_tables(seed=1)
    tables["churn_label"] += [{"msisdn": msisdn} for msisdn in range(0, 200, 5)]
    original, relabelled = (
        churn_propensity_scores(spark, data_dir)
        .toPandas()
        .set_index("msisdn")
        .sort_index()
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert relabelled.churned.sum() > original.churned.sum()
    assert np.allclose(original.churn_score, relabelled.churn_score, rtol=1e-9, atol=0)


def test_complaint_risk_beats_prior_ticket_baseline_on_held_out_lines(spark, large_dir):
    actuals = run_sql_to_pandas(
        """SELECT msisdn, count(*) FILTER (tickets.dt < DATE '2025-05-31') AS earlier,
               count(*) FILTER (tickets.dt BETWEEN DATE '2025-05-31' AND DATE '2025-06-30') > 0 AS complained
           FROM ${kept_subscribers} LEFT JOIN ${technical_tickets} AS tickets USING (msisdn) GROUP BY msisdn""",
        large_dir,
    )
    scored = (
        technical_complaint_risk(spark, large_dir)
        .toPandas()
        .merge(actuals, on=["msisdn", "complained"])
    )
    held_out = scored[scored.held_out]
    assert len(scored) == len(actuals) and scored.risk_score.between(0, 1).all()
    auc = area_under_roc(held_out.complained, held_out.risk_score)
    assert auc >= area_under_roc(held_out.complained, held_out.earlier) + 0.03
    assert held_out.risk_score.mean() == pytest.approx(
        held_out.complained.mean(), abs=0.03
    )


def test_complaint_risk_ignores_data_after_feature_cutoff(spark, awkward_dir, tmp_path):
    tables = make_dirty_tables(seed=1)
    tables["complaints"] += [
        {
            "msisdn": msisdn,
            "dt": date(2025, 5, 31),
            "sr_classification": "Billing" if msisdn % 5 else "Technical",
        }
        for msisdn in range(160)
    ]
    correction = {
        "dt": date(2025, 5, 1),
        "call_drop_ratio_2g": 0.9,
        "loaded_at": datetime(2025, 5, 31),
    }
    tables["network_voice_history"] += [
        correction | {"record_id": 20_000 + n, "msisdn": n} for n in range(80)
    ]
    original, with_late_data = (
        technical_complaint_risk(spark, data_dir)
        .toPandas()
        .set_index("msisdn")
        .sort_index()
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert np.allclose(
        original.risk_score, with_late_data.risk_score, rtol=1e-9, atol=0
    )


def test_usage_clusters_are_compact_and_report_centroid_distances(spark, sample_dir):
    usage = run_sql_to_pandas(
        """SELECT msisdn, arpu, voice_traffic, data_traffic
           FROM ${kept_subscribers} LEFT JOIN ${kept_data} USING (msisdn)""",
        sample_dir,
    ).set_index("msisdn")
    points = np.log1p(usage[(usage >= 0).all(axis=1)])
    points = (points - points.mean()) / points.std(ddof=0)
    result = subscriber_usage_clusters(spark, sample_dir).toPandas().set_index("msisdn")
    assert len(result) == len(usage) and result.drop(points.index).isna().all(axis=None)

    clustered = result.loc[points.index]
    cluster_ids = clustered.cluster_id.astype(int).to_numpy()
    centroids = points.groupby(cluster_ids).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        clustered.distance,
        distances[np.arange(len(cluster_ids)), cluster_ids],
        rtol=1e-9,
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.6 * (points**2).to_numpy().sum()
    assert sum(
        centre.subs for centre in spark.table("marts.usage_cluster_centres").collect()
    ) == len(points)


def test_equal_usage_forms_one_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscribers=[
            {"msisdn": msisdn, "arpu": 0.1, "voice_traffic": 0.0} for msisdn in range(7)
        ],
        network_data=[{"msisdn": msisdn, "data_traffic": 0.3} for msisdn in range(6)],
    )
    expected = [(msisdn, 0, 0.0) for msisdn in range(6)] + [(6, None, None)]
    assert_same_rows(subscriber_usage_clusters(spark, data_dir).collect(), expected)


def test_throughput_estimates_beat_median_baseline_on_test_split(spark, sample_dir):
    result = missing_throughput_estimates(spark, sample_dir).toPandas()
    test = result[result.split == "test"]
    median = result[result.split == "train"].measured_throughput.median()
    mae = (test.estimated_throughput - test.measured_throughput).abs().mean()
    assert (
        np.isfinite(result.estimated_throughput).all()
        and (result.estimated_throughput > 0).all()
    )
    assert mae <= 0.8 * (test.measured_throughput - median).abs().mean()
    assert spark.table(
        "quality.throughput_estimates_report"
    ).first().mean_absolute_error == pytest.approx(mae)


def test_held_out_measurements_do_not_leak_into_estimates(spark, awkward_dir, tmp_path):
    tables = make_dirty_tables(seed=1)
    for row in tables["network_data"]:
        if row["msisdn"] and row["msisdn"] % 5 == 0:
            row["dl_throughput_4g"] = 123.0
    original, changed = (
        missing_throughput_estimates(spark, data_dir)
        .select("msisdn", "estimated_throughput")
        .collect()
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert all(estimate > 0 for _, estimate in original)
    assert_same_rows(changed, original)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    forecast = site_complaint_forecast(spark, large_dir).toPandas()
    mae = (forecast.forecast_tickets - forecast.actual_tickets).abs().mean()
    assert mae < (forecast.last_week_tickets - forecast.actual_tickets).abs().mean()
    assert forecast.forecast_tickets.sum() == pytest.approx(
        forecast.actual_tickets.sum(), rel=0.3
    )


def test_forecast_reports_exact_counts_and_has_no_target_leakage(
    spark, awkward_dir, tmp_path
):
    expected = run_sql_to_pandas(
        """WITH tickets AS (SELECT site_id, dt FROM complaints JOIN ${line_sites} USING (msisdn)),
           days AS (SELECT DISTINCT site_id, DATE '2025-06-24' + unnest(range(7))::INTEGER AS day
                    FROM tickets WHERE dt < DATE '2025-06-24')
           SELECT site_id, day, count(*) FILTER (dt = day), count(*) FILTER (dt = day - 7)
           FROM days JOIN tickets USING (site_id) GROUP BY ALL""",
        awkward_dir,
    )
    forecast_df = site_complaint_forecast(spark, awkward_dir)
    assert_same_rows(
        forecast_df.drop("forecast_tickets").collect(),
        list(expected.itertuples(index=False)),
    )

    tables = make_dirty_tables(seed=1)
    tables["complaints"] += [
        {"msisdn": msisdn, "dt": date(2025, 6, 24)} for msisdn in range(160)
    ]
    perturbed_df = site_complaint_forecast(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        perturbed_df.drop("actual_tickets").collect(),
        forecast_df.drop("actual_tickets").collect(),
    )


def test_network_forecast_preserves_weekly_seasonality_despite_outlier_week():
    pattern = [1000, 1000, 1000, 1000, 1000, 500, 500]
    tickets = {
        day: pattern[day % 7] * (3 if -14 <= day < -7 else 1) for day in range(-56, 0)
    }
    assert forecast_network_week(tickets) == pytest.approx(pattern, rel=0.01)


def test_weekly_seasonality_uses_prior_years():
    flat_year = dict.fromkeys(range(-364, 0), 100.0)
    forecast = forecast_network_week(
        flat_year | {day: 400.0 if day % 7 == 0 else 50.0 for day in range(-728, -364)}
    )
    assert 1.5 < forecast[0] / forecast[1] < 3


def test_fit_warns_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(linear, "MAX_NEWTON_STEPS", 1)
    with pytest.warns(linear.NotConverged):
        churn_driver_odds(spark, awkward_dir)
    with pytest.warns(linear.NotConverged):
        subscriber_usage_clusters(spark, awkward_dir, max_steps=1)


def test_anomaly_detection_flags_only_injected_outages(spark, tmp_path):
    rng = random.Random(3)
    slow_day = days_before_end(5)
    high_drop_day = days_before_end(9)
    voice, data = [], []
    for msisdn in range(60):
        base_speed = rng.uniform(5, 80)
        base_drop = rng.uniform(0.005, 0.03)
        for day in map(days_before_end, range(30)):
            speed = (
                base_speed
                * rng.lognormvariate(0, 0.2)
                * (0.3 if (msisdn % 6, day) == (1, slow_day) else 1)
            )
            drop_ratio = (
                base_drop
                * rng.lognormvariate(0, 0.2)
                * (4 if (msisdn % 6, day) == (2, high_drop_day) else 1)
            )
            # Inject a few isolated bad readings, which must not be flagged as site anomalies.
            reported_speed = (
                rng.choice((None, -1.0, 0.01)) if rng.random() < 0.03 else speed
            )
            data.append(
                {"msisdn": msisdn, "dt": day, "dl_throughput_4g": reported_speed}
            )
            voice.append(
                {
                    "msisdn": msisdn,
                    "dt": day,
                    "call_drop_ratio_2g": drop_ratio,
                    "call_success_ratio_2g": 0.99,
                }
            )
    data_dir = write_tables(
        tmp_path,
        device_location=[
            {"msisdn": msisdn, "h17toh00_site": f"S{msisdn % 6}"}
            for msisdn in range(60)
        ],
        network_voice_history=as_history(voice),
        network_data_history=as_history(data),
    )
    anomalies = {
        (row.site_id, row.dt, row.metric): row
        for row in network_anomaly_detection(spark, data_dir).collect()
    }
    assert set(anomalies) == {
        ("S1", slow_day, "dl_throughput_4g"),
        ("S2", high_drop_day, "call_drop_ratio_2g"),
    }
    speed_anomaly = anomalies["S1", slow_day, "dl_throughput_4g"]
    assert speed_anomaly.observed / speed_anomaly.expected == pytest.approx(
        0.3, rel=0.25
    )


def test_root_causes_identify_degraded_slices(spark, tmp_path):
    rng = random.Random(5)
    subscribers, data, locations = [], [], []
    for msisdn in range(1500):
        site = rng.choice(("A", "B", "C", "D", None))
        device = rng.choice(("Tablet", "Smartphone", "IoT Device"))
        profile = {
            "msisdn": msisdn,
            "screen_type": device,
            "p_segment": rng.choice(("Mass", "Youth")),
            "arpu": 9.9,
        }
        speed_loss = (
            20 if (site, device) == ("B", "Tablet") else 3 if site is None else 0
        )
        speed = rng.gauss(40, 3)
        locations.append({"msisdn": msisdn, "h09toh16_site": site})
        subscribers += [profile | {"dt": days_before_end(days)} for days in (90, 60)]
        data.append(
            {"msisdn": msisdn, "dt": days_before_end(30), "dl_throughput_4g": speed}
        )
        data.append(
            {
                "msisdn": msisdn,
                "dt": days_before_end(0),
                "dl_throughput_4g": speed - speed_loss,
            }
        )
    data_dir = write_tables(
        tmp_path,
        device_location=locations,
        subscriber_history=as_history(subscribers),
        network_data_history=as_history(data),
    )
    causes = kpi_change_root_causes(spark, data_dir).collect()
    assert {
        (row.kpi, row.dimensions, row.site_id, row.screen_type) for row in causes
    } == {
        ("avg_dl_throughput_4g", "site_id,screen_type", "B", "Tablet"),
        ("avg_dl_throughput_4g", "site_id", None, None),
        ("avg_dl_throughput_4g", "rest", None, None),
    }
    assert sum(
        row.share_of_change for row in causes if row.dimensions != "rest"
    ) == pytest.approx(1)


def test_complaint_effect_adjusts_for_confounder(spark, tmp_path):
    rng = random.Random(7)
    subscribers, complaints, churn = [], [], []
    for msisdn in range(20_000):
        prepaid = rng.random() < 0.5
        complained = rng.random() < (0.5 if prepaid else 0.1)
        subscribers.append(
            {
                "msisdn": msisdn,
                "line_type": "PP" if prepaid else "PT",
                "p_segment": "Mass",
            }
        )
        if complained:
            complaints.append(
                {
                    "msisdn": msisdn,
                    "dt": days_before_end(40),
                    "sr_classification": "Technical",
                }
            )
        if rng.random() < (0.4 if prepaid else 0.05) + 0.1 * complained:
            churn.append({"msisdn": msisdn, "dt": days_before_end(30)})
    data_dir = write_tables(
        tmp_path, subscribers=subscribers, complaints=complaints, churn_label=churn
    )
    overall = (
        complaint_effect_on_churn(spark, data_dir).where("segment = 'All'").first()
    )
    assert overall.complainants == len(complaints)
    assert overall.raw_difference > 0.2
    assert (
        overall.effect == pytest.approx(0.1, abs=3 * overall.std_error)
        and overall.std_error < 0.012
    )
