"""Tests for ML models: holdout accuracy, data leakage and detection of injected patterns."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir import schemas
from logweir.plans.models import (
    forecast,
    next_endpoint,
    robots,
    segments,
    unusual_hosts,
)
from logweir.plans.quality import files, templates
from logweir.plans.security import scanners
from logweir.sources import tables
from tests import awkward
from tests.support import at, to_multiset, line, record, make_records_df, rows


def test_forecast_outperforms_mean_baseline(spark, sample_dir):
    hourly_pdf = forecast.forecast_hourly_requests(spark, sample_dir).toPandas()
    assert len(hourly_pdf) == hourly_pdf.hour_start.nunique() == 168
    assert (hourly_pdf.predicted >= 0).all()
    forecast_mae = (hourly_pdf.predicted - hourly_pdf.actual).abs().mean()
    assert forecast_mae < 0.9 * (hourly_pdf.baseline - hourly_pdf.actual).abs().mean()


def test_forecast_ignores_past_spike_and_holdout_week(spark):
    seasonal = [
        record(at(days=day, hours=hour)) for day in range(28) for hour in (9, 9, 17)
    ]
    spikes = [record(at(days=3, hours=4))] * 441 + [record(at(days=25, hours=5))] * 900
    hourly_rows = rows(forecast.backtest(make_records_df(spark, seasonal + spikes)))
    assert [row[0] for row in hourly_rows] == [at(days=21, hours=i) for i in range(168)]
    assert sum(actual for _, actual, _, _ in hourly_rows) == 921
    assert {baseline for _, _, baseline, _ in hourly_rows} == {1.0}
    expected = [{9: 2, 17: 1}.get(start.hour, 0) for start, *_ in hourly_rows]
    assert [predicted for *_, predicted in hourly_rows] == pytest.approx(expected)


@pytest.mark.parametrize(("days", "hours"), [(7, 0), (8, 168)])
def test_forecast_requires_at_least_one_training_date(spark, days, hours):
    records_df = make_records_df(spark, [record(), record(at(days=days - 1))])
    assert forecast.backtest(records_df).dropna().count() == hours


def test_robots_score_higher_than_humans_on_test_set(spark, sample_dir):
    test_pdf = (
        robots.classify_robot_hosts(spark, sample_dir).where("fold = 'test'").toPandas()
    )
    robot_scores = test_pdf.robot_score[test_pdf.is_robot]
    human_scores = test_pdf.robot_score[~test_pdf.is_robot]
    assert (
        np.greater.outer(robot_scores.to_numpy(), human_scores.to_numpy()).mean() > 0.85
    )


def test_holdout_labels_do_not_affect_scores(spark, sample_dir):
    records_df = tables.records(spark, sample_dir)
    labels_df = tables.host_labels(spark, sample_dir)
    is_held_out = F.crc32("host") % robots.TEST_SPLIT_MODULUS == 0
    flipped_df = labels_df.withColumn("is_robot", F.col("is_robot") != is_held_out)
    original_scores, flipped_scores = (
        dict(
            rows(
                robots.predict_robot_scores(records_df, df).select(
                    "host", "robot_score"
                )
            )
        )
        for df in (labels_df, flipped_df)
    )
    assert flipped_scores == pytest.approx(original_scores)


def test_all_hosts_are_scored_and_conflicting_labels_are_dropped(spark, awkward_dir):
    scored = {
        row.host: row
        for row in robots.classify_robot_hosts(spark, awkward_dir).collect()
    }
    assert scored.keys() == {row[0] for row in awkward.records()} - {""}
    assert all(0 < row.robot_score < 1 for row in scored.values())
    assert scored["a.example"][1:3] == scored["192.0.2.1"][1:3] == (None, "unlabelled")
    assert scored["\u00e9.example"].is_robot is False


def test_single_class_labels_produce_constant_score(spark, awkward_dir):
    labels_df = tables.host_labels(spark, awkward_dir).where("is_robot")
    scores_df = robots.predict_robot_scores(
        tables.records(spark, awkward_dir), labels_df
    )
    assert rows(scores_df.select("robot_score").distinct()) == [(0.5,)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    hosts_pdf = segments.cluster_host_behaviour(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = np.column_stack(
        [
            np.log(hosts_pdf.requests),
            hosts_pdf.endpoint_ratio,
            hosts_pdf.not_found_share,
            np.log(hosts_pdf.active_days),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(hosts_pdf.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [features[hosts_pdf.cluster_no == i].mean(axis=0) for i in range(4)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == hosts_pdf.cluster_no).mean() > 0.98
    assert ((features - centroids[hosts_pdf.cluster_no]) ** 2).sum() < 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_outlier_hosts_form_separate_clusters(spark, kinds):
    typical = [record(host=f"{i}.example") for i in range(300)]
    outliers = [
        record(host=f"rare{kind}.example")
        for kind in range(1, kinds)
        for _ in range(500 + kind)
    ]
    result_df = segments.segment_hosts(make_records_df(spark, typical + outliers))
    assert sorted(to_multiset(result_df.select("cluster_no")).values()) == [1] * (
        kinds - 1
    ) + [300]


def test_host_profiles(spark):
    valid = [
        record(),
        record(),
        record(at(days=1), "", 404),
        record(at(days=1), "/b", None),
    ]
    invalid = [record(host=""), record(log_time="")]
    profiles_df = segments.host_profiles(make_records_df(spark, valid + invalid))
    assert rows(profiles_df) == [("192.0.2.7", 4, 0.75, 0.25, 2)]


def test_prediction_hit_rate_is_at_least_twice_popularity_baseline(spark, sample_dir):
    train_counts, test_counts = (
        Counter({(source, target): count for source, target, count in rows(split_df)})
        for split_df in next_endpoint.split_train_test_transitions(
            tables.records(spark, sample_dir)
        )
    )
    predictions = rows(next_endpoint.predict_next_endpoint(spark, sample_dir))
    predicted_ranks = {(source, target): rank for source, rank, target in predictions}
    sources = {source for source, _ in train_counts}
    top_targets = dict(
        Counter(target for _, target in train_counts.elements()).most_common(3)
    )
    assert {source for source, _ in predicted_ranks} == sources
    hits = Counter(
        predicted_ranks.get(transition) for transition in test_counts.elements()
    )
    baseline_hits = sum(
        a in sources and b in top_targets for a, b in test_counts.elements()
    )
    assert hits[1] + hits[2] + hits[3] >= 2 * baseline_hits > 0
    assert (
        dict(rows(next_endpoint.prefetch_hit_rates(spark, sample_dir).drop("share")))
        == hits
    )


def test_holdout_week_does_not_leak_into_predictions(spark):
    endpoints = ["/a", "/b", "/a", "/b", "/a", "/c", "/d"]
    history = [record(at(i), endpoint) for i, endpoint in enumerate(endpoints)]
    spanning_cutoff = [
        record(at(-1, days=1), "/a"),
        record(at(days=1), "/new"),
        record(at(days=7)),
    ]
    train_df, _ = next_endpoint.split_train_test_transitions(
        make_records_df(spark, history + spanning_cutoff)
    )
    expected = {
        "/a": ["/b", "/c", "/d"],
        "/b": ["/a", "/c", "/d"],
        "/c": ["/d", "/a", "/b"],
    }
    assert rows(next_endpoint.predict_next_endpoints(train_df)) == [
        (source, rank, target)
        for source in expected
        for rank, target in enumerate(expected[source], 1)
    ]


def test_injected_scan_ranks_as_top_anomaly(spark):
    rng = random.Random(0)
    normal_records = [
        record(
            at(rng.randrange(86_400), days=day),
            f"/{rng.randrange(20)}",
            host=f"{host}.example",
        )
        for host in range(40)
        for day in range(3)
        for _ in range(rng.randint(3, 9))
    ]
    scan_records = [
        record(at(i, days=5), f"/probe{i}", 404, "7.example") for i in range(30)
    ]
    scores_df = unusual_hosts.score_daily_anomalies(
        make_records_df(spark, normal_records + scan_records)
    )
    host_days = scores_df.orderBy("rank").collect()
    assert [row.rank for row in host_days] == list(range(1, 122))
    assert (host_days[0].host, host_days[0].log_date) == (
        "7.example",
        at(days=5).date(),
    )
    assert host_days[0].reason == "not_found"
    assert [row.host_rank for row in host_days if row.host == "7.example"] == [
        1,
        2,
        3,
        4,
    ]


def test_anomaly_score_sums_negative_log_tail_probabilities(spark, awkward_dir):
    scores_pdf = unusual_hosts.score_unusual_hosts(spark, awkward_dir).toPandas()
    bins = np.rint(
        4 * np.log2(scores_pdf[list(unusual_hosts.METRIC_COLUMNS)].to_numpy() + 1)
    )
    tail_probs = (bins[None, :] >= bins[:, None]).mean(axis=1)
    assert scores_pdf.score.tolist() == pytest.approx(-np.log10(tail_probs).sum(axis=1))


def test_scanner_hosts_rank_among_top_anomalies(spark, sample_dir):
    scores_df = unusual_hosts.score_unusual_hosts(spark, sample_dir)
    top_days_df = scores_df.where("host_rank = 1").join(
        scanners.scanner_hosts(spark, sample_dir), "host"
    )
    assert np.median(rows(top_days_df.select("rank"))) < 0.03 * scores_df.count()


def test_rare_and_common_formats_get_separate_templates(spark):
    common_lines = [
        line(time, host=host, size=size)
        for time in ("07/Jan/2024:10:15:00 +0100", "07/Feb/2024:10:15:00 -0530")
        for host in ("192.0.2.7", "2001:db8::c4bb", "2001:db8:0:0:0:0:0:f")
        for size in (5, "-")
    ]
    texts = common_lines * 5 + [line("2024-01-07 10:15:00.250")] * 2
    lines_df = spark.createDataFrame(
        [(0, n, text) for n, text in enumerate(texts)], schemas.LINES_SCHEMA
    )
    assert rows(
        templates.extract_rejected_line_templates(lines_df).select(
            "line_count", "template"
        )
    ) == [
        (2, '<host> - - [<n>-<n>-<n> <n>:<n>:<n>.<n>] "<text>" <n> <n>'),
        (60, '<host> - - [<n>/<month>/<n>:<n>:<n>:<n> <zone>] "<text>" <n> <n>'),
    ]


def test_templates_keep_frequent_tokens_and_mask_the_rest(spark):
    # Synthetic server log messages.
    names = ("ann", "bo", "cy", "dee", "eve")
    texts = [f"user {name} logged out after {len(name)} s" for name in names]
    texts += [f"worker {i} {verb}" for i in range(3) for verb in ("started", "exited")]
    texts += [line("2024-02-30 00:00:00"), "", " \t", line()]
    lines_df = spark.createDataFrame(
        [(n % 2, n, text) for n, text in enumerate(texts)], schemas.LINES_SCHEMA
    )
    templates_df = templates.extract_rejected_line_templates(lines_df)
    assert rows(
        templates_df.select("reason", "template", "line_count", "files", "example")
    ) == [
        (
            "bad_time",
            '<host> - - [<n>-<n>-<n> <n>:<n>:<n>] "<text>" <n> <n>',
            1,
            1,
            texts[11],
        ),
        ("blank", "", 2, 2, ""),
        (
            "no_time",
            "user <*> logged out after <n> s",
            5,
            2,
            "user ann logged out after 3 s",
        ),
        ("no_time", "worker <n> exited", 3, 1, "worker 0 exited"),
        ("no_time", "worker <n> started", 3, 1, "worker 0 started"),
    ]


def test_every_rejected_line_has_one_template(spark, awkward_dir, narrow_lanes):
    rejected_count = (
        files.parse_log_lines(spark, awkward_dir).where("day_of_week IS NULL").count()
    )
    templates_df = templates.mine_rejected_line_templates(spark, awkward_dir)
    totals = templates_df.agg(F.sum("line_count"), F.sum("line_share")).first()
    assert totals == (rejected_count, pytest.approx(1))


def test_empty_cluster_raises_after_retries(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "_ATTEMPTS", 2)
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [3, 2, 0, 1]
    )
    with pytest.raises(RuntimeError, match="empty"):
        segments.cluster_host_behaviour(spark, awkward_dir)
