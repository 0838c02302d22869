"""Test graph algorithms against brute-force references and ML models by their accuracy on held-out data."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from boardflow.functions.sql import TIMED_EVENTS
from boardflow.functions.times import DAY_MS, to_epoch_ms
from boardflow.models import bots, category, conversion, graphs, pay, recommend, regions
from tests.comparison import assert_same_rows, collect_column, fetch_sql_rows
from tests.samples import make_event, events, postings

CUTOFF_MS = to_epoch_ms(date(2025, 3, 24))


def timed_rows(data_dir, event_type):
    """Return sorted (uid, ms, uuid, job_id) tuples for one event type."""
    predicate = (
        f"custom_track = '{event_type}' AND uid IS NOT NULL AND job_id IS NOT NULL"
    )
    return sorted(
        fetch_sql_rows(
            data_dir,
            f"WITH {TIMED_EVENTS} SELECT uid, ms, uuid, job_id FROM timed WHERE {predicate}",
        )
    )


def test_identity_groups_match_connected_components_of_shared_accounts(spark, any_data):
    groups = {}
    for uid, details in fetch_sql_rows(
        any_data, "SELECT DISTINCT uid, ed FROM tracking_events WHERE uid IS NOT NULL"
    ):
        try:
            account = json.loads(details)["account"]
        except (KeyError, TypeError, ValueError):
            account = None
        nodes = [
            ("uid", uid),
            *([("account", account)] if account and isinstance(account, str) else []),
        ]
        merged = set().union(*(groups.get(node, {node}) for node in nodes))
        groups.update(dict.fromkeys(merged, merged))

    def summarize_group(group):
        uids = [name for kind, name in group if kind == "uid"]
        return min(uids), len(uids), len(group) - len(uids)

    expected = [
        (name, *summarize_group(group))
        for (kind, name), group in groups.items()
        if kind == "uid"
    ]
    assert_same_rows(graphs.visitor_identity_groups(spark, any_data), expected)


def test_identity_linking_requires_valid_json_object_with_string_account(spark):
    linked = ['{"account":"a"}', ' {"account":"b","account":"a"} ']
    unlinked = [
        '{"account":"a"} x',
        '[{"account":"a"}]',
        '{"Account":"a"}',
        '{"account":["a"]}',
        "{'account':'a'}",
    ]
    events_df = events(
        spark,
        [{"uid": details, "ed": details} for details in linked + unlinked]
        + [{"uid": "a"}],
    )
    assert sorted(
        collect_column(
            graphs.resolve_identities(events_df).where("account_count > 0"), "uid"
        )
    ) == sorted(linked)


def test_navigation_rank_matches_reference_power_iteration(spark, any_data):
    views = timed_rows(any_data, "view")
    edges = [
        (a[3], b[3])
        for a, b in pairwise(views)
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] < 1_800_000
    ]
    jobs = {view[3] for view in views}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(jobs, 1 / len(jobs))
    for _ in range(20):
        contributions = dict.fromkeys(
            jobs, sum(scores[job] for job in jobs if not out_degree[job]) / len(jobs)
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {job: 0.15 / len(jobs) + 0.85 * contributions[job] for job in jobs}
    assert edges
    assert_same_rows(graphs.job_navigation_rank(spark, any_data), scores.items())


def test_category_model_accuracy_on_held_out_postings(spark, large_data):
    predictions = pd.DataFrame(
        row.asDict()
        for row in category.posting_category_model(spark, large_data).collect()
    )
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    assert predictions.predicted_category.isin(train.minor_category).all()
    assert (test.predicted_category == test.minor_category).mean() >= 0.7


def test_saved_category_model_scores_postings_without_text(spark, tmp_path):
    train_rows = [
        {"title": "Cook", "minor_category": "Kitchen"},
        {"description": "wards", "minor_category": ""},
    ]
    unlabeled_df = postings(spark, [{"title": "cook"}, {"requirements": "Wards"}, {}])
    assert (
        collect_column(
            category.predict_categories(unlabeled_df, str(tmp_path)),
            "predicted_category",
        )
        == [None] * 3
    )
    category.train_category_model(postings(spark, train_rows), str(tmp_path))
    cook, nurse, blank = collect_column(
        category.predict_categories(unlabeled_df, str(tmp_path)), "predicted_category"
    )
    assert (cook, nurse) == ("Kitchen", "") and blank in ("Kitchen", "")


def test_pay_model_error_on_held_out_postings(spark, large_data):
    estimates = pay.pay_estimate_model(spark, large_data).collect()
    assert all(0 < row.estimated_pay < math.inf for row in estimates)
    errors = [
        abs(row.estimated_pay / row.stated_pay - 1)
        for row in estimates
        if row.data_split == "test"
    ]
    assert np.median(errors) <= 0.22


def test_pay_model_trains_on_single_labeled_posting(spark, tmp_path):
    pay.train_pay_model(
        postings(spark, [{"pay_from": "900"}, {"pay_from": "negotiable"}]),
        str(tmp_path),
    )
    estimates_df = pay.estimate_pay(
        postings(spark, [{"title": "Unseen", "state": "Unseen"}]), str(tmp_path)
    )
    assert collect_column(estimates_df, "estimated_pay") == pytest.approx([900])


def test_conversion_model_auc_and_calibration_on_held_out_clicks(spark, large_data):
    conversion_times = defaultdict(list)
    for uid, ms, _, job_id in timed_rows(large_data, "conversion"):
        conversion_times[uid, job_id].append(ms)
    expected_labels = {
        uuid: any(
            0 <= conversion_ms - ms <= DAY_MS
            for conversion_ms in conversion_times[uid, job_id]
        )
        for uid, ms, uuid, job_id in timed_rows(large_data, "click")
        if CUTOFF_MS <= ms < CUTOFF_MS + 6 * DAY_MS
    }
    scored = pd.DataFrame(
        row.asDict()
        for row in conversion.click_conversion_model(spark, large_data).collect()
    )
    assert dict(zip(scored.uuid, scored.converted)) == expected_labels
    positives = scored.converted.sum()
    auc = (scored.probability.rank()[scored.converted].mean() - (positives + 1) / 2) / (
        len(scored) - positives
    )
    assert auc >= 0.65
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), abs=0.03)


def test_conversion_model_trains_without_positive_labels(spark, tmp_path):
    clicks_df = conversion.label_clicks(
        events(spark, [make_event("click", 0), make_event("click", 1)]),
        postings(spark, []),
    )
    conversion.train_conversion_model(clicks_df, str(tmp_path))
    assert collect_column(
        conversion.score_clicks(clicks_df, str(tmp_path)), "probability"
    ) == [0, 0]


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    known_job_ids = {
        job_id
        for (job_id,) in fetch_sql_rows(
            large_data, "SELECT job_id FROM search_by_jobid"
        )
    }
    clicks = [
        click for click in timed_rows(large_data, "click") if click[3] in known_job_ids
    ]
    train_pairs = {(uid, job_id) for uid, ms, _, job_id in clicks if ms < CUTOFF_MS}
    test_pairs = {(uid, job_id) for uid, ms, _, job_id in clicks if ms >= CUTOFF_MS}
    popularity = Counter(job_id for _, job_id in train_pairs)
    uids = {uid for uid, _ in train_pairs}
    ranking = sorted(popularity, key=lambda job_id: (-popularity[job_id], job_id))
    baseline = set()
    for uid in uids:
        baseline.update(
            [(uid, job_id) for job_id in ranking if (uid, job_id) not in train_pairs][
                :10
            ]
        )

    results = recommend.job_recommendations(spark, large_data).collect()
    pairs = {(row.uid, row.job_id) for row in results}
    assert {(row.uid, row.place) for row in results} == {
        (uid, rank) for uid in uids for rank in range(1, 11)
    }
    assert (
        len(pairs) == len(results)
        and not pairs & train_pairs
        and {job_id for _, job_id in pairs} <= popularity.keys()
    )
    assert len(pairs & test_pairs) >= 1.15 * len(baseline & test_pairs)


def test_recommendations_exclude_clicked_jobs_and_rank_same_category_first(
    spark, both_layouts
):
    categories = {"1": "Kitchen", "2": "Kitchen", "3": None}
    clicked = {"cook": "1", "other": "3", "third": "3", "crawler": "123"}
    result_df = recommend.recommend(
        events(
            spark,
            [
                make_event("click", 0, uid=uid, job_id=job)
                for uid, jobs in clicked.items()
                for job in jobs
            ],
        ),
        postings(
            spark,
            [
                {"job_id": job_id, "minor_category": name}
                for job_id, name in categories.items()
            ],
        ),
        size=10,
    )
    assert_same_rows(
        result_df.where("uid IN ('cook', 'crawler')"),
        [("cook", 1, "2"), ("cook", 2, "3")],
    )


def test_region_clusters_are_compact_and_converged(spark, large_data):
    results = regions.job_market_regions(spark, large_data).collect()
    coordinates = {
        row[0]: row[1:]
        for row in fetch_sql_rows(
            large_data, "SELECT job_id, lat, lon FROM search_by_jobid"
        )
    }
    points = np.array([coordinates[row.job_id] for row in results], dtype=float)
    assigned_centroids = np.array([(row.centre_lat, row.centre_lon) for row in results])
    sq_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == 8 and {row.region_no for row in results} == set(
        range(1, 9)
    )
    assert sq_distances.sum() <= 0.02 * ((points - points.mean(axis=0)) ** 2).sum()
    for centroid in centroids:
        assert (sq_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-6).all()
        assert (
            math.dist(
                points[(assigned_centroids == centroid).all(axis=1)].mean(axis=0),
                centroid,
            )
            <= 0.05
        )


def test_each_valid_point_is_a_centroid_with_fewer_points_than_clusters(spark):
    valid = [("1", "1"), ("1.0", "1"), ("-90", "180"), ("0", "0.5")]
    invalid = [("0", "0.0"), ("91", "1"), ("1,5", "1"), ("+1", "1"), (None, "1")]
    df = postings(
        spark,
        [
            {"job_id": str(i), "lat": lat, "lon": lon}
            for i, (lat, lon) in enumerate(valid + invalid)
        ],
    )
    result_df = regions.cluster_market_regions(df, 8).drop("region_no")
    assert_same_rows(
        result_df,
        [(str(i), float(lat), float(lon)) for i, (lat, lon) in enumerate(valid)],
    )


def test_only_crawler_is_flagged_as_bot_and_unbilled(spark, both_layouts):
    crawler = [
        make_event("click", i, uid="crawler", job_id=str(i), bid="1") for i in range(30)
    ]
    steps = [(0, "view"), (40, "click"), (40, "click"), (200, "conversion")]
    human = [
        make_event(kind, 600 * i + delay, uid="busy", job_id=str(i), bid="1")
        for i in range(30)
        for delay, kind in steps
    ]
    double_click = [
        make_event("click", delay, uid="hasty", bid="1") for delay in (0, 1)
    ]
    scores_df = bots.compute_bot_scores(
        events(
            spark, [*crawler, *human, *double_click, make_event("click", 0, uid=None)]
        )
    )
    expected = [("crawler", True, 30.0), ("busy", False, 0.0), ("hasty", False, 0.0)]
    assert_same_rows(scores_df.select("uid", "is_bot", "unbilled_spend"), expected)


def test_top_clicker_is_flagged_and_bot_rate_is_low(spark, large_data):
    scores = bots.bot_visitor_scores(spark, large_data).collect()
    assert max(scores, key=lambda row: row.click_count).is_bot
    assert sum(row.is_bot for row in scores) <= 0.01 * len(scores)


def test_pay_estimates_preserve_scale_of_rare_currency(spark, tmp_path):
    def make_pay_rows(count, currency, amount):
        unit = {"pay_currentcy": currency, "pay_type": "monthly"}
        return [{**unit, "pay_from": str(amount + i % 50)} for i in range(count)]

    pay.train_pay_model(
        postings(
            spark,
            make_pay_rows(12_000, "USD", 1000) + make_pay_rows(15, "VND", 25_000_000),
        ),
        str(tmp_path),
    )
    test_df = postings(
        spark,
        [
            *make_pay_rows(1, "USD", 0),
            *make_pay_rows(1, "VND", 0),
            {"pay_currentcy": "VND"},
            {},
        ],
    )
    for row in pay.estimate_pay(test_df, str(tmp_path)).collect():
        assert (
            0.5
            < row.estimated_pay / (25_000_000 if row.pay_currentcy == "VND" else 1000)
            < 2
        )


def test_rare_term_determines_category_in_large_vocabulary(spark, tmp_path):
    common_terms = " ".join(map("".join, product("abcdefghijklmno", repeat=4)))
    train_rows = [
        {"minor_category": name, "description": f"{common_terms} {name}"}
        for name in ("welder", "nurse")
    ]
    category.train_category_model(postings(spark, train_rows), str(tmp_path))
    test_df = postings(spark, [{"description": name} for name in ("welder", "nurse")])
    for row in category.predict_categories(test_df, str(tmp_path)).collect():
        assert row.predicted_category == row.description


def test_category_model_accuracy_with_limited_training_data(spark, medium_data):
    held_out = (
        category.posting_category_model(spark, medium_data)
        .where("data_split = 'test'")
        .collect()
    )
    assert (
        np.mean([row.predicted_category == row.minor_category for row in held_out])
        >= 0.35
    )
