"""Tests for the ML jobs: holdout accuracy, data leakage and very small inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from relaylens.activity.segments import segment_accounts
from relaylens.cli import jobs
from relaylens.content.forecast import forecast_first_day
from relaylens.content.topics import compute_topic_trends
from tests import messy_network
from tests.helpers import (
    to_multiset,
    run_reference_query,
    january,
    profile,
    sighting,
    make_sightings_df,
    write_tables,
)

JOBS = jobs()


def test_communities_have_high_modularity(spark, small_dir):
    actual = {
        row.pubkey: row
        for row in JOBS["follow_communities"](spark, small_dir).collect()
    }
    edges = [
        (actual[edge["follower"]], actual[edge["followee"]])
        for edge in run_reference_query(small_dir, "friends")
    ]
    assert Counter(src.pubkey for src, _ in edges) == {
        key: row.friend_count for key, row in actual.items()
    }
    volumes = Counter(src.community_id for src, _ in edges)
    intra_community_ratio = np.mean(
        [src.community_id == dst.community_id for src, dst in edges]
    )
    assert (
        intra_community_ratio
        - sum((volume / len(edges)) ** 2 for volume in volumes.values())
        >= 0.6
    )


def test_segments_explain_most_of_the_variance(spark, small_dir):
    actual = JOBS["user_segments"](spark, small_dir).collect()
    counts = Counter(
        (action["pubkey"], action["kind"])
        for action in run_reference_query(small_dir, "actions", "pubkey, kind")
    )
    assert {row[0]: row[1:7] for row in actual} == {
        key: tuple(counts[key, kind] for kind in (1, 7, 6, 9735, 0, 3))
        for key, _ in counts
    }
    features = np.log1p([row[1:7] for row in actual])
    segments = np.array([row.segment for row in actual])
    assert set(segments) == set(range(5))
    within_variance = sum(
        features[segments == i].var(axis=0).sum() * np.mean(segments == i)
        for i in range(5)
    )
    assert within_variance <= features.var(axis=0).sum() / 3


@pytest.mark.parametrize("positions", [1, 2, 40])
def test_identical_features_get_same_segment_regardless_of_partitioning(
    spark, positions
):
    rows = [
        (f"{prefix}{size}", 1)
        for prefix in "ab"
        for size in range(1, positions + 1)
        for _ in range(size)
    ]
    actions_df = spark.createDataFrame(rows, "pubkey STRING, kind BIGINT")
    actual = to_multiset(segment_accounts(actions_df))
    assert len({row[1:] for row in actual}) == positions
    assert to_multiset(segment_accounts(actions_df.repartition(7))) == actual


def engaged_pairs(data_dir):
    """Return the authors each account engaged with in the training and holdout periods."""
    authors = {
        note["id"]: note["pubkey"]
        for note in run_reference_query(data_dir, "scored_notes", "id, pubkey")
    }
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_reference_query(data_dir, "engagements"):
        account = row["pubkey"]
        author = authors.get(row["target"])
        if (
            row["kind"] != 9735
            and None not in (account, author, row["created_at"])
            and account != author
        ):
            (train if row["created_at"] < datetime(2024, 1, 29) else holdout)[
                account
            ].add(author)
    return train, holdout


@pytest.mark.parametrize("tables, advantage", [("large_dir", 2), ("messy_dir", 0)])
def test_recommendations_are_eligible_and_beat_popularity_baseline(
    spark, request, tables, advantage
):
    data_dir = request.getfixturevalue(tables)
    train, holdout = engaged_pairs(data_dir)
    popularity = Counter(author for authors in train.values() for author in authors)
    long_tail_authors = sorted(
        popularity, key=lambda author: (-popularity[author], author)
    )[10:]
    recs = defaultdict(list)
    for row in sorted(JOBS["author_recommendations"](spark, data_dir).collect()):
        recs[row.pubkey].append(row)
    assert recs.keys() <= train.keys()
    hits = baseline_hits = 0
    for account, seen_authors in train.items():
        eligible = [
            author
            for author in long_tail_authors
            if author != account and author not in seen_authors
        ]
        recommended = {row.author_pubkey for row in recs[account]}
        scores = [row.score for row in recs[account]]
        assert recommended <= set(eligible) and len(recommended) == len(eligible[:10])
        assert [row.recommendation_rank for row in recs[account]] == list(
            range(1, len(recommended) + 1)
        )
        assert scores == sorted(scores, reverse=True)
        hits += len(recommended & holdout[account])
        baseline_hits += len(set(eligible[:10]) & holdout[account])
    assert hits > advantage * baseline_hits


def test_classifier_meets_holdout_auc_threshold(spark, large_dir):
    actual = JOBS["impersonator_classifier"](spark, large_dir).collect()
    assert all(0 <= row.risk <= 1 for row in actual)
    pos, neg = (
        [row.risk for row in actual if row.split == "test" and row.label is label]
        for label in (True, False)
    )
    assert np.mean(np.subtract.outer(pos, neg) > 0) >= 0.85


def test_holdout_labels_do_not_leak_into_risk_scores(spark, messy_dir, tmp_path):
    tables = messy_network.tables(seed=1)
    tables["account_reviews"] = [
        (review_id, key, not label if key and key[-1] in "0123" else label, reviewed_at)
        for review_id, key, label, reviewed_at in tables["account_reviews"]
    ]
    original_risks, relabeled_risks = (
        dict(
            JOBS["impersonator_classifier"](spark, data_dir)
            .select("pubkey", "risk")
            .collect()
        )
        for data_dir in (messy_dir, write_tables(tmp_path, **tables))
    )
    assert original_risks == relabeled_risks and len(set(original_risks.values())) > 1


def test_classifier_uses_latest_label_and_single_class_gives_constant_risk(
    spark, tmp_path
):
    reviews = [
        (1, "a9", False, january(1)),
        (2, "a9", True, january(1)),
        (3, "a9", None, january(2)),
    ]
    reviews += [
        (4, "a9", False, None),
        (5, "b0", False, None),
        (6, "unknown", False, None),
    ]
    profiles = [profile(key, key, None) for key in ("a9", "b0", "c9")]
    data_dir = write_tables(tmp_path, raw_events=profiles, account_reviews=reviews)
    actual = sorted(JOBS["impersonator_classifier"](spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        ("a9", True, "train"),
        ("b0", False, "test"),
        ("c9", None, "unlabeled"),
    ]
    assert len({row.risk for row in actual}) == 1


@pytest.mark.parametrize(
    "tables, error_bound", [("large_dir", 0.9), ("messy_dir", np.inf)]
)
def test_forecast_reports_observed_counts_and_beats_mean_baseline(
    spark, request, tables, error_bound
):
    data_dir = request.getfixturevalue(tables)
    note_dates = {
        note["id"]: note["day"]
        for note in run_reference_query(
            data_dir, "scored_notes", "id, created_at::DATE AS day"
        )
    }
    counts = {
        note["note_id"]: (
            note["first_hour_count"],
            note["first_day_count"] - note["first_hour_count"],
        )
        for note in run_reference_query(data_dir, "engagement_velocity")
    }
    forecasts = JOBS["viral_note_forecast"](spark, data_dir).collect()
    assert sorted(row[:3] for row in forecasts) == sorted(
        (note_id, *counts.get(note_id, (0, 0)))
        for note_id, day in note_dates.items()
        if day and day >= date(2024, 1, 28)
    )
    assert all(0 <= row.predicted_count < np.inf for row in forecasts)
    observed, predicted = np.log1p(
        [row[2:] for row in forecasts if note_dates[row.note_id] == date(2024, 1, 28)]
    ).T
    assert np.sqrt(np.mean((predicted - observed) ** 2)) <= error_bound * observed.std()


@pytest.mark.parametrize("past_notes", [0, 1, 12])
def test_engagement_after_first_hour_does_not_leak_into_forecast(spark, past_notes):
    def make_note_events(id, at, first_hour_count, later_count):
        delays = [timedelta(minutes=59)] * first_hour_count + [
            timedelta(hours=1)
        ] * later_count
        reactions = [
            sighting(f"{id}-{n}", 7, at=at + delay, tags=[["e", id]])
            for n, delay in enumerate(delays)
        ]
        return [sighting(id, at=at), *reactions]

    history = [
        row
        for n in range(past_notes)
        for row in make_note_events(f"old{n}", january(n + 1), n, 2 * n)
    ]
    baseline, viral = (
        forecast_first_day(
            make_sightings_df(
                spark, history + make_note_events("new", january(28, 0), 3, later_count)
            )
        ).first()
        for later_count in (0, 50)
    )
    assert (baseline.later_count, viral.later_count) == (0, 50)
    assert baseline.predicted_count == pytest.approx(viral.predicted_count)


def test_topics_separate_disjoint_vocabularies(spark):
    rng = random.Random(6)
    subjects = ["sea", "код", "食"]

    def make_text(subject):
        return "The #tag https://a.example/x " + " ".join(
            f"{subject}{n}" for n in rng.sample(range(30), 8)
        )

    rows = [
        sighting(f"{subject}{i}", at=january(day), content=make_text(subject))
        for day, subject in enumerate(subjects, 1)
        for i in range(120)
    ]
    rows += [
        sighting("wordless", at=january(1), content=None),
        sighting("like", 7, tags=[["e", "sea0"]]),
    ]
    actual = compute_topic_trends(make_sightings_df(spark, rows)).collect()
    assert [row.note_count for row in actual if row.topic is None] == [1]
    for row in (row for row in actual if row.topic is not None):
        assert all(
            word.startswith(subjects[row.topic_date.day - 1])
            for word in row.top_words.split()
        )
    assert len({row.topic for row in actual}) == len(actual) <= 10
    assert sum(row.total_points for row in actual) == 1


def test_rare_language_notes_cluster_together_in_large_vocabulary(spark):
    rng = random.Random(8)
    common_words = [f"word{i}" for i in range(32_000)] * 7
    rng.shuffle(common_words)
    texts = [
        (1, common_words[start : start + 80])
        for start in range(0, len(common_words), 80)
    ]
    texts += [
        (2, [f"λέξη{(note + step) % 12}" for step in range(6)]) for note in range(12)
    ]
    rows = [
        sighting(str(id), at=january(day), content=" ".join(words))
        for id, (day, words) in enumerate(texts)
    ]
    rare_topics = [
        row
        for row in compute_topic_trends(make_sightings_df(spark, rows)).collect()
        if row.topic_date.day == 2
    ]
    assert (
        sum(row.note_count for row in rare_topics if row.topic is not None) == 12
        and len(rare_topics) <= 3
    )


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_topic_note_and_point_totals_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual, expected = Counter(), Counter()
    for row in JOBS["note_topics"](spark, data_dir).collect():
        actual.update(
            {
                (row.topic_date, "notes"): row.note_count,
                (row.topic_date, "points"): row.total_points,
            }
        )
    for note in run_reference_query(
        data_dir, "scored_notes", "created_at::DATE AS day, points"
    ):
        if note["day"] and note["day"] <= date(2024, 1, 30):
            expected.update(
                {(note["day"], "notes"): 1, (note["day"], "points"): note["points"]}
            )
    assert actual == expected
