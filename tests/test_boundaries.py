"""Boundary and tie-breaking tests for the jobs, using small inputs with hand-computed expected results."""

import json
from datetime import UTC, date, datetime
from itertools import permutations

import pytest

from relaylens.cli import jobs
from relaylens.identity.flags import impersonator_flags
from relaylens.models.follows import list_versions, unfollows_daily
from tests.helpers import (
    to_multiset,
    contact_list,
    january,
    profile,
    sighting,
    make_sightings_df,
    write_tables,
)

JOBS = jobs()


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, rows, *columns, **tables):
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, raw_events=rows, **tables)
        )
        return to_multiset(result_df.select(*columns) if columns else result_df)

    return run_job


def day(day_of_month):
    return date(2024, 1, day_of_month)


def engagement_sighting(event_id, target_id, kind=7, pubkey="bob", **kwargs):
    return sighting(event_id, kind, pubkey, tags=[["e", target_id]], **kwargs)


def zap(event_id, payer, payee, msats, target_id=None, signer="wallet", **kwargs):
    request = json.dumps({"pubkey": payer, "tags": [["amount", str(msats)]]})
    return sighting(
        event_id,
        9735,
        signer,
        tags=[["p", payee], ["e", target_id], ["description", request]],
        **kwargs,
    )


def changed(row, **overrides):
    return json.dumps(json.loads(row[0]) | overrides), *row[1:]


def with_arrival_time(row, arrived_at, ingestion_date=None):
    return row[0], arrived_at, ingestion_date or arrived_at and arrived_at.date()


def get_flagged_profiles(spark, profiles):
    """Return flagged rows keyed by pubkey, given (pubkey, username, description, follower_count) tuples."""
    input_df = spark.createDataFrame(
        profiles,
        "pubkey_hex STRING, username STRING, description STRING, follower_count LONG",
    )
    profiles_df = input_df.selectExpr("* EXCEPT (follower_count)", "pubkey_hex AS npub")
    flagged_rows = impersonator_flags(
        profiles_df, input_df.select("pubkey_hex", "follower_count")
    ).collect()
    return {row.pubkey_hex: row for row in flagged_rows}


def test_impersonator_frequency_and_follower_ratio_thresholds_are_inclusive(spark):
    groups = {
        "five": [100, 11, 10, 50, 50],
        "four": [100, 0, 1, 2],
        "unfollowed": [0] * 5,
        "": [100, 0, 0, 0, 0],
    }
    rows = [
        (f"{name}{i}", name, "", count)
        for name, counts in groups.items()
        for i, count in enumerate(counts)
    ]
    groups = {"three": [10, 1, 2], "two": [10, 0]}
    rows += [
        (f"{text}{i}", "", text, count)
        for text, counts in groups.items()
        for i, count in enumerate(counts)
    ]
    actual = {
        key: (row.username_flag, row.description_flag)
        for key, row in get_flagged_profiles(spark, rows).items()
    }
    assert actual == {"five2": (True, False), "three1": (False, True)}


def test_risk_score_is_monotonic_in_frequency_and_follower_ratio(spark):
    rows = [
        (str(n), "ab"[n % 3 == 0], "cd"[n % 4 == 0], 100 if n < 2 else n % 11)
        for n in range(60)
    ]
    flagged_rows = get_flagged_profiles(spark, rows).values()
    assert len(flagged_rows) == 58 and all(row.risk_score > 0 for row in flagged_rows)
    for left, right in permutations(flagged_rows, 2):
        if all(
            left[f"{field}_frequency"] >= right[f"{field}_frequency"]
            and left[f"{field}_follower_ratio"] <= right[f"{field}_follower_ratio"]
            for field in ("username", "description")
        ):
            assert left.risk_score >= right.risk_score


def test_influence_score_increases_with_each_metric_independently(run):
    rows = [
        sighting(key, pubkey=key)
        for key in ("plain", "followed", "self", "liked", "paid")
    ]
    rows += [
        contact_list("l", "bob", ["followed"]),
        engagement_sighting("s", "self", pubkey="self"),
        engagement_sighting("r", "liked"),
    ]
    actual = {
        row[0]: row[1:]
        for row in run("user_influence_score", [*rows, zap("z", "bob", "paid", 1)])
    }
    expected = {
        "plain": (0, 0, 0, 0),
        "followed": (1, 0, 0, 0),
        "self": (0, 1, 0, 0),
        "liked": (0, 1, 1, 0),
    }
    assert {key: actual[key][:4] for key in expected} == expected and actual["paid"][
        :4
    ] == (0, 0, 0, 1)
    assert actual["plain"] == actual["bob"]
    for lower, higher in [
        ("plain", "followed"),
        ("plain", "self"),
        ("self", "liked"),
        ("plain", "paid"),
    ]:
        assert 0 <= actual[lower][4] < actual[higher][4] <= 1


def test_follower_counts_use_distinct_npubs_and_case_sensitive_keys(run):
    rows = [
        contact_list("1", "ann", ["x", "x", "X", "ann"]),
        changed(contact_list("2", "bob", "xy"), npub=None),
    ]
    assert run("follower_counts", rows) == to_multiset(
        [("x", 1), ("X", 1), ("ann", 1), ("y", 0)]
    )


def test_profile_frequency_groups_by_exact_value(run):
    rows = [
        profile(str(key), str(key), name)
        for key, name in enumerate(["Al", "Al", "al", " ", "", None])
    ]
    assert run("profile_frequency", rows) == to_multiset(
        [("username", "Al", 2), ("username", "al", 1), ("username", " ", 1)]
    )


def test_kind_lookup_uses_min_name_and_leaves_null_kind_unmatched(run):
    kinds = [
        (1, "note", None),
        (1, "Post", None),
        (1, None, None),
        (7, None, None),
        (None, "odd", None),
    ]
    rows = [sighting("a"), sighting("b", 7), sighting("c", None)]
    assert run("kind_names", rows, "id", "kind_name", event_kinds=kinds) == to_multiset(
        [("a", "Post"), ("b", None), ("c", None)]
    )


def test_contact_entries_keep_first_tag_per_contact(run):
    rows = [
        sighting(
            "l",
            3,
            tags=[
                ["p", "bob", ""],
                ["p", "bob", "r", "B"],
                ["p", "cy", "r", "C"],
                ["p"],
            ],
        )
    ]
    actual = run("contact_entries", [*rows, sighting("old", pubkey="bob", filed=1)])
    assert {row[1:5] for row in actual} == {
        ("bob", "npub-bob", "", None),
        ("cy", None, "r", "C"),
    }


def test_weekly_top_users_break_ties_by_npub(run):
    rows = [sighting(key, pubkey=key, at=january(23, 0)) for key in "abcdefghijk"]
    rows.append(sighting("early", 9735, "k", january(22, 23, 59, 59)))
    assert run("top_users", rows) == to_multiset(
        (f"npub-{key}", 2, 1, 0) for key in "abcdefghij"
    )


def test_trending_notes_start_yesterday_and_break_ties_by_id(run):
    rows = [
        sighting(f"{n:02}", at=january(29, 0) if n else january(28, 23, 59, 59))
        for n in range(22)
    ]
    rows += [engagement_sighting(f"r{n}", f"{n:02}") for n in range(22)]
    assert run("trending_notes", rows, "note_id") == to_multiset(
        (f"{n:02}",) for n in range(1, 21)
    )


def test_dau_trend_includes_thirty_day_lookback_and_future_dates(run):
    rows = [sighting(str(n), at=datetime(2023, 12, n, tzinfo=UTC)) for n in (30, 31)]
    rows.append(sighting("nobody", pubkey=None, at=january(31)))
    assert run("dau_trend", rows) == to_multiset(
        [(date(2023, 12, 31), 1), (day(31), 0)]
    )


def test_content_engagement_90d_deduplicates_events(run):
    window_start = datetime(2023, 11, 1, tzinfo=UTC)
    before_window = datetime(2023, 10, 31, 23, 59, 59, tzinfo=UTC)
    rows = [
        with_arrival_time(sighting("n"), window_start),
        with_arrival_time(engagement_sighting("gone", "n", 6), before_window),
        sighting("unloved"),
    ]
    rows += [sighting("r", 7, "bob", tags=[["e", "n"]] * 2)] * 2 + [
        zap("z", "cy", "ann", 500_000, "n")
    ]
    assert run("content_engagement_90d", rows) == to_multiset(
        [("n", "ann", january(30), 1, 0, 0, 1, 2, 500_000, 2.5)]
    )


def test_id_conflicts_ignore_formatting_but_distinguish_null_from_empty(run):
    rows = [
        sighting("a"),
        changed(
            sighting("a"), kind="1", createdAt="2024-01-30 14:00:00+02:00", sig="other"
        ),
    ]
    rows += [sighting("b"), sighting("b"), sighting("b", content=None)]
    assert run("event_id_conflicts", rows) == to_multiset([("b", 2, 3)])


def test_orphan_references_exclude_existing_targets_of_any_kind(run):
    rows = [
        sighting("known", 42),
        engagement_sighting("a", "known"),
        engagement_sighting("b", "KNOWN", at=january(3)),
    ] * 2
    assert run(
        "orphan_references",
        [*rows, engagement_sighting("c", "KNOWN", pubkey=None, at=None)],
    ) == to_multiset([("KNOWN", 2, 1, january(3))])


def test_activity_audit_reports_changes_from_deduplication(run):
    rows = [
        sighting("a"),
        sighting("a"),
        sighting("b", 7, "bob"),
        sighting(None, pubkey="cy"),
    ]
    assert run(
        "user_activity_audit",
        rows,
        "old_score",
        "new_score",
        "status",
        "changed_columns",
    ) == to_multiset(
        [
            (4, 2, "changed", ["activity_score", "notes_published"]),
            (1, 1, "same", []),
            (2, None, "removed", []),
        ]
    )


def test_zaps_are_attributed_to_payer_and_payee_regardless_of_signer(run):
    rows = [zap("1", "a", "b", 5, "n")] * 2 + [
        zap("2", "a", "b", 7),
        zap("free", "a", "b", 0),
    ]
    rows.append(zap("own", "a", "a", 1, signer="a", at=None))
    assert run("zap_flows", rows) == to_multiset(
        [(day(30), "a", "b", 2, 12, 7, 1), (None, "a", "a", 1, 1, 1, 0)]
    )
    assert run("zap_balances", rows) == to_multiset(
        [("a", 3, 13, 2, 1, 1, 1, -12), ("b", 0, 0, 0, 2, 12, 1, 12)]
    )
    assert run("zap_signers", rows) == to_multiset(
        [("wallet", 2, 0, 1, 12), ("a", 1, 1, 1, 1)]
    )


def test_follow_interval_includes_start_and_excludes_end(run):
    start = january(5, 1)
    end = january(5, 2)
    refollowed_at = january(6)
    rows = [
        contact_list("1", "bob", ["ann"], at=start),
        contact_list("4", "bob", ["ann"], at=refollowed_at),
    ]
    rows += [
        contact_list("2", "bob", ["ann", "x"], at=end),
        contact_list("3", "bob", [], at=end),
    ]
    rows += [
        sighting("n"),
        engagement_sighting("in", "n", at=start),
        engagement_sighting("out", "n", at=end),
        engagement_sighting("own", "n", 7, "ann"),
    ]
    assert run("social_graph_history", rows) == to_multiset(
        [("bob", "ann", start, end), ("bob", "ann", refollowed_at, None)]
    )
    assert run("follower_growth_daily", rows) == to_multiset(
        [("ann", day(5), 1, 1, 0), ("ann", day(6), 1, 0, 1)]
    )
    assert run("follower_engagement_share", rows) == to_multiset([("ann", 2, 1, 0.5)])


def test_hashtag_trends_use_seven_day_baseline(run):
    rows = [
        sighting(str(n), at=january(n), tags=[["t", "Sea"], ["t", "sea"]])
        for n in (1, 2, 9)
    ]
    rows.append(sighting("new", at=january(9), tags=[["t", "zoo"], ["t", ""]]))
    assert run(
        "hashtag_trends",
        rows,
        "trend_date",
        "hashtag",
        "prior_count",
        "lift",
        "trend_rank",
    ) == to_multiset(
        [
            (day(1), "sea", 0, 1, 1),
            (day(2), "sea", 1, 7 / 8, 1),
            (day(9), "sea", 1, 7 / 8, 2),
            (day(9), "zoo", 0, 1, 1),
        ]
    )


def test_reciprocity_is_null_without_followees(run):
    rows = [contact_list("1", "a", "abc"), contact_list("2", "b", "a")]
    assert run("follow_reciprocity", rows) == to_multiset(
        [("a", 2, 1, 1, 0.5), ("b", 1, 1, 1, 1.0), ("c", 0, 1, 0, None)]
    )


def test_follow_list_farms_cluster_transitively_at_similarity_threshold(run):
    follow_lists = {
        "a": range(18),
        "b": range(2, 20),
        "c": range(4, 22),
        "d": range(7, 25),
        "e": range(9),
        "f": range(9),
    }
    rows = [
        contact_list(key, key, map(str, followees))
        for key, followees in follow_lists.items()
    ]
    assert run("follow_list_farms", rows) == to_multiset((key, "a", 3) for key in "abc")


def test_home_feed_ranks_top_twenty_by_score_then_time_then_id(run):
    rows = [sighting(f"{n:02}", at=january(29, 0)) for n in range(20)] + [
        contact_list("l", "bob", ["ann"])
    ]
    rows += [
        sighting("newer"),
        sighting("old", at=january(28, 23)),
        sighting("ahead", at=january(31, 0)),
    ]
    expected_order = ["19", "newer", *(f"{n:02}" for n in range(18))]
    assert run(
        "home_feed", [*rows, engagement_sighting("r", "19")], "feed_rank", "note_id"
    ) == to_multiset(enumerate(expected_order, 1))


def test_tied_authors_share_a_rank(run):
    rows = [sighting(f"{key}{n}", pubkey=key) for key in "abc" for n in (1, 2)]
    assert run(
        "top_authors",
        [
            *rows,
            engagement_sighting("x", "a2", pubkey="a"),
            engagement_sighting("y", "b1"),
        ],
    ) == to_multiset(
        [("a", 2, 1, 1, "a2", 1), ("b", 2, 1, 1, "b1", 1), ("c", 2, 0, 0, "c1", 3)]
    )


def test_power_user_cutoff_rounds_up_and_includes_ties(run):
    rows = [sighting(str(n), 7, str(n)) for n in range(98)]
    rows += [
        sighting(key, kind, key) for key, kind in {"a": 9735, "b": 6, "c": 6}.items()
    ]
    assert run("power_users", rows) == to_multiset(
        (key, score, 1, 1, score / 109) for key, score in zip("abc", (5, 3, 3))
    )


def test_cohort_weeks_end_on_sunday(run):
    rows = [
        sighting(f"{key}{n}", pubkey=key, at=january(n))
        for key, n in [("a", 7), ("a", 8), ("b", 1), ("b", 31)]
    ]
    assert run("cohort_retention", rows) == to_multiset(
        [(day(1), 0, 2, 2, 1.0), (day(1), 1, 1, 2, 0.5)]
    )


def test_activity_shifts_include_exactly_doubled_and_halved_scores(run):
    rows = [
        sighting(str(n), kind, at=january(n)) for n, kind in [(9, 7), (10, 1), (23, 7)]
    ]
    assert run(
        "activity_shifts", rows, "period_start", "score", "previous_score", "shift"
    ) == to_multiset(
        [
            (day(3), 1, 0, "started"),
            (day(10), 2, 1, "rose"),
            (day(17), 1, 2, "fell"),
            (day(24), 0, 1, "stopped"),
        ]
    )


def test_p90_is_zero_when_one_in_ten_notes_has_engagement(run):
    rows = [sighting(str(n), tags=[["e"], ["t", ""]]) for n in range(10)] + [
        engagement_sighting("r", "0", 6)
    ]
    assert run(
        "content_type_performance", [*rows, sighting("link", content="HTTPS://x")]
    ) == to_multiset(
        [(False, False, False, 10, 1, 0.3, 0), (False, False, True, 1, 0, 0.0, 0)]
    )


def test_profile_history_adds_version_only_on_change(run):
    versions = [
        ("1", 1, "A"),
        ("2", 2, "A"),
        ("3", 3, "tied"),
        ("4", 3, "B"),
        ("5", 4, "A"),
    ]
    rows = [
        profile(event_id, "ann", name, at=january(n)) for event_id, n, name in versions
    ]
    assert run(
        "profile_history", rows, "version_number", "event_id", "valid_to", "username"
    ) == to_multiset(
        [(1, "1", january(3), "A"), (2, "4", january(4), "B"), (3, "5", None, "A")]
    )


def test_relays_tied_on_arrival_time_both_count_as_first(run):
    rows = [
        changed(sighting("a"), relayUrl=url) for url in ("WSS://r//", "wss://r", None)
    ]
    rows.append(with_arrival_time(sighting("b"), None))
    assert run("relay_coverage", rows) == to_multiset(
        [("wss://r", 2, 1, 0, 1, 0.5), (None, 2, 2, 1, 1, 1.0)]
    )


def test_arrival_lag_of_exactly_three_days_is_not_late(run):
    event_times = [
        january(30, 20),
        january(30, 20, 0, 1),
        january(27, 20),
        january(26, 20),
        None,
    ]
    rows = [
        with_arrival_time(
            sighting("a", at=created_at), january(30, 20), day(30 if created_at else 29)
        )
        for created_at in event_times
    ]
    assert run("arrival_lag_daily", rows) == to_multiset(
        [(day(30), 5, 1, 1, 1, 1, 3 * 86400, 4 * 86400)]
    )


def test_list_versions_include_previous_date_and_entries(spark):
    rows = [
        contact_list("a", "ann", ["x", "y"], at=january(28, 0)),
        contact_list("b", "ann", ["y"]),
    ] * 2
    sightings_df = make_sightings_df(spark, [*rows, contact_list("c", "bob", [])])
    versions_df = list_versions(sightings_df).select(
        "id", "prev_listed", "prev_event_date"
    )
    assert to_multiset(versions_df) == to_multiset(
        [("a", None, None), ("b", ["x", "y"], day(28)), ("c", None, None)]
    )
    assert to_multiset(unfollows_daily(sightings_df)) == to_multiset(
        [(day(30), "x", 1, ["npub-ann"])]
    )
