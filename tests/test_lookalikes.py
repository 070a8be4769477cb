"""Compare lookalike username detection with a brute-force reference. All usernames are synthetic."""

import random
from itertools import product

from relaylens.identity.lookalikes import find_lookalike_usernames
from tests.helpers import to_multiset

SCHEMA = "pubkey STRING, username STRING, followers BIGINT"


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_matches_each_lookalike_to_most_followed_original(spark):
    rng = random.Random(7)
    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aAb😀\nİ", repeat=length)
    ]
    sampled_names = names[:42] + rng.choices(names, k=300)
    accounts = [
        (f"{key:03d}", name, rng.choice([0, 1, 9, 10, 100, 1000]))
        for key, name in enumerate(sampled_names)
    ]
    expected = []
    for key, name, followers in accounts:
        originals = [
            candidate
            for candidate in accounts
            if candidate[1] != name
            and candidate[2] >= max(1, 10 * followers)
            and within_one_edit(name.lower(), candidate[1].lower())
        ]
        if originals:
            expected.append(
                (
                    key,
                    name,
                    followers,
                    *min(
                        originals, key=lambda candidate: (-candidate[2], candidate[0])
                    ),
                )
            )
    unnamed_accounts = [("empty", "", 10**6), ("null", None, 10**6)]
    assert to_multiset(
        find_lookalike_usernames(
            spark.createDataFrame(accounts + unnamed_accounts, SCHEMA)
        )
    ) == to_multiset(expected)


def test_long_usernames_are_compared_without_truncation(spark):
    name = "ab" * 40_000
    accounts = [
        ("real", name, 50),
        ("one edit", name[:-1], 0),
        ("two edits", f"{name}xx", 0),
    ]
    matches_df = find_lookalike_usernames(spark.createDataFrame(accounts, SCHEMA))
    assert to_multiset(matches_df.select("pubkey", "original_pubkey")) == to_multiset(
        [("one edit", "real")]
    )
