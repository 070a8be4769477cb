"""Tests for deletion requests, contact list wipes and relay preferences, using synthetic rows."""

import json

from relaylens.content.deletions import find_deleted_notes
from relaylens.entities import LINKS_EXPR, deduplicate_events
from relaylens.kinds import CONTACT_LIST, DELETION
from relaylens.quality.collection import relay_preferences
from relaylens.social.history import detect_list_wipes
from tests.helpers import (
    to_multiset,
    contact_list,
    january,
    sighting,
    make_sightings_df,
)


def test_only_author_can_delete_note(spark):
    def deletion_request(event_id, pubkey, note_ids, created_at):
        return sighting(
            event_id,
            DELETION,
            pubkey,
            created_at,
            [["e", note_id] for note_id in note_ids],
        )

    rows = [
        sighting("gone", at=january(1)),
        sighting("undated", at=None),
        sighting("kept"),
        sighting("like", 7),
    ]
    rows += [
        sighting("unsigned", pubkey=None),
        deletion_request("r0", None, ["unsigned"], january(2)),
    ]
    rows += [
        deletion_request(
            "r1", "ann", ["gone", "gone", "like", "unknown", None], january(3)
        )
    ] * 2
    rows += [
        deletion_request("r2", "ann", ["gone", "undated"], None),
        deletion_request("r3", "bob", ["gone", "kept"], january(2)),
    ]
    assert to_multiset(
        find_deleted_notes(make_sightings_df(spark, rows))
    ) == to_multiset(
        [("gone", "ann", january(1), january(3), 2), ("undated", "ann", None, None, 1)]
    )


def test_list_wipe_reports_contacts_restored_by_next_version(spark):
    versions = {
        "ann": ["bcdef", "f", "bcdxyz", "xy", "bcdef", ""],
        "bob": ["cdef", ""],
        None: ["bcdef", ""],
    }
    rows = [
        contact_list(f"{owner}{day}", owner, contacts, at=january(day))
        for owner, contact_lists in versions.items()
        for day, contacts in enumerate(contact_lists, 1)
    ]
    rows += [rows[1], contact_list("undated", "ann", "", at=None)]
    result_df = detect_list_wipes(
        deduplicate_events(make_sightings_df(spark, rows), [CONTACT_LIST], LINKS_EXPR)
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("ann", "ann2", january(2), 5, 4, january(3), 3),
            ("ann", "ann6", january(6), 5, 5, None, None),
        ]
    )


def test_account_counts_once_per_relay_in_latest_contact_list(spark):
    contents = [
        ("ann", json.dumps({"wss://old.example": {"read": True}})),
        (
            "ann",
            json.dumps(
                {
                    "wss://a.example": {"read": True},
                    "WSS://A.example/": {"read": False, "write": True},
                }
            ),
        ),
        (
            "bob",
            json.dumps({"wss://a.example": None, "wss://b.example": {"write": True}}),
        ),
        ("cy", '{"wss://a.example": {"read": true'),
        ("dee", '["wss://a.example"]'),
        ("eve", None),
    ]
    rows = [
        contact_list(str(index), owner, [], content=text)
        for index, (owner, text) in enumerate(contents)
    ]
    assert to_multiset(
        relay_preferences(make_sightings_df(spark, rows))
    ) == to_multiset([("wss://a.example", 2, 1, 1), ("wss://b.example", 1, 0, 1)])
