"""Generate a small, dense synthetic network with frequent edge cases and deliberately corrupted rows.

Few accounts, coarse timestamps and many duplicates make ties, boundary values and conflicts common.
Conflicting duplicates never share an ingestion date, because deduplication could then keep either one.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

ACCOUNTS = [f"{index:02x}" for index in range(40)]
NAMES = [
    "ana",
    "ana",
    "ana",
    "Ana",
    "anna",
    "an",
    "äna",
    "an😀",
    "ana ",
    "bob",
    "b0b",
    " ",
    "",
    None,
    7,
    True,
    ["x"],
]
ABOUTS = ["hi", "hi", "{hi}", "[hi]", "", None, {"long": "text"}]
HASHTAGS = ["Art", "art", "ÉTÉ", "été", "cats", "", " "]
TEXTS = [
    "plain words",
    "see HTTPS://a.example",
    "http:/ no link",
    "😀" * 300,
    "[1]",
    "",
    None,
    {"a": 1},
]
AMOUNTS = [
    "1000",
    "21005",
    5000,
    "50",
    "+15",
    "0",
    "-30050",
    "1.5",
    "n/a",
    " 7",
    "9" * 20,
    None,
    [1],
]
RELAYS = [
    "wss://a.example",
    "WSS://A.example//",
    "wss://b.example/",
    "wss://c.example",
    "/",
    None,
]
EDGE_CASE_TAGS = [
    None,
    5,
    "e",
    {"e": "x"},
    [],
    ["e"],
    ["p"],
    ["p", None],
    ["p", ""],
    ["E", "x"],
    ["e", ["x"]],
    [1, True],
]
KINDS = [
    (1, "Note", ""),
    (1, "Memo", 'a "b",\r\nc'),
    (7, None, "NULL"),
    (None, "None", None),
    (None, None, None),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "keepalive",
    '{"id":"cut',
    '{"id":"x","kind":1} tail',
    "{'id':'x'}",
    "{}",
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    1706600000,
    "2024-02-30T10:00:00Z",
    "2024-01-29",
    "2024-01-29T25:00:00Z",
]


class _Generator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def instant(self):
        if self.chance(0.04):
            return datetime(self.choice([1969, 2021, 2035]), 12, 31, 23, 30, tzinfo=UTC)
        days = self.choice([0, 0, 1, 1, 1, 2, 2, 3, 4, 7, 8, 14, 30, 31, 90, 91, -1])
        offset = timedelta(
            minutes=30 * self.choice([0, 0, 1, 2, 3, 4, 47]),
            microseconds=self.choice([0, 0, 0, 1]),
        )
        return datetime(2024, 1, 30, tzinfo=UTC) - timedelta(days) + offset

    def spelled(self, timestamp):
        if self.chance(0.06):
            return self.choice(MALFORMED_TIMESTAMPS)
        zone = timezone(timedelta(hours=self.choice([-7, 0, 5.5])))
        naive = timestamp.replace(tzinfo=None)
        return self.choice(
            [
                timestamp.astimezone(zone).isoformat(),
                f"{naive.isoformat()}Z",
                str(naive),
            ]
        )

    def contacts(self, owner):
        if self.chance(0.1):
            return []
        owner_index = ACCOUNTS.index(owner)
        community = (
            ACCOUNTS[owner_index // 4 * 4 :][:4]
            if owner_index >= 24
            else ACCOUNTS[owner_index // 12 * 10 :][:13]
        )
        return [key for key in community if self.chance(0.93)] + self.sample(
            community + ["unknown"], self.randrange(2)
        )

    def request(self, payer):
        tags = [
            ["relays", "wss://a.example"],
            ["amount", self.choice(AMOUNTS[: self.choice([4, 13])])],
        ]
        if self.chance(0.3):
            tags = self.sample([*tags, ["amount", "77"], ["other", "12"], "amount"], 4)
        request_json = json.dumps(
            {"pubkey": self.choice([payer] * 9 + [None]), "tags": tags}
        )
        return request_json[:-3] if self.chance(0.05) else request_json

    def body(self, kind, owner, note_ids):
        event_tags = [
            ["e", self.choice(note_ids), "", "reply"][: self.choice([2, 4])]
            for _ in range(self.randrange(3))
        ]
        content = self.choice(TEXTS)
        tags = event_tags + event_tags[: self.chance(0.2)]
        if kind == 0:
            fields = {
                "name": self.choice(NAMES),
                "about": self.choice(ABOUTS),
                "nip05": self.choice([None, "a@b"]),
            }
            content = self.choice(
                [json.dumps(fields)] * 6 + ['{"name":"ana"}'] * 3 + ["{bad", "[]", None]
            )
        elif kind == 1:
            tags += [["t", self.choice(HASHTAGS)] for _ in range(self.randrange(3))]
        elif kind == 3:
            relay_hints = ["", "wss://a.example"]
            tags = [
                ["p", key, self.choice(relay_hints), "pal"][: self.randint(2, 4)]
                for key in self.contacts(owner)
            ]
        elif kind == 9735:
            payer = self.randrange(30)
            payee = payer // 5 * 5 + self.randrange(6)
            tags += [["p", ACCOUNTS[payee]], ["P", owner], ["bolt11", "invoice"]]
            tags += [
                ["description", self.request(ACCOUNTS[payer])]
                for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
            ]
        if self.chance(0.2):
            tags.insert(self.randint(0, len(tags)), self.choice(EDGE_CASE_TAGS))
        tags_json = json.dumps(tags)
        return {
            "content": content,
            "tags": self.choice(
                [tags_json] * 30 + [tags, tags_json[:-1], f"{tags_json}]", "{}", None]
            ),
        }

    def copies(self, event_index, kind, note_ids):
        """Yield the raw rows for one event, including duplicates and conflicting variants."""
        owner = self.choice(ACCOUNTS + ACCOUNTS[:1] * 20)
        created_at = self.instant()
        event = {
            "id": f"{event_index:04x}",
            "kind": self.choice(
                [kind] * 30 + [str(kind), f"+0{kind}", f"{kind} ", "note", None, [kind]]
            ),
            "pubkey": self.choice([owner] * 20 + [None, {"key": owner}]),
            "npub": self.choice([f"npub{owner}"] * 15 + [None, f"alias{owner}"]),
            "createdAt": self.spelled(created_at),
            "sig": "made-up",
            **self.body(kind, owner, note_ids),
            **(
                {"client": "app", "meta": {"id": 5, "tags": "[]"}}
                if self.chance(0.1)
                else {}
            ),
        }
        if self.chance(0.03):
            event.update(
                id=None,
                createdAt=(created_at + timedelta(seconds=event_index)).isoformat(),
            )
        arrived_at = (
            min(created_at, datetime(2024, 1, 30, tzinfo=UTC))
            if created_at.year > 2022
            else self.instant()
        )
        arrived_at = max(arrived_at, datetime(2023, 10, 1, tzinfo=UTC)) + timedelta(
            seconds=self.choice([0, 0.5, 90])
        )
        for variant in range(self.choice([1, 1, 1, 2])):
            ingestion_date = arrived_at.date() + timedelta(
                self.choice([0] * 8 + [1, -1])
            )
            for _ in range(self.choice([1, 1, 2, 3])):
                json_options = (
                    {}
                    if self.chance(0.5)
                    else {"ensure_ascii": False, "separators": (",", ":")}
                )
                payload = json.dumps(
                    {**event, "relayUrl": self.choice(RELAYS)}, **json_options
                )
                omit_date = variant == 0 and self.chance(0.04)
                yield payload, None if self.chance(0.03) else arrived_at, (
                    None if omit_date else ingestion_date
                )
            arrived_at += timedelta(days=self.choice([3, 4]))
            if self.chance(0.5):
                event.update(self.body(kind, owner, note_ids))
                if kind not in (0, 3):
                    event.update(
                        createdAt=self.spelled(self.instant()),
                        kind=self.choice([kind, kind, 7]),
                    )


def tables(seed, events=1200):
    """Generate rows for the four source tables, keyed by table name."""
    generator = _Generator(seed)
    kinds = generator.choices(
        [0, 1, 3, 6, 7, 9735, 42], [3, 6, 4, 2, 4, 4, 1], k=events
    )
    note_ids = [f"{index:04x}" for index, kind in enumerate(kinds) if kind in (1, 42)]
    note_ids += note_ids[:5] * 20 + ["missing", "lost", ""] * 3
    rows = [
        row
        for index, kind in enumerate(kinds)
        for row in generator.copies(index, kind, note_ids)
    ]
    rows += [
        (payload, *generator.choice(rows)[1:]) for payload in MALFORMED_PAYLOADS * 2
    ]
    generator.shuffle(rows)
    history, delivery = [], []
    for row in rows:
        is_after_cutoff = row[2] is not None and row[2] > date(2024, 1, 30)
        (delivery if is_after_cutoff or generator.chance(0.1) else history).append(row)
    choice = generator.choice
    reviews = [
        (
            review_id,
            choice([*ACCOUNTS, None]),
            choice([True, False, None]),
            choice([None, generator.instant()]),
        )
        for review_id in range(80)
    ]
    return {
        "raw_events": history,
        "raw_delivery": delivery,
        "event_kinds": KINDS,
        "account_reviews": reviews,
    }
