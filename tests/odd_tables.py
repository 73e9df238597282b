"""Small synthetic input tables with a high density of edge cases.

Each value is sampled from a small set, so ties, duplicates, boundary values and nulls are common.
Some bodies and signatures are intentionally corrupted.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    FACEBOOK,
    ORGANIC,
    TIKTOK,
    YOUTUBE,
    at,
    booking_request,
    crm_request,
    view,
)

MISSING = object()
EMAILS = [
    None,
    "",
    " ",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "É@x.example",
    "é@x.example",
]
NAMES = [None, "", "Zoë 🌱 Quill", 'Line\nbreak "quoted" 100%s', "Ведра"]
CHANNELS = [FACEBOOK, FACEBOOK, YOUTUBE, TIKTOK, "Facebook_Paid_Ads", ORGANIC, None]
CAMPAIGNS = [
    None,
    "",
    FACEBOOK,
    "1.2.3.4",
    "01.2.3.255",
    "1.2.3.256",
    "1.2.3.4\n",
    *"abcdefghijkl",
]
MALFORMED_BODIES = [
    "",
    " ",
    "7",
    "null",
    '"text"',
    "[7]",
    "[null]",
    "[[]]",
    "[]",
    "{}",
    "<html>",
    "{'a':1}",
]


class EdgeCaseTableGenerator:
    """Generate all input tables from a single random seed."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def all(self) -> dict[str, list]:
        """Return the generated rows, keyed by table name."""
        return {
            "booking_deliveries": self._requests(
                booking_request, self._booking_event, 150
            ),
            "crm_deliveries": self._requests(crm_request, self._crm_event, 600),
            "booking_files": self._booking_files(),
            "channel_map": [("p1", FACEBOOK), ("p2", YOUTUBE), ("unused", TIKTOK)],
            "spend_files": self._spend_files(),
            "spend_polls": self._spend_polls(),
            "lead_owners": self._lead_owners(),
            "video_files": self._video_files(),
            "video_feed": self._video_feed(),
            "tracked_media": [
                ("m1", None),
                ("m2", at(hours=5)),
                ("007", at(days=9)),
                ("idle", None),
            ],
            "bookings": [self._booking(index) for index in range(700)],
            "leads": [self._lead(index) for index in range(0, 150, 3)],
            "crm_refetches": [self._refetch(index) for index in range(400)],
            "snapshot_answers": self._answers(
                ["metadata", "engagement"], self._snapshot
            ),
            "video_pages": self._answers([1, 2, 3], self._page),
        }

    def _pick(self, *choices: object) -> object:
        return self._random.choice(choices)

    def _object(self, **choices: list) -> dict:
        sampled = {name: self._pick(*values) for name, values in choices.items()}
        return {name: value for name, value in sampled.items() if value is not MISSING}

    def _moment(
        self, step: timedelta, num_steps: int, start: datetime = at()
    ) -> datetime:
        jitter = timedelta(microseconds=self._pick(0, 0, 0, 0, 1, -1))
        return start + step * self._random.randrange(num_steps) + jitter

    def _time_texts(self) -> list:
        text = self._moment(timedelta(hours=1), 30).isoformat()
        invalid = self._pick(
            "2026-02-30T00:00:00Z", text.replace("T", " "), "soon", "", None
        )
        return [text, text + "Z", text + "+02:00", text + "-05:00", invalid]

    def _body(self, value: object) -> str:
        text = json.dumps(
            value, ensure_ascii=self._pick(True, False), indent=self._pick(None, 1)
        )
        if self._random.random() < 0.85:
            return text
        return self._pick(
            *MALFORMED_BODIES,
            text[:-1],
            text + " x",
            text + "]",
            f" {text}\n",
            f"[{text}]",
        )

    def _requests(self, make_request, make_event, count: int) -> list[dict]:
        requests, bodies = [], []
        for delivery_id in self._random.sample(range(count), count):
            bodies.append(self._body(make_event()))
            received_at = self._moment(
                timedelta(minutes=2), 25, at(hours=23, minutes=30)
            )
            row = make_request(
                delivery_id,
                received_at,
                self._pick(*bodies[-1:] * 4, self._pick(*bodies)),
            )
            encoded = base64.b64encode(row["body"].encode()).decode()
            overrides = [
                {"body": encoded, "is_base64_encoded": True},
                {"body": self._pick("%%%", "//7A", None), "is_base64_encoded": True},
                {"body": row["body"] + " "},
                {
                    "headers": self._pick(
                        None, [], [None, {"name": None}, *row["headers"]]
                    )
                },
            ]
            requests.append(row | self._pick(*overrides, *[{}] * 20))
        return requests

    def _booking_event(self) -> dict:
        def make_url(resource_id: object) -> str:
            return f"https://booking.example/a/{resource_id}" + self._pick(
                "", "", "/", "//?b=/c#d"
            )

        host = self._object(user_email=EMAILS, user_name=NAMES)
        meeting = self._object(
            name=NAMES,
            event_type=[
                make_url("p1"),
                make_url("p2"),
                make_url("p3"),
                make_url("p4"),
                "",
                MISSING,
            ],
            start_time=self._time_texts(),
            end_time=self._time_texts(),
            event_memberships=[
                [host],
                [host, {"user_email": "second"}],
                [],
                None,
                [None],
            ],
        )
        tracking = self._object(
            utm_campaign=CAMPAIGNS[:4], utm_source=[None, "mail", YOUTUBE]
        )
        answers = [
            self._object(
                question=["Which CHANNEL?", "resource", "Why?", None],
                answer=[TIKTOK, f"\t{YOUTUBE}\N{NO-BREAK SPACE}", "a friend", None],
            )
            for _ in range(self._random.randrange(4))
        ]
        payload = self._object(
            id=[MISSING, MISSING, "", "own-id"],
            uri=[*[make_url(self._random.randrange(40))] * 8, "", MISSING],
            name=NAMES,
            email=EMAILS,
            created_at=self._time_texts(),
            status=["active", "canceled", None],
            rescheduled=[True, False, MISSING],
            old_invitee=[*[make_url(self._random.randrange(42))] * 12, None, ""],
            tracking=[*[tracking] * 8, None, MISSING, json.dumps(tracking)],
            questions_and_answers=[answers, answers, None],
            scheduled_event=[*[meeting] * 10, None, {}, [meeting], ""],
        )
        return self._object(payload=[*[payload] * 20, None, MISSING, "text"])

    def _crm_event(self) -> dict:
        lead_id = f"lead_{self._pick(1, *[self._random.randrange(150)] * 5)}"
        data = self._object(
            id=[lead_id, lead_id, MISSING],
            display_name=NAMES,
            status_label=["Warm", "Warm", "Cold", "", None],
            date_created=self._time_texts(),
        )
        event = self._object(
            id=["ev_1", "ev_2", None],
            action=["created", "updated", "updated", "deleted", None],
            object_type=[*["lead"] * 6, "opportunity", None],
            lead_id=[lead_id, lead_id, lead_id, "", MISSING],
            data=[*[data] * 6, {}, None, "text", [data], MISSING],
            date_created=self._time_texts(),
        )
        return self._object(event=[*[event] * 30, "text", None])

    def _booking_path(self, index: int) -> str:
        day = at(days=self._random.randrange(3)).date()
        return f"raw/calendly_webhook_events/dt={day}/invitee_{index}.json"

    def _booking_files(self) -> list[tuple]:
        paths = (
            self._booking_path(n) + self._pick(*[""] * 15, ".tmp") for n in range(150)
        )
        return [(path, self._body(self._booking_event())) for path in paths]

    def _spend_files(self) -> list[tuple]:
        def make_record() -> dict:
            day = str(at(days=self._random.randrange(-40, 6)).date())
            return self._object(
                date=[*[day] * 12, "2026-13-01", day + "T00:00:00", None],
                channel=CHANNELS,
                spend=[
                    12.5,
                    "12.50",
                    100,
                    0,
                    -3.25,
                    0.1,
                    "NaN",
                    "$5",
                    "",
                    True,
                    None,
                    MISSING,
                ],
            )

        files = []
        for day in (at(days=offset).date() for offset in range(-30, 4) if offset % 7):
            suffix = self._pick(*[".json"] * 9, ".json.bak")
            path = f"raw/calendly_spend/dt={day}/spend_data_{day}{suffix}"
            files.append((path, self._body([make_record() for _ in range(20)])))
        return files

    def _spend_polls(self) -> list[tuple]:
        polls = []
        for poll_id in self._random.sample(range(120), 120):
            polled_at = self._moment(timedelta(hours=12), 30, at(days=-12))
            names = [
                f"spend_data_{(polled_at - timedelta(self._pick(1, 1, 2))).date()}.json"
            ]
            manifest = self._pick(
                names, [7, None, *names], {"files": names}, {"other": names}, names[0]
            )
            polls.append(
                (poll_id, polled_at, self._pick(*[self._body(manifest)] * 9, None))
            )
        return polls

    def _lead_owners(self) -> list[tuple]:
        versions = {
            (
                f"lead_{self._random.randrange(160)}",
                self._moment(step, 30, at(hours=23, minutes=30)),
            )
            for step in [timedelta(minutes=2), timedelta(hours=6)] * 150
        }
        rows = [
            (
                lead_id,
                self._pick(*NAMES),
                self._email(),
                self._pick("Quiz", "", None),
                available_at,
            )
            for lead_id, available_at in sorted(versions)
        ]
        return rows + rows[::10]

    def _email(self) -> str | None:
        return self._pick(
            self._pick(*EMAILS), *[f"u{self._random.randrange(90)}@x.example"] * 2
        )

    def _lead(self, index: int) -> dict:
        return self._object(
            lead_id=[f"lead_{index}"],
            display_name=NAMES,
            status_label=["Warm", None],
            date_created=[
                *self._time_texts(),
                *(at(days=-d).isoformat() for d in (7, 30, 31, 60)),
            ],
            lead_owner=[None, None, "", " ", "Owner"],
            lead_email=[None, None, "", "kept@x.example"],
            funnel=[None, "", "Blog"],
            processed_at=[
                at(),
                datetime(2024, 12, 31, 23, 59, 59),
                datetime(2025, 1, 1),
            ],
        )

    def _booking(self, index: int) -> dict:
        start = self._moment(timedelta(minutes=30), 200, at(days=-2))
        booked_times = [
            self._moment(timedelta(hours=6), 40, at(days=d))
            for d in (0, 0, 0, -38, -364)
        ]
        return self._object(
            booking_id=[*[str(self._random.randrange(20, 600))] * 12, None],
            invitee_name=NAMES,
            invitee_email=[self._email()],
            channel=CHANNELS,
            campaign_raw=CAMPAIGNS,
            event_type_id=[f"p{self._random.randrange(12)}", "p1", None],
            booked_at=[*booked_times * 3, None],
            meeting_name=["Call (FB)", "YT-TC", "MATCH", "éTC", "fb", None],
            meeting_start_time=[*[start] * 9, None],
            meeting_end_time=[
                *(start + timedelta(minutes=m) for m in (30, 30, 60, 0, -30, 3000)),
                None,
            ],
            employee_email=["desk@team.example", "Desk@team.example", "", None],
            employee_name=["Desk", "Front Desk", None],
            timezone=[
                "UTC",
                "Asia/Kathmandu",
                "America/New_York",
                "utc",
                "+02:00",
                "No/Zone",
                "",
                None,
            ],
            status=["active", "active", "canceled", "Canceled", None],
            rescheduled=[True, False, None],
            source_file=[self._booking_path(index)],
        )

    def _video_files(self) -> list[tuple]:
        def make_metadata() -> dict:
            return self._object(
                hashedId=["h1", "", MISSING],
                hashed_id=["h2", "", MISSING],
                name=["Démo", "Démo", "Démo", None],
                duration=[60, 60.0, 60, None],
                created=self._time_texts(),
            )

        def make_engagement() -> dict:
            play_counts = [10, 12.7, 30, "40", None, MISSING]
            stats = self._object(
                play_count=play_counts,
                deep=[{"a": {"é": {"c": "ü"}}, "e": {}}, MISSING],
            )
            return self._object(
                stats=[stats, stats, None, MISSING],
                play_count=play_counts,
                engagement=[0.5, MISSING, MISSING],
                media_id=[{"a": 1}, "other", MISSING],
                mixed=[True, "", "[1]", [], [1.5, {"é": None}], *[MISSING] * 5],
            )

        def make_event() -> dict:
            return self._object(
                event_key=["e1", "e2", "e3", None],
                visitor_key=["v1", "vé", MISSING],
                received_at=self._time_texts(),
                percent_viewed=[0, 0.25, None],
                conversion_data=[{}, {"clicked": True}, None, "{}", MISSING],
                tags=[[], ["🌱", 'a"b'], "", MISSING],
                media_id=["other", MISSING],
                zeta=[1, None, MISSING],
                Alpha=[{}, MISSING],
            )

        files = {}
        for _ in range(260):
            folder = self._pick(
                *(f"media_id={m}" for m in ("m1", "m2", "007", "x", "")), "import"
            )
            day = self._pick(
                *[at(days=self._random.randrange(12)).date()] * 9, "2026-02-30"
            )
            name, value = self._pick(
                ("metadata", make_metadata()),
                (
                    "engagement",
                    self._pick(
                        make_engagement(), [make_engagement(), make_engagement()]
                    ),
                ),
                ("events_", [make_event() for _ in range(self._random.randrange(4))]),
            )
            name = self._pick(
                *[f"{name}.json"] * 8,
                f"{name}2.json",
                f"old_{name}.json",
                f"{name}.tmp",
            )
            files[f"raw/wistia_stats/{folder}/dt={day}/{name}"] = self._body(value)
        return list(files.items())

    def _refetch(self, index: int) -> tuple:
        day = at(days=self._random.randrange(2)).date()
        lead_number = self._random.randrange(150)
        step = self._pick(timedelta(minutes=2), timedelta(days=1))
        landed_at = self._moment(step, 30, at(days=1))
        body = self._pick(*[self._body(self._crm_event())] * 9, None)
        return (
            index,
            f"raw/crm_events/dt={day}/crm_event_lead_{lead_number}.json",
            landed_at,
            body,
        )

    def _answers(self, calls: list, make_body) -> list[tuple]:
        rows = [
            (
                media_id,
                pulled_at,
                call,
                self._pick(*[200] * 30, 503),
                make_body(pulled_at),
            )
            for media_id in ("m1", "m2", "007", "untracked")
            for pulled_at in (at(hours=hour) for hour in range(0, 240, 6))
            for call in calls
            if self._random.random() < 0.97
        ]
        return rows + rows[::9]

    def _snapshot(self, _: datetime) -> str:
        return self._body(
            self._object(duration=[60, None], play_count=[3, 4.5, MISSING])
        )

    def _page(self, pulled_at: datetime) -> str | None:
        def make_event() -> dict:
            event_time = self._moment(
                timedelta(hours=1), 12, pulled_at - timedelta(hours=12)
            ).isoformat()
            timestamps = [
                event_time,
                f"{event_time}+02:00",
                *[MISSING, None, "soon"] * 6,
            ]
            return self._object(
                received_at=timestamps,
                Ip=[None, *[MISSING] * 50],
                tags=[["é"], MISSING],
            )

        events = [make_event() for _ in range(self._pick(0, 30, 99, 100, 100, 100))]
        edge_case_page = self._pick(
            [*events, None], *({"events": x} for x in (None, "[]", [7, *events]))
        )
        return self._body(self._pick(*[events, {"events": events}] * 5, edge_case_page))

    def _video_feed(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(900):
            row = self._object(
                event_key=[*[f"e{self._random.randrange(250)}"] * 20, None],
                media_id=["m1", "m1", "m2", "007", "untracked"],
                pulled_at=[at(hours=3 * self._random.randrange(24))],
                http_status=[*[200] * 60, 503],
                visitor_key=[
                    "crawler",
                    f"v{self._random.randrange(200)}",
                    "v1",
                    "",
                    None,
                ],
                email=[self._email(), None],
                percent_viewed=[
                    0.0,
                    0.25,
                    0.5,
                    0.7499,
                    1.0,
                    1.5,
                    -0.1,
                    float("nan"),
                    None,
                ],
                conversion_data=[
                    None,
                    *({"clicked": c} for c in (True, False, False, None)),
                ],
            )
            event_time = self._moment(
                timedelta(minutes=30), 10, row["pulled_at"] - timedelta(hours=5)
            )
            row["received_at"] = self._pick(*[event_time] * 15, None)
            rows_by_key[row["event_key"], row["media_id"], row["pulled_at"]] = row
        burst_rows = [
            view(
                f"flood{n}",
                self._pick(at(days=4), at(days=4, hours=1), at(), None),
                media_id="m2",
            )
            for n in range(1400)
        ]
        rows = [*rows_by_key.values(), *burst_rows]
        return rows + rows[::15]
