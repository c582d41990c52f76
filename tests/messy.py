"""Random input tables with a wide range of data quality issues. All data is synthetic."""

import csv
import io
from random import Random

from playtally.functions.events import IMPRESSION_EVENTS
from playtally.sources.install_csv import HEADERS
from tests.builders import (
    micros_at,
    make_charge,
    day,
    entry,
    event,
    make_pull,
    make_churn_filter,
    shard,
)

NAN, INF = float("nan"), float("inf")
DAYS = 26

_EVENT_NAMES = [
    *[
        "session_start",
        "user_engagement",
        "level_start",
        "level_win",
        "earn",
        "ad_request",
    ]
    * 2,
    *[
        "ad_request_status",
        "ad_show",
        "level_lose",
        "in_app_purchase",
        "tutorial_step",
        "spend",
    ],
    *IMPRESSION_EVENTS,
]
_EDGE_CASE_NAMES = [
    None,
    "",
    "first_open",
    "firebase_x",
    "Screen_View",
    ' say "hi",\n',
    "😀",
    "\uffee",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2026-07-01",
    "20260732",
    "00000101",
    "20260701\n",
    "２０２６０７０１",
    "+2026071",
]
_EDGE_CASE_NUMBERS = [
    *[None, {}, NAN, INF, -0.0, 0, -3, 2.5, -2.5, 0.00005],
    *[
        "7",
        " 8.5 ",
        "+1e1",
        ".5",
        "5.",
        "\t4",
        "4\n",
        "12,5",
        "3f",
        "NaN",
        "1e999",
        "",
        "٣",
    ],
    {"float_value": 1.5},
    {"int_value": 3, "double_value": 2.5},
    {"double_value": NAN, "float_value": 4.0, "string_value": "6"},
]
_CAMPAIGNS = [
    "spring",
    "Spring",
    "All",
    'say "hi", twice',
    "two\nlines",
    "夏",
    "😀",
    "\uffee",
]
_PADDING = [" ", "\t", "\xa0", "\u3000", "\n"]


class _DirtyDataGenerator(Random):
    def mostly(self, value, edge_cases, edge_case_rate=0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def text(self, value):
        padded = f"{self.choice(_PADDING)}{value}{self.choice(_PADDING)}"
        return self.mostly(value, [None, "", " ", padded, padded, value.upper()], 0.15)

    def number(self, value):
        return self.mostly(value, _EDGE_CASE_NUMBERS, 0.25)

    def bag(self, values):
        entries = [
            entry(key, value) for key, value in values.items() if self.random() < 0.9
        ]
        entries += self.mostly(
            [], [[None], [entry(None, "x"), None], [entry("LEVEL", 1)]]
        )
        entries += self.mostly([], [[entry(key, self.number(9))] for key in values])
        self.shuffle(entries)
        return self.mostly(entries, [None, []], 0.03)


def _make_event(
    rng: _DirtyDataGenerator, name: str, user_id: str, af_id: str, day_offset: int
) -> dict:
    seconds = rng.choice([0, 540, 570, 600, 630, 660.000001, rng.uniform(0, 2500)])
    logged_name = rng.mostly(name, _EDGE_CASE_NAMES)
    row = event(
        logged_name, rng.mostly(user_id, [None, "", af_id], 0.03), day_offset, seconds
    )
    value = rng.randint(1, 50) if name in ("earn", "spend") else rng.random() / 9
    timestamps = [
        None,
        0,
        -(2**63),
        2**63 - 1,
        micros_at(-1),
        micros_at(-1) - 1,
        micros_at(DAYS + 1),
        micros_at(DAYS + 1) + 1,
    ]
    params = {
        "value": rng.number(value),
        "ad_format": rng.text(rng.choice(["REWARDED", "REWARDED", "INTER"])),
        "ad_placement": rng.text(rng.choice(["(none)", "shop", "revive", "chest"])),
        "ad_type": rng.text(rng.choice(["inter", "rewarded"])),
        "status": rng.text(rng.choice(["success", "fail"])),
        "product_id": rng.text(
            rng.choice(["com.example.a", "x.com.example.com.example.b", "a"])
        ),
        "level": rng.number(rng.mostly(rng.randint(1, 6), [60, 61, 140])),
        "time_play": rng.number(rng.randint(5, 90)),
        "position": rng.text("main_quest"),
        "engagement_time_msec": rng.number(rng.randint(1, 200) * 500),
        "step": rng.number(rng.randint(1, 4)),
    }
    properties = {
        "appsflyer_id": rng.text(af_id),
        "player_id": rng.mostly(None, ["", "p"]),
    }
    if rng.random() < 0.2:
        online_time = rng.mostly(rng.randint(0, 700), [1e300, 2**63 - 1, 2**62], 0.02)
        properties["online_time"] = rng.number(online_time)
    versions = [None, "", "1.2.3", "017", " +17 ", "17.0", "-4", "9" * 20, "17\n", "15"]
    country = rng.mostly(
        rng.choice(["Chile", "Kenya"]), [None, "", "(unknown)", *"abcdefghijk😀"]
    )
    return row | {
        "shard": rng.mostly(
            shard(day_offset),
            [shard(day_offset + 1), shard(day_offset + 9), shard(-2), "", "a/b=c%"],
        ),
        "event_date": rng.mostly(shard(day_offset), _EDGE_CASE_DATES, 0.04),
        "event_timestamp": rng.mostly(row["event_timestamp"], timestamps, 0.04),
        "event_value_in_usd": rng.mostly(
            4.99, [None, NAN, -INF, -4.99, 1.005, 0.0, 99.0], 0.4
        ),
        "app_info": rng.mostly(
            {"version": rng.mostly("17", versions, 0.2)}, [None], 0.02
        ),
        "geo": rng.mostly({"country": country}, [None], 0.02),
        "event_params": rng.bag(params),
        "user_properties": rng.bag(properties),
    }


def messy_events(seed: int = 1, num_devices: int = 190) -> list[dict]:
    """Generate events with two large cohorts, shared and changing IDs, duplicates and one hot device."""
    rng = _DirtyDataGenerator(seed)
    rows = []
    for device_id in range(num_devices):
        install_day = rng.choice(
            [0, 0, 0, DAYS - 4, DAYS - 4, DAYS - 4, rng.randrange(DAYS)]
        )
        other_days = [
            install_day + gap for gap in (-1, 1, 3, 4, 7, 14) if rng.random() < 0.3
        ]
        for day_offset in (
            day_offset
            for day_offset in (install_day, *other_days)
            if 0 <= day_offset < DAYS
        ):
            af_id = (
                f"af{rng.mostly(device_id, [device_id + 1, device_id - 1, 0], 0.15)}"
            )
            names = ["first_open"] * (day_offset == install_day) + rng.choices(
                _EVENT_NAMES, k=rng.randint(0, 5)
            )
            rows += [
                _make_event(rng, name, f"u{device_id}", af_id, day_offset)
                for name in names
            ]
    for name in rng.choices(_EVENT_NAMES, k=len(rows) // 2):
        af_id, day_offset = f"af{rng.randrange(8)}", rng.choice([0, 1, 2, 9, DAYS - 1])
        rows.append(_make_event(rng, name, "flood", af_id, day_offset))
    for row in rng.choices(rows, k=len(rows) // 12):
        rows += [row, row | {"shard": shard(rng.randrange(DAYS))}][: rng.randint(1, 2)]
    rng.shuffle(rows)
    return rows


def _make_install_cell(
    rng: _DirtyDataGenerator, field: str, num_devices: int
) -> str | None:
    if field == "af_id":
        return rng.text(f"af{rng.mostly(rng.randrange(num_devices + 20), [1])}")
    if field == "install_time":
        day_offset = rng.choice([0, 0, 1, DAYS - 4, rng.randrange(-1, 36)])
        edge_cases = [
            None,
            "",
            " ",
            "2026-7-1",
            "2026-07-32",
            f" {day(day_offset)}",
            "0000-01-01",
            "07/01/2026",
        ]
        return rng.mostly(
            f"{day(day_offset)}{rng.choice(['', ' 10:00:00', 'T1'])}", edge_cases, 0.15
        )
    return rng.text(
        rng.choice(["net"] * 5 + ["Organic"] if field == "media" else _CAMPAIGNS)
    )


def _make_report(
    rng: _DirtyDataGenerator, num_rows: int, num_devices: int
) -> list[dict]:
    fields = {
        "appsflyer_id": "af_id",
        **dict.fromkeys(("install_time", "install_date"), "install_time"),
        **dict.fromkeys(("media_source_pid", "media_source"), "media"),
        **dict.fromkeys(("campaign_c", "campaign"), "campaign"),
    }
    return [
        {"row_seq": seq}
        | {
            name: _make_install_cell(rng, field, num_devices)
            for name, field in fields.items()
        }
        for seq in rng.sample(range(-5, 3 * num_rows), num_rows)
    ]


def messy_csv(seed: int, num_devices: int = 190) -> str:
    """Generate a correctly quoted CSV report with shuffled and duplicate headers, and ragged and empty rows."""
    rng = _DirtyDataGenerator(seed)
    columns = [
        (header, field)
        for field, aliases in HEADERS.items()
        for header in rng.choices(aliases, k=2)
    ] + [("CAMPAIGN", "campaign"), ("a, b", "media")]
    rng.shuffle(columns)
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(header for header, _ in columns)
    for _ in range(rng.randint(0, 9)):
        cells = [_make_install_cell(rng, field, num_devices) for _, field in columns]
        ragged_rows = [[], [""], cells[:3], [*cells, "extra\\", "a\r\nb"]]
        writer.writerow(rng.mostly(cells, ragged_rows, 0.2))
    body = rng.choice([buffer.getvalue(), buffer.getvalue().removesuffix(line_end)])
    return rng.choice(["", "\ufeff"]) + rng.mostly("", [line_end]) + body


def messy_tables(seed: int = 1, num_devices: int = 190) -> dict[str, list[dict]]:
    """Generate all input tables except the archived payloads, for ``builders.write_folder``."""
    rng = _DirtyDataGenerator(seed)
    csv_texts = [None, "", "\ufeff", "Limit reached"]
    csv_texts += [messy_csv(seed + i, num_devices) for i in range(24)]
    campaigns = enumerate(["All", "all", "Organic", *_CAMPAIGNS], 10)
    return {
        "app_events": messy_events(seed, num_devices),
        "paid_installs": _make_report(rng, 2 * num_devices, num_devices),
        "organic_installs": _make_report(rng, num_devices // 4, num_devices),
        "install_pulls": [
            make_pull(
                i,
                text,
                rng.choice(["paid", "paid", "organic", "other"]),
                rng.randrange(3),
            )
            for i, text in enumerate(csv_texts)
        ],
        "churn_filters": [
            make_churn_filter(1, first=None, last=1),
            make_churn_filter(2, last=None),
            make_churn_filter(3, first=9, last=2),
            make_churn_filter(4, first=1, last=1),
            *(
                make_churn_filter(filter_id, campaign)
                for filter_id, campaign in campaigns
            ),
        ],
        "campaign_spend": [
            make_charge(
                rng.mostly(rng.random(), [None, 0, -3]),
                rng.mostly(rng.randrange(DAYS), [None, -1, 33, 34]),
                rng.text(rng.choice(_CAMPAIGNS[1:])),
            )
            for _ in range(num_devices // 2)
        ],
    }
