"""Test payload validation against a pure Python reference. The malformed bodies are synthetic."""

import json

import pytest

from playtally.operators.payloads import LEGACY_FIELDS, rule_outcomes, validate_payloads
from playtally.operators.players import ID_FIELDS
from playtally.queries.folder import read_table
from tests.builders import frame
from tests.support import assert_rows_equal

PLAYER_JSON = '{"inactive": true, "playtime_seconds": 0, "main_quest_claims": 2}'


def body(*players, meta='"inactivity_hours": 72'):
    return f'{{"meta": {{{meta}}}, "players": [{", ".join(players)}]}}'


VALID_BODY = body(PLAYER_JSON)
EDGE_CASE_VALUES = '3.0 1e2 -0.0 2.5 -1 "3" "0" "true" null true [0] 1e999'.split()
BODIES = [
    *[
        VALID_BODY,
        f"\n {VALID_BODY}\t",
        body(),
        body("{}"),
        body(PLAYER_JSON, PLAYER_JSON),
    ],
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        VALID_BODY[:-1],
        VALID_BODY[:40],
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
    ],
    *[VALID_BODY + suffix for suffix in (" x", VALID_BODY, ",1", "]", ',"0"]', "}")],
    *[
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("72", "072"),
        VALID_BODY.replace(": 0", ": NaN"),
    ],
    *[
        body(PLAYER_JSON, invalid_player)
        for invalid_player in ("null", "1", '"{}"', "[]", "")
    ],
    *[f'{{"meta": {meta}, "players": []}}' for meta in ("[]", "null", '"{}"')],
    *[f'{{"meta": {{}}, "players": {players}}}' for players in ("{}", "null", '"[]"')],
    VALID_BODY.replace("meta", "Meta"),
    *[VALID_BODY.replace("72", hours) for hours in ('"72"', "72.0", "7.2e1", "48")],
    body(PLAYER_JSON, meta='"inactivity_hours": 48, "inactivity_hours": 72'),
    body(PLAYER_JSON, meta='"inactivity_hours": 72, "inactivity_hours": null'),
    body(
        PLAYER_JSON,
        meta='"inactivity_hours": 72, "a": [[{"b": {"af\\u005fid" : null}}]]',
    ),
    body(
        PLAYER_JSON,
        meta='"x": "{\\"user_id\\":", "y": ["user_id"], ",\\"af_id": 1, "USER_ID": 2',
    ),
    body(
        PLAYER_JSON,
        meta='"inactivity_hours": 72, "a": {\n"\\u0061f\\u005Fid": 1}, "a": 2',
    ),
    body(
        '{"churned": null}', '{"online_time": 1, "churned": 1}', '{"a": {"churned": 1}}'
    ),
    *[
        body(PLAYER_JSON[:-1] + f', "{key}": {value}}}')
        for key in ("main_quest_claims", "inactive", "playtime_seconds")
        for value in EDGE_CASE_VALUES
    ],
]


def has_id_field(text):
    keys = set()
    json.loads(
        text, object_pairs_hook=lambda pairs: keys.update(key for key, _ in pairs)
    )
    return not keys.isdisjoint(ID_FIELDS)


def number(value):
    return value if type(value) in (int, float) else float("nan")


def reference_validate_payload(text):
    malformed_result = (False, *[None] * 8, False)
    try:
        document = json.loads(text, parse_constant=int)
        meta = document["meta"]
        players = document["players"]
    except (TypeError, ValueError, KeyError):
        return malformed_result
    if (type(meta), type(players)) != (dict, list) or any(
        type(p) is not dict for p in players
    ):
        return malformed_result
    claims = [number(player.get("main_quest_claims")) for player in players]
    valid_claims = [int(count) for count in claims if count >= 0 and count % 1 == 0]
    legacy_count = sum(
        any(key in player for key in LEGACY_FIELDS) for player in players
    )
    inactive = [player for player in players if player.get("inactive") is True]
    zero_playtime_count = sum(
        number(player.get("playtime_seconds")) == 0 for player in inactive
    )
    has_ids = has_id_field(text)
    hours_ok = number(meta.get("inactivity_hours")) == 72
    invalid_count = len(claims) - len(valid_claims)
    max_claims = max(valid_claims, default=0)
    passed = (
        not has_ids
        and hours_ok
        and not legacy_count
        and not invalid_count
        and max_claims >= 1
    )
    return (
        True,
        has_ids,
        hours_ok,
        legacy_count,
        invalid_count,
        max_claims,
        len(players),
        len(inactive),
        zero_playtime_count,
        passed,
    )


def create_payloads_df(spark, bodies):
    rows = [{"payload_id": index, "body": text} for index, text in enumerate(bodies)]
    return frame(spark, rows, "churn_payloads")


@pytest.mark.parametrize("source", ["odd bodies", "archive"])
def test_payload_validation_matches_python_reference(spark, medium_dir, source):
    if source == "archive":
        payloads_df = read_table(spark, medium_dir, "churn_payloads")
    else:
        payloads_df = create_payloads_df(spark, BODIES)
    expected = [
        (row.payload_id, *reference_validate_payload(row.body))
        for row in payloads_df.collect()
    ]
    assert_rows_equal(validate_payloads(payloads_df), expected)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_reports_every_rule_violation(spark):
    invalid_body = body('{"user_id": "x", "churned": true}', meta="")
    outcomes_df = rule_outcomes(
        validate_payloads(create_payloads_df(spark, [VALID_BODY, invalid_body])),
        "payload_id",
    )
    assert_rows_equal(
        outcomes_df.groupBy("payload_id", "passed").count(),
        [(0, True, 5), (1, False, 5)],
    )
