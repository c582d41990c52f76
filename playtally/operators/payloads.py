"""Validation rules that a churn report must pass before and after it is published.

The rules inspect the raw JSON through Spark's variant type, so they catch problems that a read with
a fixed schema would hide: an unexpected key, a key with a null value, or ``"3"`` instead of ``3``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.once import with_computed
from playtally.operators.devices import INACTIVITY_HOURS
from playtally.operators.players import ID_FIELDS
from playtally.operators.skew import repartition_if_needed
from playtally.scratch import checkpointed
from playtally.session import bind_to_session, create_isolated_session

# Player fields of an earlier report format, which defined churn by app removal.
LEGACY_FIELDS = ("churned", "online_time")

_JSON_OBJECT_SCHEMA = "map<string, variant>"


def _parse_json_number(value: Column) -> Column:
    """Parse a JSON number as a double. Strings keep their quotes, so they yield null."""
    return F.to_json(value).try_cast("double")


def _has_id_key(json_col: str) -> Column:
    """Check whether valid JSON contains an identifier key, including Unicode-escaped forms.

    Searches the raw text, since a parser drops values that a duplicate key overrides.
    """
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in ID_FIELDS
    )
    return F.col(json_col).rlike(rf'[{{,]\s*+"(?:{"|".join(key_patterns)})"\s*+:')


def _matches_inactivity_hours(meta: Column, hours: int) -> Column:
    return _parse_json_number(meta["inactivity_hours"]).eqNullSafe(hours)


def _player_validation_columns() -> dict[str, Column]:
    """Derive the validation inputs from the JSON object in the ``player`` column."""
    player = F.col("player")
    claims = _parse_json_number(player["main_quest_claims"])
    exact_claims = F.coalesce(
        player["main_quest_claims"].try_cast("long"), F.lit(2**63 - 1)
    )
    return {
        "is_object": player.isNotNull(),
        "is_legacy": F.arrays_overlap(F.map_keys(player), F.lit(list(LEGACY_FIELDS))),
        "claims": F.when((claims >= 0) & (claims == F.rint(claims)), exact_claims),
        "is_inactive": F.to_json(player["inactive"]) == "true",
        "playtime": _parse_json_number(player["playtime_seconds"]),
    }


_PLAYER_COUNTS = {
    "legacy_rows": "count_if(is_legacy)",
    "bad_claim_rows": "count_if(is_object AND claims IS NULL)",
    "max_claims": "zeroifnull(max(claims))",
    "players": "count_if(is_object)",
    "inactive": "count_if(is_inactive)",
    "zero_playtime": "count_if(is_inactive AND playtime = 0)",
}

RULES = {
    "no_identifiers": "NOT leaks_id",
    "inactivity_threshold": "hours_ok",
    "no_legacy_fields": "legacy_rows = 0",
    "valid_claim_counts": "bad_claim_rows = 0",
    "some_claims": "max_claims >= 1",
}

MEASURES = ("leaks_id", "hours_ok", *_PLAYER_COUNTS)


def _player_counts() -> list[Column]:
    return [F.expr(f"{expr} AS {name}") for name, expr in _PLAYER_COUNTS.items()]


def _all_rules_passed() -> Column:
    return F.expr(f"coalesce({' AND '.join(RULES.values())}, false)")


def _parse_json_strict(json_col: str) -> Column:
    """Parse a string column as JSON, returning null if it is malformed or has trailing content.

    Spark stops reading after the first value. To detect trailing content, the text is parsed as the
    first of two array elements. The second is its own digest, which the text cannot forge.
    """
    digest = F.sha2(json_col, 256)
    pair = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), digest, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(pair, "$[1]", "string") == digest,
        F.try_variant_get(pair, "$[0]", "variant"),
    )


def validate_payloads(payloads: DataFrame, hours: int = INACTIVITY_HOURS) -> DataFrame:
    """Validate archived reports, each a JSON ``body`` with a ``meta`` object and ``players`` array.

    Returns one row per ``payload_id`` with the outcome of every rule and the sanity counts. A body
    that is not ``readable`` has null measures and fails validation without affecting the others.
    """
    spark = payloads.sparkSession
    # JSON readers keep the last value of a duplicate key. Spark exposes this only as a session
    # config, not a parser option, so compute the result in an isolated session.
    lenient_spark = create_isolated_session(
        spark, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    meta = F.try_variant_get("document", "$.meta", _JSON_OBJECT_SCHEMA)
    documents = (
        repartition_if_needed(bind_to_session(payloads, lenient_spark), "payload_id")
        .transform(with_computed, document=_parse_json_strict("body"))
        .select(
            "payload_id",
            meta.isNotNull().alias("has_meta"),
            _has_id_key("body").alias("leaks_id"),
            _matches_inactivity_hours(meta, hours).alias("hours_ok"),
            F.try_variant_get(
                "document", "$.players", f"array<{_JSON_OBJECT_SCHEMA}>"
            ).alias("roster"),
        )
        .withColumn("listed", F.array_size("roster"))
    )
    payload_cols = [name for name in documents.columns if name != "roster"]
    metrics = (
        documents.select(*payload_cols, F.explode_outer("roster").alias("player"))
        .withColumns(_player_validation_columns())
        .groupBy(*payload_cols)
        .agg(*_player_counts())
        .withColumn("readable", F.expr("has_meta AND listed <=> players"))
        .selectExpr(
            "payload_id",
            "readable",
            *(f"if(readable, {name}, NULL) AS {name}" for name in MEASURES),
        )
    )
    return bind_to_session(
        checkpointed(metrics.withColumn("passed", _all_rules_passed())), spark
    )


def validate_report(
    meta_lines: DataFrame, player_lines: DataFrame, hours: int = INACTIVITY_HOURS
) -> DataFrame:
    """Validate one report stored as JSON Lines, given as text in the ``value`` column.

    Returns one row with the measures of ``validate_payloads``. Players are never collected into a
    single document, so the report can be of any size.
    """
    lines = meta_lines.withColumn("is_meta", F.lit(True)).unionByName(
        player_lines.withColumn("is_meta", F.lit(False))
    )
    fields = F.col("document").try_cast(_JSON_OBJECT_SCHEMA)
    return (
        with_computed(lines, document=F.parse_json("value"))
        .withColumn("player", F.when(~F.col("is_meta"), fields))
        .withColumns(_player_validation_columns())
        .agg(
            (F.count_if(_has_id_key("value")) > 0).alias("leaks_id"),
            (
                F.count_if(F.col("is_meta") & _matches_inactivity_hours(fields, hours))
                > 0
            ).alias("hours_ok"),
            *_player_counts(),
        )
        .withColumn("passed", _all_rules_passed())
    )


def rule_outcomes(results: DataFrame, *keys: str) -> DataFrame:
    """Unpivot validation results to one row per ``keys`` and ``rule``, with a ``passed`` flag."""
    outcomes = (
        F.expr(f"struct('{rule}' AS rule, coalesce({condition}, false) AS passed)")
        for rule, condition in RULES.items()
    )
    return results.select(*keys, F.inline(F.array(*outcomes)))
