"""Validate and publish the churn report, with one anonymized row per matched install."""

from pyspark.sql import DataFrame

from playtally.errors import UnfitToPublish
from playtally.operators import churn, payloads
from playtally.operators.players import anonymize_players, churn_meta
from playtally.plans.inputs import GameData
from playtally.session import run_concurrently
from playtally.sources.reports import json_lines, publish
from playtally.sources.store import TableStore

PLAYERS_TABLE = "churn_refresh"
META_TABLE = "churn_meta"

_PER_FILTER_BUILDERS = (
    churn.churn_tiles,
    churn.playtime_histogram,
    churn.level_survival,
    churn.quest_funnel,
    churn.last_event_distribution,
    churn.tutorial_exits,
)


def validate_published(report: TableStore, inactivity_hours: int) -> DataFrame:
    """Return payload validation results and sanity-check counts for a published churn report."""
    meta = report.spark.read.text(report.locations(META_TABLE))
    players = report.spark.read.text(report.locations(PLAYERS_TABLE))
    return payloads.validate_report(meta, players, inactivity_hours)


def refresh_churn(
    data: GameData,
    output: str,
    require_claims: bool = True,
    filters: DataFrame | None = None,
) -> TableStore:
    """Publish the player records and report metadata as JSON under ``output``.

    If ``filters`` is given, the tiles and tables for those saved filters are published in the same
    commit. The ``tutorial_available`` note records whether the game logs any tutorial steps.

    The JSON records are validated before writing, so a failed rule raises an error and leaves
    ``output`` unchanged. A report with no quest claims usually indicates broken telemetry;
    disable ``require_claims`` if no claims are expected.
    """
    data.keep("installs", "states", "players")
    meta = churn_meta(
        data.players, data.installs, data.window, data.period, data.inactivity_hours
    )
    tables = {META_TABLE: meta, PLAYERS_TABLE: anonymize_players(data.players)}

    validation_df = payloads.validate_report(
        *map(json_lines, tables.values()), data.inactivity_hours
    )
    rule_results, tutorial_missing = run_concurrently(
        data.spark,
        [
            payloads.rule_outcomes(validation_df).collect,
            data.states.filter("in_tutorial").isEmpty,
        ],
    )
    ignored_rules = () if require_claims else ("some_claims",)
    if failed_rules := [
        rule
        for rule, passed in rule_results
        if not passed and rule not in ignored_rules
    ]:
        raise UnfitToPublish(
            f"The churn report breaks these rules: {', '.join(failed_rules)}"
        )

    if filters is not None:
        tables |= {
            builder.__name__: builder(data.players, filters)
            for builder in _PER_FILTER_BUILDERS
        }
    notes = {
        "event_window": data.window.label,
        "tutorial_available": not tutorial_missing,
    }
    return publish(data.spark, output, tables, rules=dict(rule_results), **notes)
