"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.errors import PlaytallyError, UnfitToPublish
from playtally.functions.days import HOUR
from playtally.functions.events import named
from playtally.models import change_drivers, change_points, exits, hazards, survival
from playtally.operators import frequency, funnels
from playtally.operators.activity import user_days
from playtally.operators.campaigns import CAMPAIGN_DAYS
from playtally.operators.devices import INACTIVITY_HOURS
from playtally.operators.engagement import kpi_cube
from playtally.operators.installs import ORGANIC, PAID, InstallPeriod
from playtally.operators.payloads import validate_payloads
from playtally.operators.retention import RETENTION_DAYS
from playtally.operators.window import ExportWindow
from playtally.plans import (
    adhoc,
    all_reports,
    attribution,
    audiences,
    campaigns,
    economy,
    erasure,
    incremental,
    installs,
    kpi,
    landing,
)
from playtally.plans.churn import refresh_churn
from playtally.plans.churn_export import export_churn_csv
from playtally.plans.figures import compute_figure_totals, refresh_with_figures
from playtally.plans.history import backfill_churn_history
from playtally.plans.inputs import GameData, InputLocations
from playtally.queries import catalog, folder
from playtally.scratch import checkpointed
from playtally.session import create_isolated_session, get_or_create_session
from playtally.sources import schemas
from playtally.sources.events import check_event_files, read_events
from playtally.sources.installs import REPORT_FORMATS
from playtally.sources.reports import publish
from playtally.sources.store import TableStore, replace_table
from playtally.streaming import (
    ad_fill,
    dedup,
    devices,
    kpis,
    lapses,
    revenue,
    unanswered,
)
from playtally.streaming.runner import read_event_stream, read_pull_stream, await_all
from playtally.streaming.verdicts import run_to_end

_DATE_ARG = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_LOCATION_ARG = {"required": True, "metavar": "LOCATION"}

_OPTIONS = {
    "events": {**_LOCATION_ARG, "help": "the event log"},
    "paid": {
        "metavar": "LOCATION",
        "dest": "paid_installs",
        "help": "the paid install report",
    },
    "organic": {
        "metavar": "LOCATION",
        "dest": "organic_installs",
        "help": "the organic report",
    },
    "install-table": {
        "metavar": "LOCATION",
        "help": "the install table, instead of both reports",
    },
    "device-table": {
        "metavar": "LOCATION",
        "help": "the device table, instead of the event log",
    },
    "pulls": {**_LOCATION_ARG, "help": "later downloads of the install reports"},
    "filters": {**_LOCATION_ARG, "help": "the saved selections"},
    "spend": {**_LOCATION_ARG, "help": "what the ad networks billed"},
    "payloads": {**_LOCATION_ARG, "help": "the archived churn reports"},
    "data-dir": {
        **_LOCATION_ARG,
        "help": "a folder with the input tables under their standard names",
    },
    "output": {**_LOCATION_ARG, "help": "where to write"},
    "state": {
        **_LOCATION_ARG,
        "help": "where the job keeps its tables; they hold IDs, so do not publish",
    },
    "start": {**_DATE_ARG, "help": "the first install date"},
    "run-date": {**_DATE_ARG, "help": "installs count up to the day before this"},
    "first-run-date": {
        **_DATE_ARG,
        "help": "the first run date to work out; --run-date is the last",
    },
    "first-day": {**_DATE_ARG, "help": "the first day of the whole log"},
    "last-day": {
        **_DATE_ARG,
        "help": "the last day of the whole log; later shards are ignored",
    },
    "install-format": {"choices": REPORT_FORMATS, "default": "parquet"},
    "inactivity-hours": {"type": int, "default": INACTIVITY_HOURS},
    "allow-no-claims": {
        "action": "store_true",
        "help": "publish even without any quest claim",
    },
    "days": {"type": int, "nargs": "+", "help": "the day offsets to report"},
    "first-shard": {"metavar": "YYYYMMDD", "help": "read no shard before this one"},
    "last-shard": {"metavar": "YYYYMMDD", "help": "read no shard after this one"},
    "every": {"help": "keep running with a batch per interval, such as '5 minutes'"},
    "files-per-batch": {"type": int},
    "in-shard-order": {
        "action": "store_true",
        "help": "shards arrive in order; retire old state",
    },
    "statement": {
        "required": True,
        "help": f"a SELECT over the view {adhoc.EVENTS_VIEW}",
    },
    "name": {"required": True},
    "persist": {"action": "store_true", "help": "save a newly computed result"},
    "force": {"action": "store_true", "help": "compute even if a saved result matches"},
    "min-share": {
        "type": float,
        "default": 0.01,
        "help": "the share of exits a pattern needs",
    },
    "steps": {
        "nargs": "+",
        "metavar": "EVENT",
        "help": "by default, from session to purchase",
    },
    "within-hours": {
        "type": float,
        "default": 24,
        "help": "the time allowed for all steps",
    },
    "penalty-factor": {
        "type": float,
        "default": 1.0,
        "help": "higher finds fewer level changes",
    },
    "window-days": {
        "type": int,
        "default": frequency.WINDOW_DAYS,
        "help": "the days to count in",
    },
    "horizon": {
        "type": int,
        "default": 14,
        "help": "the days over which the mean stay is taken",
    },
    "keep-model": {
        "action": "store_true",
        "help": "link with the saved model; do not train",
    },
    "min-score": {
        "type": float,
        "help": "the probability a link needs; by default learned",
    },
    "requests": {
        **_LOCATION_ARG,
        "help": "Parquet with the user_pseudo_id of each device to erase",
    },
    "report": {"choices": (PAID, ORGANIC), "required": True},
    "source": {**_LOCATION_ARG, "help": "the report as Parquet"},
    "wait-seconds": {"type": int, "default": unanswered.WAIT_SECONDS},
    "end": {
        "action": "store_true",
        "help": "the log is complete; settle all that still waits",
    },
    "save-to": {
        "metavar": "LOCATION",
        "help": "store the result instead of printing it",
    },
}

_INSTALL_OPTIONS = ("paid", "organic", "install-format", "start", "run-date")
_REPORT_OPTIONS = ("events", *_INSTALL_OPTIONS, "install-table", "output")
_CHURN_OPTIONS = (*_REPORT_OPTIONS, "device-table", "inactivity-hours")
_SHARD_OPTIONS = ("events", "first-shard", "last-shard")
_STREAM_OPTIONS = ("events", "state", "every", "files-per-batch")
_WINDOW_OPTIONS = ("first-day", "last-day")

Job = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _data(spark: SparkSession, args: Namespace) -> GameData:
    options = vars(args)
    if options.get("events") and "every" not in options:
        check_event_files(spark, args.events, every_file=False)
    locations = InputLocations(
        **{f.name: options[f.name] for f in fields(InputLocations) if f.name in options}
    )
    period = InstallPeriod(args.start, args.run_date) if "start" in options else None
    return GameData(
        spark, locations, period, options.get("inactivity_hours", INACTIVITY_HOURS)
    )


def _read_shards(spark: SparkSession, args: Namespace) -> DataFrame:
    check_event_files(spark, args.events, every_file=False)
    return read_events(spark, args.events, args.first_shard, args.last_shard)


def _read_churn_filters(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.CHURN_FILTERS).parquet(args.filters)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_event_stream(spark, args.events, args.files_per_batch)


def _get_export_window(args: Namespace) -> ExportWindow:
    return ExportWindow(args.first_day, args.last_day)


def _save_or_print(df: DataFrame, save_to: str | None = None) -> None:
    """Save ``df``, or print it as JSON lines, fetching one partition at a time to the driver."""
    if save_to:
        replace_table(save_to, "result", df)
        return
    json_df = df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    for (line,) in json_df.toLocalIterator():
        print(line)


@_register_command("kpi", "events", "output")
def _publish_kpi(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten KPI dashboard tables."""
    data = _data(spark, args)
    _save_or_print(
        kpi.compute_control_totals(kpi.refresh_kpi(data, args.output), data.window)
    )


@_register_command("churn", *_CHURN_OPTIONS, "allow-no-claims")
def _publish_churn(spark: SparkSession, args: Namespace) -> None:
    """Validate and publish the anonymized churn report."""
    refresh_churn(
        _data(spark, args), args.output, require_claims=not args.allow_no_claims
    )


@_register_command("churn-csv", *_CHURN_OPTIONS, "filters")
def _export_churn_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the churn tables for each saved filter as CSV."""
    export_churn_csv(_data(spark, args), _read_churn_filters(spark, args), args.output)


@_register_command(
    "churn-history",
    "events",
    *_INSTALL_OPTIONS,
    "first-run-date",
    "inactivity-hours",
    "output",
)
def _backfill_churn_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill churn metrics per campaign for a range of past run dates."""
    backfill_churn_history(_data(spark, args), args.first_run_date, args.output)


@_register_command(
    "figures", *_REPORT_OPTIONS, "filters", "inactivity-hours", "allow-no-claims"
)
def _publish_dashboard_metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish the KPI and churn reports with their derived dashboard tiles and rates."""
    data = _data(spark, args)
    filters = _read_churn_filters(spark, args)
    refresh_with_figures(
        data, filters, args.output, require_claims=not args.allow_no_claims
    )
    _save_or_print(compute_figure_totals(spark, args.output))


@_register_command("roas", *_REPORT_OPTIONS, "spend")
def _publish_roas(spark: SparkSession, args: Namespace) -> None:
    """Publish each campaign's cost, return on ad spend and payback day."""
    spend_df = spark.read.schema(schemas.CAMPAIGN_SPEND).parquet(args.spend)
    campaigns.refresh_roas(_data(spark, args), spend_df, args.output)


@_register_command("campaigns", *_REPORT_OPTIONS, "days")
def _publish_campaigns(spark: SparkSession, args: Namespace) -> None:
    """Publish lifetime value and retention per campaign."""
    campaigns.refresh_campaigns(
        _data(spark, args), args.output, args.days or CAMPAIGN_DAYS
    )


@_register_command("retention", *_REPORT_OPTIONS, "days")
def _publish_retention(spark: SparkSession, args: Namespace) -> None:
    """Publish the retention matrix with confidence intervals."""
    campaigns.refresh_retention(
        _data(spark, args), args.output, args.days or RETENTION_DAYS
    )


@_register_command("iap", *_REPORT_OPTIONS)
def _publish_iap(spark: SparkSession, args: Namespace) -> None:
    """Publish the in-app purchase report."""
    campaigns.refresh_iap(_data(spark, args), args.output)


@_register_command("purchases", *_REPORT_OPTIONS)
def _load_purchases(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the anonymized table of attributed purchases."""
    campaigns.refresh_purchase_extract(_data(spark, args), args.output)


@_register_command("economy", "events", "state", "output")
def _publish_economy(spark: SparkSession, args: Namespace) -> None:
    """Store each user's currency balances, and publish the currency report."""
    economy.refresh_economy(_data(spark, args).events, args.state, args.output)


@_register_command(
    "exit-sequences", "events", "inactivity-hours", "min-share", "output"
)
def _publish_exit_sequences(spark: SparkSession, args: Namespace) -> None:
    """Publish frequent event sequences in final sessions, and test each as a churn signal."""
    flat_events = _data(spark, args).flat
    inactivity_hours = args.inactivity_hours
    patterns = checkpointed(
        exits.exit_sequences(flat_events, args.min_share, hours=inactivity_hours)
    )
    signals = exits.exit_signals(patterns)
    publish(spark, args.output, {"exit_sequences": patterns, "exit_signals": signals})


@_register_command("survival", *_CHURN_OPTIONS, "horizon")
def _publish_survival(spark: SparkSession, args: Namespace) -> None:
    """Publish survival curves and player lifetime summaries per campaign."""
    subjects = survival.player_durations(_data(spark, args).players)
    curves = checkpointed(survival.survival_curves(subjects, "campaign"))
    summary = survival.summarize_lifetimes(curves, "campaign", args.horizon)
    publish(
        spark, args.output, {"time_to_churn": curves, "campaign_lifetimes": summary}
    )


@_register_command("hazards", *_REPORT_OPTIONS, "inactivity-hours")
def _publish_hazards(spark: SparkSession, args: Namespace) -> None:
    """Publish churn hazard ratios for install-day covariates."""
    data = _data(spark, args)
    subjects = hazards.install_day_subjects(data.players, data.install_days)
    publish(
        spark,
        args.output,
        {"churn_hazards": hazards.hazard_ratios(subjects, hazards.COVARIATES)},
    )


def _prepare_funnel_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[Column], int]:
    steps = list(map(named, args.steps)) if args.steps else funnels.purchase_steps()
    return _data(spark, args).flat, steps, round(args.within_hours * HOUR)


@_register_command("funnel", "events", "steps", "within-hours", "output")
def _publish_funnel(spark: SparkSession, args: Namespace) -> None:
    """Publish player progress through an ordered event funnel within a conversion window."""
    funnel_df = funnels.ordered_funnel(*_prepare_funnel_inputs(spark, args))
    publish(spark, args.output, {"ordered_funnel": funnel_df})


@_register_command("funnel-dropoffs", "events", "steps", "within-hours", "output")
def _publish_funnel_dropoffs(spark: SparkSession, args: Namespace) -> None:
    """Publish drop-off reasons for each funnel step."""
    dropoffs_df = funnels.funnel_dropoffs(*_prepare_funnel_inputs(spark, args))
    publish(spark, args.output, {"funnel_dropoffs": dropoffs_df})


@_register_command("change-points", "events", "penalty-factor", "output")
def _publish_change_points(spark: SparkSession, args: Namespace) -> None:
    """Publish change points in user counts and revenue, and the segments that drive them."""
    cube = checkpointed(
        kpi_cube(user_days(_data(spark, args).events, by=["country", "v"]))
    )
    tables = {
        "kpi_change_points": change_points.kpi_change_points(cube, args.penalty_factor),
        "kpi_change_drivers": change_drivers.kpi_change_drivers(
            cube, args.penalty_factor
        ),
    }
    publish(spark, args.output, tables)


@_register_command("audience-overlap", "state", "output")
def _publish_audience_overlap(spark: SparkSession, args: Namespace) -> None:
    """Publish pairwise user overlap between days or campaigns, from the stored user sets."""
    publish(
        spark,
        args.output,
        {"audience_overlap": audiences.compute_stored_overlap(spark, args.state)},
    )


@_register_command("play-frequency", "state", "window-days", "output")
def _publish_play_frequency(spark: SparkSession, args: Namespace) -> None:
    """Publish users' active-day counts over a trailing window, from the stored user sets."""
    frequency_df = frequency.play_frequency(
        audiences.read_user_sets(spark, args.state), args.window_days
    )
    publish(spark, args.output, {"play_frequency": frequency_df})


@_register_command(
    "all-reports", *_REPORT_OPTIONS, "inactivity-hours", "allow-no-claims"
)
def _publish_all_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish all five reports, resuming any interrupted run."""
    data = _data(spark, args)
    for report in all_reports.refresh_reports(
        data, args.output, not args.allow_no_claims
    ):
        print(f"published {report}")


@_register_command("validate-payloads", "payloads", "inactivity-hours", "save-to")
def _validate_payloads(spark: SparkSession, args: Namespace) -> None:
    """Validate archived churn reports, and fail if any is invalid."""
    payloads = spark.read.schema(schemas.CHURN_PAYLOADS).parquet(args.payloads)
    results_df = validate_payloads(payloads, args.inactivity_hours)
    _save_or_print(results_df, args.save_to)
    if failed_count := results_df.filter("NOT passed").count():
        raise UnfitToPublish(f"Payloads that failed: {failed_count}")


@_register_command("land-shards", "events", "state")
def _land_shards(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw events by shard, and quarantine invalid rows."""
    landing.land_shards(spark, args.events, args.state)


@_register_command("land-report", "source", "report", "state")
def _land_report(spark: SparkSession, args: Namespace) -> None:
    """Ingest a raw install report into a layout that supports erasure requests."""
    landing.land_report(spark, args.source, args.report, args.state)


@_register_command("erase", "events", "paid", "organic", "requests", "output")
def _erase_devices(spark: SparkSession, args: Namespace) -> None:
    """Erase devices from the landed inputs, and fail until superseded directories are deleted."""
    locations = _data(spark, args).locations
    requests = spark.read.parquet(args.requests)
    input_paths = map(locations.needed, ("events", "paid_installs", "organic_installs"))
    result = erasure.erase_devices(
        erasure.StoredInputs(*input_paths), requests, args.output
    )
    if stale_paths := result.notes["leftovers"]:
        print(*stale_paths, sep="\n")
        raise PlaytallyError(
            "The listed folders may hold erased rows. Delete them and run again."
        )


@_register_command("load-installs", *_INSTALL_OPTIONS, "state")
def _load_installs(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the install table from the paid and organic reports."""
    data = _data(spark, args)
    installs.load_installs(data.install_records, data.period, args.state)


@_register_command("merge-pulls", "pulls", "start", "run-date", "state")
def _upsert_installs(spark: SparkSession, args: Namespace) -> None:
    """Upsert later report downloads into the install table."""
    pulls = spark.read.schema(schemas.INSTALL_PULLS).parquet(args.pulls)
    installs.merge_pulls(pulls, InstallPeriod(args.start, args.run_date), args.state)


@_register_command(
    "match-installs", "events", *_INSTALL_OPTIONS, "install-table", "state"
)
def _match_installs(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of installs matched to their devices, events and revenue."""
    campaigns.refresh_matched_installs(_data(spark, args), args.state)


@_register_command(
    "infer-attribution", "events", *_INSTALL_OPTIONS, "state", "keep-model", "min-score"
)
def _infer_attribution(spark: SparkSession, args: Namespace) -> None:
    """Link devices without an attribution ID to installs, and print linkage quality metrics."""
    data = _data(spark, args)
    should_train = not args.keep_model
    result = attribution.infer_attribution(
        data, args.state, should_train, args.min_score
    )
    _save_or_print(result.read(attribution.QUALITY_TABLE))


@_register_command(
    "recover-campaigns", "events", *_INSTALL_OPTIONS, "state", "keep-model"
)
def _recover_campaigns(spark: SparkSession, args: Namespace) -> None:
    """Allocate devices without an attribution ID across campaigns, and print the totals."""
    result = attribution.recover_campaigns(
        _data(spark, args), args.state, not args.keep_model
    )
    _save_or_print(result.read(attribution.RECOVERED_TABLE))


@_register_command(
    "update-audiences", *_SHARD_OPTIONS, *_INSTALL_OPTIONS, "install-table", "state"
)
def _update_audiences(spark: SparkSession, args: Namespace) -> None:
    """Merge newly delivered shards into the stored user sets per day and campaign."""
    audiences.update_user_sets(
        _read_shards(spark, args), _data(spark, args).installs, args.state
    )


@_register_command("update-daily", *_SHARD_OPTIONS, "state")
def _update_daily(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored daily KPIs from newly delivered shards."""
    incremental.update_daily_kpis(_read_shards(spark, args), args.state)


@_register_command("update-devices", *_SHARD_OPTIONS, *_WINDOW_OPTIONS, "state")
def _update_devices(spark: SparkSession, args: Namespace) -> None:
    """Merge newly delivered shards into the stored device table."""
    incremental.update_device_rollup(
        _read_shards(spark, args), _get_export_window(args), args.state
    )


@_register_command("sql", *_SHARD_OPTIONS, "statement", "save-to")
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the event log."""
    views = {adhoc.EVENTS_VIEW: _read_shards(spark, args)}
    _save_or_print(
        adhoc.run_read_only_query(spark, args.statement, views), args.save_to
    )


@_register_command(
    "cached-sql", "events", "statement", "state", "name", "persist", "force", "save-to"
)
def _run_cached_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the event log, or reuse the result cached under the given name."""
    cache = adhoc.ResultCache(
        spark, args.state, {adhoc.EVENTS_VIEW: _data(spark, args).events}
    )
    result = cache.query(
        args.statement, args.name, persist=args.persist, force=args.force
    )
    _save_or_print(result.rows, args.save_to)


@_register_command("query", "name", "data-dir", "start", "run-date", "save-to")
def _run_named_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    queries = catalog.discover_queries()
    if args.name not in queries:
        raise PlaytallyError(
            f"There is no query {args.name!r}. Choose from: {', '.join(queries)}"
        )
    period_conf = {
        folder.START_SETTING: str(args.start),
        folder.RUN_DATE_SETTING: str(args.run_date),
    }
    _save_or_print(
        queries[args.name](create_isolated_session(spark, period_conf), args.data_dir),
        args.save_to,
    )


@_register_command("superseded", "output")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List paths written by earlier runs that are no longer in use."""
    for location in TableStore(spark, args.output).superseded():
        print(location)


@_register_command("stream-daily", *_STREAM_OPTIONS)
def _stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Update daily KPIs from the event stream."""
    await_all(
        kpis.stream_daily_kpis(_read_event_stream(spark, args), args.state, args.every)
    )


@_register_command("stream-retention", *_STREAM_OPTIONS)
def _stream_retention(spark: SparkSession, args: Namespace) -> None:
    """Update cohort retention from the event stream."""
    await_all(
        kpis.stream_cohort_retention(
            _read_event_stream(spark, args), args.state, args.every
        )
    )


@_register_command("stream-ad-fill", *_STREAM_OPTIONS, "in-shard-order")
def _stream_ad_fill(spark: SparkSession, args: Namespace) -> None:
    """Update hourly ad fill rates from the event stream, and quarantine events with clock skew."""
    events = _read_event_stream(spark, args)
    await_all(
        *ad_fill.stream_hourly_ad_fill(
            events, args.state, args.every, args.in_shard_order
        )
    )


@_register_command(
    "stream-inactivity", *_STREAM_OPTIONS, *_WINDOW_OPTIONS, "inactivity-hours"
)
def _stream_inactivity(spark: SparkSession, args: Namespace) -> None:
    """Track inactivity and reactivations per device from the event stream."""
    events = _read_event_stream(spark, args)
    window = _get_export_window(args)
    inactivity_hours = args.inactivity_hours
    await_all(
        devices.stream_device_inactivity(
            events, window, args.state, args.every, inactivity_hours
        )
    )


@_register_command(
    "stream-revenue", *_STREAM_OPTIONS, *_INSTALL_OPTIONS, "install-table"
)
def _stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update revenue per campaign from the event stream."""
    data = _data(spark, args)
    events = _read_event_stream(spark, args)
    data.keep("installs")
    await_all(
        revenue.stream_campaign_revenue(events, data.installs, args.state, args.every)
    )


@_register_command(
    "stream-attribution", *_STREAM_OPTIONS, *_WINDOW_OPTIONS, *_INSTALL_OPTIONS, "pulls"
)
def _stream_attribution(spark: SparkSession, args: Namespace) -> None:
    """Update each device's install attribution as events and report downloads arrive."""
    data = _data(spark, args)
    events = _read_event_stream(spark, args)
    pulls = read_pull_stream(spark, args.pulls, args.files_per_batch)
    await_all(
        devices.stream_late_attribution(
            events,
            pulls,
            data.install_records,
            _get_export_window(args),
            data.period,
            args.state,
            args.every,
        )
    )


@_register_command("stream-dedup", *_STREAM_OPTIONS)
def _stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Maintain a deduplicated copy of the event log."""
    await_all(
        dedup.stream_event_dedup(
            _read_event_stream(spark, args), args.state, args.every
        )
    )


def _run_stream(
    spark: SparkSession, args: Namespace, job: Callable[..., StreamingQuery]
) -> None:
    start_query = partial(job, _read_event_stream(spark, args), args.state)
    if args.end:
        run_to_end(spark, args.state, start_query)
    else:
        await_all(start_query(args.every))


@_register_command("stream-lapses", *_STREAM_OPTIONS, "inactivity-hours", "end")
def _stream_heartbeat_timeouts(spark: SparkSession, args: Namespace) -> None:
    """Append an alert each time a device's heartbeat times out."""
    _run_stream(
        spark, args, partial(lapses.stream_lapse_alerts, hours=args.inactivity_hours)
    )


@_register_command("stream-unanswered", *_STREAM_OPTIONS, "wait-seconds", "end")
def _stream_unanswered_requests(spark: SparkSession, args: Namespace) -> None:
    """Append ad requests that time out without a response."""
    _run_stream(
        spark,
        args,
        partial(unanswered.stream_unanswered_requests, seconds=args.wait_seconds),
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playtally", description="Game analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            argument = subparser.add_argument(f"--{option}", **_OPTIONS[option])
            if option == "events" and "device-table" in options:
                argument.required = False
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``, and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        args.job(get_or_create_session(f"playtally {args.command}"), args)
    except (PlaytallyError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
