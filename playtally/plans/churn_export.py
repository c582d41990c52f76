"""Export the churn report tables as CSV for each saved filter."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import csv_record
from playtally.operators import churn
from playtally.operators.skew import salted_join
from playtally.plans.inputs import GameData
from playtally.scratch import checkpointed
from playtally.session import get_fixed_partition_count
from playtally.sources.csv_records import split_records
from playtally.sources.store import TableStore

EXPORTS_TABLE = "exports"

_PARTITION_COLUMNS = ("filter_id", "export", "part")


@dataclass(frozen=True)
class _ExportSpec:
    table: Callable[[DataFrame, DataFrame], DataFrame]
    record_no: str
    values: tuple[str, ...]
    percentages: tuple[str, ...]

    @property
    def header(self) -> str:
        return ",".join((*self.values, *self.percentages))

    @property
    def record(self) -> Column:
        percent_columns = (F.format_string("%.1f%%", name) for name in self.percentages)
        return csv_record(*map(F.col, self.values), *percent_columns)


_EXPORT_SPECS = {
    "hist": _ExportSpec(
        churn.playtime_histogram,
        record_no="row_number() OVER (PARTITION BY filter_id ORDER BY bin_start)",
        values=("time_bin", "users"),
        percentages=("percent_of_inactive",),
    ),
    "tutorial": _ExportSpec(
        churn.tutorial_exits,
        record_no="row_number() OVER (PARTITION BY filter_id ORDER BY step)",
        values=("step", "users"),
        percentages=("percent_of_inactive",),
    ),
    "levels": _ExportSpec(
        churn.level_survival,
        record_no="level",
        values=("level", "users_remaining"),
        percentages=("percent_of_selected_players",),
    ),
    "quest": _ExportSpec(
        churn.quest_funnel,
        record_no="quest",
        values=("quest", "users"),
        percentages=("percent_of_quest_1", "conversion_from_previous"),
    ),
    "events": _ExportSpec(
        churn.last_event_distribution,
        record_no="rank",
        values=("event", "users"),
        percentages=("percent_of_inactive",),
    ),
}


def build_csv_lines(players: DataFrame, filters: DataFrame) -> DataFrame:
    """Build the CSV lines for all exports, keyed by ``filter_id``, ``export`` and ``record_no``.

    Record 0 is the header, which is included even for an empty table.
    """

    def build_records(kind: str, spec: _ExportSpec) -> DataFrame:
        return spec.table(players, filters).select(
            "filter_id",
            F.expr(f"'{kind}' AS kind"),
            F.expr(f"bigint({spec.record_no}) AS record_no"),
            spec.record.alias("record"),
        )

    headers = (
        F.expr(f"struct('{kind}' AS kind, 0L AS record_no, '{spec.header}' AS record)")
        for kind, spec in _EXPORT_SPECS.items()
    )
    lines = reduce(
        DataFrame.unionByName,
        (build_records(kind, spec) for kind, spec in _EXPORT_SPECS.items()),
        filters.select("filter_id", F.inline(F.array(*headers))),
    )
    date_range_sql = "ifnull(string(date_from), ''), ifnull(string(date_to), '')"
    return salted_join(
        checkpointed(lines), filters, "filter_id", ["record_no"]
    ).selectExpr(
        "filter_id",
        f"concat_ws('_', 'churn', kind, {date_range_sql}) || '.csv' AS export",
        "record_no",
        "record",
    )


def read_exported_records(store: TableStore) -> DataFrame:
    """Read the records from all export files in ``store``, excluding headers."""
    folders = store.locations(EXPORTS_TABLE)
    files_df = store.spark.read.text(folders, wholetext=True, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    parts_df = files_df.withColumns(
        {
            name: F.regexp_extract(path, f".*/{name}=([^/]*)/", 1)
            for name in _PARTITION_COLUMNS
        }
    )
    return (
        parts_df.select(
            *_PARTITION_COLUMNS,
            F.posexplode(split_records("value")).alias("position", "record"),
        )
        .selectExpr(
            "bigint(filter_id) AS filter_id",
            "split_part(export, '_', 2) AS kind",
            "substring_index(export, '.', 1) AS export_name",
            f"bigint(part) * {store.notes['records_per_part']} + position AS record_no",
            "record",
        )
        .filter("record_no > 0")
    )


def export_churn_csv(
    data: GameData, filters: DataFrame, output: str, records_per_part: int = 100_000
) -> DataFrame:
    """Write one UTF-8 CSV export per filter and kind, replacing earlier exports in one commit.

    An export is a folder like ``exports/filter_id=3/export=churn_hist_2026-07-01_2026-07-14.csv``.
    It has one file per ``records_per_part`` records, usually just one, with the header in the first.
    Concatenating the files in path order gives the CSV. Returns ``read_exported_records(store)``.
    """
    data.keep("players")
    exports = (
        build_csv_lines(data.players, filters)
        .withColumn(
            "part", F.expr(f"format_string('%019d', record_no DIV {records_per_part})")
        )
        .repartition(get_fixed_partition_count(data.spark), *_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "record_no")
        .select(*_PARTITION_COLUMNS, "record")
    )
    store = TableStore(data.spark, output)
    store.write({EXPORTS_TABLE: exports}, "text", _PARTITION_COLUMNS)
    store.commit(records_per_part=records_per_part)
    return read_exported_records(store)
