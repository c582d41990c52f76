"""Erase devices and their attribution IDs from the stored inputs.

Only affected shards and reports are rewritten, and all are verified before any is committed. The
event log is committed last because it is the only mapping from devices to attribution IDs. A run
interrupted at any point can therefore be retried without retaining a list of erased IDs.

This package never deletes files written by an earlier run. The table owner must delete superseded
folders, and the receipt is marked ``complete`` only after all of them have been removed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import PlaytallyError
from playtally.functions.events import attribution_id
from playtally.functions.text import trim_to_null
from playtally.operators.shapes import sum_by_keys, union_by_name
from playtally.plans.landing import QUARANTINE_TABLE
from playtally.scratch import Store, work_tables
from playtally.session import run_concurrently, create_small_split_session
from playtally.sources.events import LANDED_TABLE
from playtally.sources.installs import LANDED_REPORT_TABLE
from playtally.sources.reports import publish
from playtally.sources.store import TableStore

RECEIPT_TABLE = "erasure_receipt"

_KEYS = ["table_name", "shard"]

# Spark's placeholder for a null or empty value in a partition path.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each bitmask covers a block of 4,096 consecutive rows in a file and takes at most about 1 KB.
_BLOCK_KEYS = ["_file", "_block"]
_BROADCAST_MASKS = 100_000


@dataclass(frozen=True)
class StoredInputs:
    """Locations of the tables written by ``landing.land_shards`` and ``landing.land_report``."""

    app_events: str
    paid_installs: str
    organic_installs: str


@dataclass(frozen=True)
class _ErasureSubjects:
    """The distinct ``devices`` and attribution ``ids`` to erase, each in a ``subject`` column."""

    devices: DataFrame
    ids: DataFrame


def _flag_for_erasure(df: DataFrame, *lookups: tuple[Column, DataFrame]) -> DataFrame:
    """Add a ``doomed`` flag that is true when any join key matches its subjects table.

    The subjects are materialized, so Spark knows their size. It broadcasts them when they are
    small, and otherwise splits the skewed partitions caused by high-volume devices.
    """
    df = df.withColumn("doomed", F.lit(False))
    for join_key, subjects in lookups:
        joined_df = df.join(subjects, join_key == F.col("subject"), "left")
        df = joined_df.withColumn(
            "doomed", F.expr("doomed OR subject IS NOT NULL")
        ).drop("subject")
    return df


def _survivors(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("NOT doomed").drop("doomed")


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's physical position as ``_file``, ``_block``, ``_word`` and ``_bit``."""
    return df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.row_index DIV 4096 AS _block",
        "int(_metadata.row_index DIV 64 % 64) AS _word",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
    )


def _build_deletion_vectors(delete_positions: DataFrame) -> DataFrame:
    """Build one ``_mask`` per affected block, mapping word indices to the bits of deleted rows."""
    words = delete_positions.groupBy(*_BLOCK_KEYS, "_word").agg(
        F.bit_or("_bit").alias("_bits")
    )
    mask = F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
    return words.groupBy(*_BLOCK_KEYS).agg(mask.alias("_mask"))


def _apply_deletion_vectors(indexed_df: DataFrame, masks: DataFrame) -> DataFrame:
    """Replace row positions with a ``doomed`` flag, shuffling only above the broadcast limit."""
    join_strategy = "broadcast" if masks.count() <= _BROADCAST_MASKS else "shuffle_hash"
    joined_df = indexed_df.join(masks.hint(join_strategy), _BLOCK_KEYS, "left")
    is_deleted = F.expr("(zeroifnull(try_element_at(_mask, _word)) & _bit) != 0")
    return joined_df.withColumn("doomed", is_deleted).drop(
        *_BLOCK_KEYS, "_word", "_bit", "_mask"
    )


class _StoredReport:
    """A stored install report, which is rewritten in full."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = TableStore(spark, location)

    def rows(self) -> DataFrame:
        return self.store.read(LANDED_REPORT_TABLE).withColumn(
            "shard", F.lit(None).cast("string")
        )

    def flagged(self, df: DataFrame, subjects: _ErasureSubjects) -> DataFrame:
        return _flag_for_erasure(df, (trim_to_null("appsflyer_id"), subjects.ids))

    def counted(self, subjects: _ErasureSubjects) -> DataFrame:
        return self.flagged(self.rows(), subjects).selectExpr(
            "shard", "doomed", "1L AS rows"
        )

    def rewrite(
        self, subjects: _ErasureSubjects, shards: Collection[str | None], keep: Store
    ) -> None:
        retained_df = _survivors(
            self.flagged(self.store.read(LANDED_REPORT_TABLE), subjects)
        )
        self.store.write({LANDED_REPORT_TABLE: retained_df})


class _StoredEventLog:
    """The stored event log and its quarantine table, which are rewritten shard by shard.

    The subjects may be too large to broadcast, so they are joined only to IDs and row positions,
    never to full events. Rows at the flagged positions are filtered out as the files are rewritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.store = TableStore(create_small_split_session(spark), location)
        self._names = (
            [LANDED_TABLE, QUARANTINE_TABLE]
            if QUARANTINE_TABLE in self.store
            else [LANDED_TABLE]
        )

    def rows(self) -> DataFrame:
        return union_by_name([self.store.read(name) for name in self._names])

    def owners(self, df: DataFrame, by: Collection[str], agg_expr: Column) -> DataFrame:
        return df.groupBy(*by, "user_pseudo_id", attribution_id().alias("af_id")).agg(
            agg_expr
        )

    def flagged(self, df: DataFrame, subjects: _ErasureSubjects) -> DataFrame:
        device_lookup = F.col("user_pseudo_id"), subjects.devices
        return _flag_for_erasure(
            df, device_lookup, (trim_to_null("af_id"), subjects.ids)
        )

    def counted(self, subjects: _ErasureSubjects) -> DataFrame:
        counts_by_id = self.owners(self.rows(), ["shard"], F.count("*").alias("rows"))
        return self.flagged(counts_by_id, subjects).select("shard", "doomed", "rows")

    def rewrite(
        self, subjects: _ErasureSubjects, shards: Collection[str | None], keep: Store
    ) -> None:
        partition_values = {shard or _EMPTY_PARTITION for shard in shards}
        for name in self._names:
            affected_shards = [
                shard
                for shard in self.store.folder_counts(name)
                if unquote(shard) in partition_values
            ]
            indexed_df = _with_row_positions(self.store.read(name, affected_shards))
            positions_by_id = self.owners(
                indexed_df, [*_BLOCK_KEYS, "_word"], F.bit_or("_bit").alias("_bit")
            )
            masks = keep(
                _build_deletion_vectors(
                    self.flagged(positions_by_id, subjects).filter("doomed")
                )
            )
            retained_df = _survivors(_apply_deletion_vectors(indexed_df, masks))
            sorted_df = retained_df.sortWithinPartitions("shard", "event_name")
            self.store.append_partitions(
                name, sorted_df, "shard", replacing=affected_shards
            )

    def ids_of(self, devices: DataFrame) -> DataFrame:
        id_pairs = (
            self.rows()
            .select("user_pseudo_id", attribution_id().alias("af_id"))
            .distinct()
        )
        # Avoid a semi join: Catalyst would push it below ``distinct`` and shuffle every event.
        matched_pairs = id_pairs.join(devices, F.expr("user_pseudo_id = subject"))
        return (
            matched_pairs.select(trim_to_null("af_id").alias("subject"))
            .dropna()
            .distinct()
        )


def _count_rows_by_shard(
    tables: dict[str, _StoredReport | _StoredEventLog], subjects: _ErasureSubjects
) -> DataFrame:
    """Count all rows (``rows``) and rows to erase (``doomed``) per table and shard."""
    flagged_dfs = [
        table.counted(subjects).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    ]
    agg_exprs = F.sum("rows").alias("rows"), F.expr(
        "sum(if(doomed, rows, 0)) AS doomed"
    )
    return union_by_name(flagged_dfs).groupBy(*_KEYS).agg(*agg_exprs)


def _build_receipt(before: DataFrame, after: DataFrame) -> DataFrame:
    count_dfs = [before, after.select(*_KEYS, F.col("rows").alias("rows_after"))]
    totals = sum_by_keys(count_dfs, _KEYS, ["rows_before", "rows_after"])
    return totals.withColumn("erased", F.expr("rows_before - rows_after"))


def erase_devices(
    inputs: StoredInputs,
    requests: DataFrame,
    output: str,
    delete_folder: Callable[[str], None] | None = None,
) -> TableStore:
    """Erase the devices listed by ``user_pseudo_id`` in ``requests`` and publish a receipt.

    This removes all their events, plus every event and report row that shares an attribution ID
    with those events. Links are not followed transitively, and all other rows are unchanged.

    ``RECEIPT_TABLE`` under ``output`` records before and after row counts per table and shard.
    ``delete_folder`` is called for each superseded folder. If omitted, the folders are listed in the
    ``leftovers`` note; delete them and rerun to mark the receipt ``complete``. A run with nothing
    to erase leaves the tables and any existing receipt unchanged, so use a separate ``output`` for
    each batch of requests. Downstream tables derived from the inputs must be rebuilt.
    """
    spark = requests.sparkSession
    tables = {
        "paid_installs": _StoredReport(spark, inputs.paid_installs),
        "organic_installs": _StoredReport(spark, inputs.organic_installs),
        "app_events": _StoredEventLog(spark, inputs.app_events),
    }
    receipt = TableStore(spark, output)

    with work_tables(spark) as materialize:
        devices = materialize(
            requests.selectExpr("user_pseudo_id AS subject").dropna().distinct()
        )
        subjects = _ErasureSubjects(
            devices, materialize(tables["app_events"].ids_of(devices))
        )
        counts_before = counts_after = materialize(
            _count_rows_by_shard(tables, subjects)
        )
        affected_shards = (
            counts_before.filter("doomed > 0")
            .groupBy("table_name")
            .agg(F.collect_list("shard"))
        )
        affected_shards = dict(affected_shards.collect())
        if affected_shards:
            rewrites = [
                partial(
                    tables[name].rewrite, subjects, affected_shards[name], materialize
                )
                for name in affected_shards
            ]
            run_concurrently(spark, rewrites)
            counts_after = materialize(_count_rows_by_shard(tables, subjects))
            if not counts_after.filter("doomed > 0").isEmpty():
                raise PlaytallyError(
                    "Rows to be erased are still there; nothing was committed."
                )

        if affected_shards or RECEIPT_TABLE not in receipt:
            original_counts = counts_before.select(
                *_KEYS, F.col("rows").alias("rows_before")
            )
            if receipt.notes.get("committing"):
                # An interrupted run may have committed the reports; use its receipt's original counts.
                report_counts = (
                    receipt.read(RECEIPT_TABLE)
                    .filter("shard IS NULL")
                    .select(original_counts.columns)
                )
                original_counts = original_counts.filter("shard IS NOT NULL").union(
                    report_counts
                )
            receipt_tables = {
                RECEIPT_TABLE: _build_receipt(original_counts, counts_after)
            }
            receipt = publish(
                spark, output, receipt_tables, committing=True, complete=False
            )

    for name, table in tables.items():
        if name in affected_shards:
            table.store.commit()
    return _finalize_erasure(
        receipt, [table.store for table in tables.values()], delete_folder
    )


def _finalize_erasure(
    receipt: TableStore,
    stores: list[TableStore],
    delete_folder: Callable[[str], None] | None,
) -> TableStore:
    """Call ``delete_folder``, if given, on each superseded folder and record any that remain."""

    def list_unused_folders() -> list[str]:
        return [folder for store in stores for folder in store.unused_folders()]

    for folder in list_unused_folders() if delete_folder else ():
        delete_folder(folder)
    remaining_folders = list_unused_folders()
    status = {
        "committing": False,
        "complete": not remaining_folders,
        "leftovers": remaining_folders,
    }
    if any(receipt.notes.get(name) != value for name, value in status.items()):
        receipt.commit(**status)
    return receipt
