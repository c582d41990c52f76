"""Test that erasure deletes exactly the requested rows from every file, even after a failure."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from playtally.errors import PlaytallyError
from playtally.plans import erasure
from playtally.plans.erasure import RECEIPT_TABLE, StoredInputs, erase_devices
from playtally.plans.landing import QUARANTINE_TABLE, land_report, land_shards
from playtally.sources.events import read_events
from playtally.sources.installs import read_install_reports
from playtally.sources.store import TableStore
from tests.builders import event, frame, install, shard, write_folder
from tests.support import assert_rows_equal, temporary_setting

RETAINED_EVENTS = [
    *[event("session_start", "stays", af_id="other")] * 2,
    event("session_start", "sharer", af_id="second hand"),
    event("session_start", None, on=2, af_id=" "),
    event("session_start", "stays", af_id="GONE-ID", shard="a/b=c%"),
]
ERASED_EVENTS = [
    event("session_start", "gone-device", af_id="\xa0gone-id "),
    event("session_start", "gone-device", on=1, af_id=""),
    event("session_start", "gone-device", shard=""),
    event("session_start", "sharer", af_id="gone-id", shard="a/b=c%"),
    event("session_start", None, af_id="gone-too"),
    event(None, "gone-device", af_id="gone-too"),
]
EXPECTED_COUNTS = [
    ("app_events", shard(0), 7, 4, 3),
    ("app_events", shard(1), 1, 0, 1),
    ("app_events", shard(2), 1, 1, 0),
    ("app_events", "", 1, 0, 1),
    ("app_events", "a/b=c%", 2, 1, 1),
    ("paid_installs", None, 4, 2, 2),
    ("organic_installs", None, 1, 1, 0),
]


class ErasureHarness:
    """Test harness with ingested input tables and an erasure request for one of their devices."""

    def __init__(self, spark, folder):
        self.spark, self.root = spark, folder / "lake"
        raw_dir = write_folder(
            folder / "raw",
            app_events=[*RETAINED_EVENTS, *ERASED_EVENTS, event(None, "stays")],
            paid_installs=map(install, ["gone-id\t", "gone-too", "second hand", ""]),
            organic_installs=[install("other")],
        )
        self.inputs = StoredInputs(
            *(f"{self.root}/{name}" for name in ("log", "paid", "organic"))
        )
        land_shards(spark, f"{raw_dir}/app_events.parquet", self.inputs.app_events)
        for report in ("paid", "organic"):
            land_report(
                spark,
                f"{raw_dir}/{report}_installs.parquet",
                report,
                f"{self.root}/{report}",
            )
        requested_ids = ["gone-device", "gone-device", "unknown", None]
        self.requests = frame(
            spark, [event("app_remove", user) for user in requested_ids]
        )

    def dispose(self, folder):
        assert Path(folder).is_relative_to(self.root)
        shutil.rmtree(folder)

    def erase(self, dispose=None):
        return erase_devices(
            self.inputs, self.requests, f"{self.root}/receipt", dispose
        )

    def files(self):
        return {
            path: path.read_bytes() for path in self.root.rglob("*") if path.is_file()
        }

    def assert_erased(self, receipt):
        assert receipt.notes["complete"]
        assert_rows_equal(receipt.read(RECEIPT_TABLE), EXPECTED_COUNTS)
        assert_rows_equal(
            read_events(self.spark, self.inputs.app_events),
            frame(self.spark, RETAINED_EVENTS),
        )
        assert (
            TableStore(self.spark, self.inputs.app_events)
            .read(QUARANTINE_TABLE)
            .count()
            == 1
        )
        installs_df = read_install_reports(
            self.spark, f"{self.root}/paid", f"{self.root}/organic"
        )
        assert_rows_equal(
            installs_df.select("af_id"), [("second hand",), (None,), ("other",)]
        )
        for path, content in self.files().items():
            file_data = (
                pq.ParquetFile(path).read().to_pylist()
                if path.suffix == ".parquet"
                else content
            )
            assert "gone-" not in str(file_data)


@pytest.fixture
def lake(spark, tmp_path):
    return ErasureHarness(spark, tmp_path)


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(lake):
    unaffected_files = {
        path: content
        for path, content in lake.files().items()
        if f"shard={shard(2)}" in path.parts or "organic" in path.parts
    }
    receipt = lake.erase()
    assert not receipt.notes["complete"]
    for folder in receipt.notes["leftovers"]:
        lake.dispose(folder)
    lake.assert_erased(lake.erase())

    files_after_erasure = lake.files()
    assert unaffected_files and unaffected_files.items() <= files_after_erasure.items()
    lake.erase(lake.dispose)
    assert lake.files() == files_after_erasure


@pytest.mark.parametrize(
    "commits", [0, 2, 3], ids=["at first", "before the log", "at the end"]
)
def test_interrupted_erasure_completes_on_retry_with_same_receipt(lake, commits):
    original_commit = TableStore.commit
    allowed_commits = iter(range(commits))

    def commit_or_fail(store, **notes):
        if next(allowed_commits, None) is None:
            raise OSError("stopped")
        original_commit(store, **notes)

    with patch.object(TableStore, "commit", commit_or_fail), pytest.raises(
        OSError, match="stopped"
    ):
        lake.erase()
    lake.assert_erased(lake.erase(lake.dispose))


def test_erasure_does_not_commit_when_verification_fails(lake):
    with patch.object(erasure, "_survivors", lambda df: df.drop("doomed")):
        with pytest.raises(PlaytallyError, match="still there"):
            lake.erase(lake.dispose)
    assert len(list(lake.root.glob("*/_manifests/*.json"))) == 3


def test_events_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, lake, tmp_path, capsys
):
    rows = [event("x", "stays" if n % 7 else "gone-device", 5, n) for n in range(9000)]
    raw_dir = write_folder(tmp_path / "more", app_events=rows)
    land_shards(spark, f"{raw_dir}/app_events.parquet", lake.inputs.app_events)
    original_append = TableStore.append_partitions

    def explain_and_append(store, name, df, *args, **options):
        df.explain()
        original_append(store, name, df, *args, **options)

    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch.object(TableStore, "append_partitions", explain_and_append),
    ):
        lake.erase(lake.dispose)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Exchange hashpartitioning" not in plans
    retained_df = read_events(spark, lake.inputs.app_events, shard(5), shard(5))
    assert_rows_equal(
        retained_df,
        frame(spark, [row for row in rows if row["user_pseudo_id"] == "stays"]),
    )


def test_erases_same_rows_when_masks_exceed_broadcast_limit(lake):
    with patch.object(erasure, "_BROADCAST_MASKS", 0):
        lake.assert_erased(lake.erase(lake.dispose))
