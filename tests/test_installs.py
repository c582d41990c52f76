"""Tests for reading, cleaning and merging install reports. All reports are synthetic."""

import csv
import io

import pytest

from playtally.errors import PlaytallyError
from playtally.operators.installs import InstallPeriod
from playtally.plans.installs import (
    INSTALLS,
    load_installs,
    merge_pulls,
    read_stored_installs,
)
from playtally.queries import sql
from playtally.queries.folder import PERIOD, load_game_data
from playtally.sources.install_csv import HEADERS, parse_install_csv, read_csv_folder
from playtally.sources.installs import read_install_reports
from tests.builders import day, frame, install, make_pull, write_folder
from tests.messy import messy_csv
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    read_last_commit,
    temporary_setting,
)


@pytest.fixture
def installs_from(spark, tmp_path):
    def load(paid, organic=()):
        folder = write_folder(tmp_path, paid_installs=paid, organic_installs=organic)
        return load_game_data(spark, folder).installs

    return load


def reference_parse_installs(text):
    records = [
        r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if r
    ]
    for record_no, record in enumerate(records[1:], 1):
        fields = dict(zip(records[0], record + [""] * len(records[0])))
        yield record_no, *(
            next(filter(None, map(fields.get, h)), None) for h in HEADERS.values()
        )


def parse(spark, texts):
    pulls = frame(
        spark,
        [make_pull(pull_id, text) for pull_id, text in enumerate(texts)],
        "install_pulls",
    )
    return parse_install_csv(pulls.select("pull_id", "csv_text"))


def test_deduplication_prefers_organic_then_last_valid_row(installs_from):
    paid = [
        install("both", 5),
        install("stale", 5),
        install("twice", 9, "late", row_seq=50),
    ]
    paid += [
        install("twice", 20, "early", row_seq=40),
        install("twice", 34, "future", row_seq=60),
    ]
    assert_rows_equal(
        installs_from(paid, [install("both", 2), install("stale", -1)]),
        [
            ("both", day(2), "Organic"),
            ("stale", day(5), "spring"),
            ("twice", day(9), "late"),
        ],
    )


def test_campaign_labels(installs_from):
    paid = [
        install("no campaign", campaign=""),
        install("no network", media_source=None),
        install("says organic", media_source=" ORGANIC\t"),
        install("blank hides", campaign_c=" "),
        install("empty yields", campaign_c=""),
        install("\xa0padded ", campaign_c=" first "),
        install("blank time", install_time=" ", install_date="2026-07-01"),
    ]
    assert dict(installs_from(paid).select("af_id", "campaign").collect()) == {
        "no campaign": "net",
        "no network": "Organic",
        "says organic": "Organic",
        "blank hides": "net",
        "empty yields": "spring",
        "padded": "first",
    }


def test_string_and_file_parsing_match_python_csv_module(spark, tmp_path):
    texts = [messy_csv(seed) for seed in range(100, 160)]
    expected = [
        (n, *record)
        for n, text in enumerate(texts)
        for record in reference_parse_installs(text)
    ]
    assert len(expected) > 200
    assert_rows_equal(parse(spark, texts), expected)

    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path)).drop("file"),
        [row[1:] for row in expected],
    )


def test_parses_records_spanning_file_splits(spark, tmp_path):
    texts = [messy_csv(seed) for seed in range(200, 212)]
    texts.append(
        'Campaign\r\nfirst\r\n"' + 'a ""long"" name\r\n\n' * 100 + '"\r\n\r\nlast'
    )
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        records = read_csv_folder(spark, str(tmp_path))
        assert_rows_equal(
            records.drop("file"),
            [row for text in texts for row in reference_parse_installs(text)],
        )


@pytest.mark.parametrize("block_bytes", ["16", "128m"])
def test_malformed_quotes_parse_identically_from_strings_and_files_at_any_split_size(
    spark, tmp_path, block_bytes
):
    # Synthetic inputs with deliberately malformed quoting.
    texts = [
        'Campaign\ntablets 7"\n7" tablets\nnext\n',
        'Campaign,appsflyer_id\n"two\nlines","and ""three""\n\nlines"\nx",y\n"\n",z',
        'Campaign\nfirst\n"never closed\nsecond\n\nthird\n',
        "Campaign\nuntouched\n",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", block_bytes):
        records = read_csv_folder(spark, str(tmp_path))
    assert_rows_equal(records.drop("file"), parse(spark, texts).drop("pull_id"))
    assert_rows_equal(
        records.filter("file LIKE '%0.csv' OR file LIKE '%3.csv'").select(
            "record_no", "campaign"
        ),
        [(1, 'tablets 7"'), (2, '7" tablets'), (3, "next"), (1, "untouched")],
    )


def test_long_csv_is_not_truncated_and_malformed_csv_does_not_affect_other_pulls(spark):
    name = 'a""b,\n' * 50_000
    long_text = f'Campaign\n"{name}"\n' + "x\n" * 20_000
    malformed_text = 'Campaign,appsflyer_id\n"never closed,1\n' + '"a"b"\n' * 1001
    records = parse(spark, [long_text, malformed_text, "Campaign\nc\\\rd\r\n"]).filter(
        "pull_id != 1"
    )
    assert_rows_equal(
        records.groupBy("campaign").count(),
        [(name.replace('""', '"'), 1), ("x", 20_000), ("c\\\rd", 1)],
    )


def test_loads_csv_reports_and_overwrites_table_on_rerun(spark, tmp_path):
    paid_dir, organic_file, state_dir = (
        tmp_path / name for name in ("paid", "organic.csv", "state")
    )
    paid_dir.mkdir()
    (paid_dir / "1.csv").write_text(
        "\ufeffAppsFlyer ID,Install Time,Media Source,campaign,Campaign\n"
        "a,2026-07-01,net,wrong,right\nb,2026-07-01,net,,old\nc,2026-07-01,net,,paid\n"
    )
    (paid_dir / "2.csv").write_text(
        "media_source,appsflyer_id,install_date\nnew,b,2026-07-02\n"
    )
    organic_file.write_text("appsflyer_id,install_time\nc,2026-06-30 01:00:00\n")
    unchanged_rows = [("a", day(2), "right"), ("b", day(3), "new")]

    def load():
        records = read_install_reports(spark, str(paid_dir), str(organic_file), "csv")
        return load_installs(records, PERIOD, str(state_dir))

    assert_rows_equal(load(), [*unchanged_rows, ("c", day(1), "Organic")])
    organic_file.write_text("appsflyer_id,install_time\n")
    assert_rows_equal(load(), [*unchanged_rows, ("c", day(2), "paid")])


def test_upsert_handles_out_of_order_and_replayed_pulls(
    spark, messy, messy_dir, tmp_path
):
    pulls = sorted(
        messy["install_pulls"], key=lambda row: row["pulled_at"], reverse=True
    )
    load_installs(
        load_game_data(spark, messy_dir).install_records, PERIOD, str(tmp_path)
    )
    for batch in (pulls[:10], pulls[10:], pulls[5:15]):
        merged_df = merge_pulls(
            frame(spark, batch, "install_pulls"), PERIOD, str(tmp_path)
        )
    assert_matches_sql(
        merged_df, connect_duckdb(messy_dir), sql.build_table_sql("install_pull_upsert")
    )
    assert {row.change for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }


def test_future_dated_records_are_deferred_until_within_period(spark, tmp_path):
    def build_period(run_day):
        return InstallPeriod(day(0), day(run_day))

    paid = [install("a"), install("b"), install("early", 3)]
    records = load_game_data(
        spark, write_folder(tmp_path, paid_installs=paid)
    ).install_records
    state_dir = str(tmp_path / "state")
    load_installs(records, build_period(3), state_dir)
    report = f"appsflyer_id,install_time,media_source\na,{day(3)},later\nc,{day(2)},new"
    merged_df = merge_pulls(
        frame(spark, [make_pull(1, report)], "install_pulls"),
        build_period(3),
        state_dir,
    )
    campaigns = [("a", "spring"), ("b", "spring"), ("c", "new")]
    assert_rows_equal(merged_df.select("af_id", "campaign"), campaigns)
    assert_rows_equal(
        read_last_commit(spark, state_dir, INSTALLS.name).select("af_id"), [("c",)]
    )
    assert_rows_equal(
        read_stored_installs(spark, state_dir, build_period(4)).select(
            "af_id", "campaign"
        ),
        [("a", "later"), ("b", "spring"), ("c", "new"), ("early", "spring")],
    )
    with pytest.raises(PlaytallyError, match="covers that one"):
        read_stored_installs(spark, state_dir, build_period(2))
