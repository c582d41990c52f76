"""Test that the documentation lists every query and job."""

import re
from pathlib import Path

import pytest

from playtally import cli
from playtally.queries.catalog import discover_queries

ROOT = Path(__file__).parents[1]


def test_metrics_page_matches_query_catalog():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "METRICS.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(discover_queries())


def test_readme_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    jobs = re.findall(r"^ {4}([a-z-]+)", capsys.readouterr().out, re.MULTILINE)
    readme = (ROOT / "README.md").read_text()
    assert jobs and [job for job in jobs if f"`{job}`" not in readme] == []
