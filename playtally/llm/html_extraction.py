"""Extract the main text of web pages using a wrapper inferred for each host.

Inference uses every page without shuffling any of them. Each task pre-aggregates its pages into one
wrapper per host, and these are merged first by host and salt, then by host. A skewed host with a
third of all pages is therefore spread across many tasks in every stage but the last, which receives
one wrapper per salt.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm import wrappers
from playtally.llm.corpus import text_or_empty, to_utf8
from playtally.llm.html_article import extract_article_text
from playtally.llm.html_tokens import tokens
from playtally.llm.workers import Columns, make_arrow_udf, map_partitions
from playtally.llm.wrappers import Pattern
from playtally.operators.skew import SALTS
from playtally.scratch import stored

# Wrapper capacity as a multiple of the site's largest page. When pages share little structure, the
# wrapper is pruned to this size, keeping the most frequent nodes.
_CAPACITY_IN_PAGES = 32

_HOSTS_AT_ONCE, _PARTS_AT_ONCE = 256, 500_000
_WRAPPER_SCHEMA = "host string, wrapper string, largest_page long"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(text_or_empty(url), pattern, 1))


def _parse_page_pattern(page: bytes) -> Pattern:
    return wrappers.build_page_pattern(tokens(page.decode(errors="replace")))


@dataclass(slots=True)
class _Site:
    """A partial wrapper, the size of its largest page, and an upper bound on the wrapper's size."""

    wrapper: Pattern
    largest_page: int
    parts: int

    def absorb(self, other: "_Site") -> None:
        wrappers.generalise(self.wrapper, other.wrapper)
        self.largest_page = max(self.largest_page, other.largest_page)
        self.parts += other.parts
        if self.parts > 2 * (capacity := _CAPACITY_IN_PAGES * self.largest_page):
            wrappers.prune_rare_nodes(self.wrapper, capacity)
            self.parts = self.wrapper.size()


def _merge_by_host(sites: Iterable[tuple[str, _Site]]) -> Iterator[Columns]:
    """Merge patterns incrementally by host, flushing the buffer to limit memory use."""
    sites_by_host, buffered_nodes = {}, 0

    def build_batch() -> Columns:
        return {
            "host": list(sites_by_host),
            "wrapper": [
                wrappers.dumps(site.wrapper) for site in sites_by_host.values()
            ],
            "largest_page": [site.largest_page for site in sites_by_host.values()],
        }

    for host, site in sites:
        if existing := sites_by_host.get(host):
            buffered_nodes -= existing.parts
            existing.absorb(site)
        elif buffered_nodes > _PARTS_AT_ONCE:
            yield build_batch()
            sites_by_host, buffered_nodes = {}, 0
        buffered_nodes += sites_by_host.setdefault(host, site).parts
    yield build_batch()


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def build_site(page: Pattern) -> _Site:
        nodes = list(page.walk())
        for node in nodes:
            node.blocks.clear()
        return _Site(page, len(nodes), len(nodes))

    rows = (row for batch in batches for row in batch.to_pylist())
    return _merge_by_host(
        (row["host"], build_site(_parse_page_pattern(row["html"]))) for row in rows
    )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def load_site(row: dict) -> _Site:
        wrapper = wrappers.loads(row["wrapper"])
        return _Site(wrapper, row["largest_page"], wrapper.size())

    return _merge_by_host(
        (row["host"], load_site(row)) for batch in batches for row in batch.to_pylist()
    )


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with a serialized ``wrapper``, readable by ``wrappers.loads``.

    The result can be saved and reused for pages crawled later.
    """
    html_df = pages.select(
        extract_host(url_col).alias("host"), to_utf8(html_col).alias("html")
    )
    wrappers_df = map_partitions(html_df, _merge_pages, _WRAPPER_SCHEMA)
    wrappers_df = wrappers_df.withColumn("salt", F.spark_partition_id() % SALTS)
    for partition_keys in (["host", "salt"], ["host"]):
        partitioned_df = wrappers_df.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers_df = map_partitions(partitioned_df, _merge_wrappers, _WRAPPER_SCHEMA)
    return wrappers_df


_load_wrapper = lru_cache(maxsize=_HOSTS_AT_ONCE)(wrappers.loads)


def _extract_articles(pages: pa.Array, known: pa.Array) -> Iterator[str]:
    for page, wrapper in zip(
        map(_parse_page_pattern, pages.to_pylist()), known.to_pylist()
    ):
        yield extract_article_text(_load_wrapper(wrapper) if wrapper else page, page)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    known_wrappers: DataFrame | None = None,
) -> DataFrame:
    """Return the ID, URL and article ``text`` (one block per line) for each input row.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and comments. Wrappers
    are inferred from ``pages`` unless ``known_wrappers`` is provided; a page whose host has no
    wrapper is used as its own. Wrappers are joined as a materialized table, so Spark broadcasts it
    only if it is small, and otherwise splits a skewed host's partition across tasks.

    Null or empty HTML produces empty text, and malformed or truncated HTML is parsed on a
    best-effort basis. Page size and depth are limited only by memory, which must hold a few dozen
    times the page size. Duplicate pages count once when detecting template text.
    Pages without a host share one wrapper. Ties between candidate nodes go to the first. IDs may be
    null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    if known_wrappers is None:
        known_wrappers = stored(infer_wrappers(pages, url_col, html_col))
    extract_udf = make_arrow_udf(pages.sparkSession, _extract_articles, "string")
    html_df = pages.select(
        F.struct(id_col, url_col).alias("page"),
        extract_host(url_col).alias("host"),
        to_utf8(html_col).alias("html"),
    )
    joined_df = html_df.join(known_wrappers, "host", "left")
    return joined_df.select("page.*", extract_udf("html", "wrapper").alias("text"))
