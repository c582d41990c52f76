"""Near-duplicate document detection with HyperMinHash, verified on the full word shingle sets.

Identical texts collapse into one node, identified by their first row. Nodes whose sketches match
in an LSH band share a bucket. Each candidate pair is first filtered by its estimated similarity,
then compared exactly. Buckets are never expanded into all pairs:

1. Each member is compared with the bucket's pivot, its highest-degree node. This connects a
   cluster of near duplicates of any size in linear time.
2. Buckets whose other members still span several components are processed in tiles of bounded
   size, which compare only across components and return only spanning edges.
3. Templated texts share many bands without being similar. Prefix filtering handles these: similar
   sets must share one of their rarest few shingles (Xiao et al., "Efficient similarity joins for
   near duplicate detection", WWW 2008). Each node looks for its band matches in either its band
   buckets or its rare-shingle buckets, whichever have fewer members.

Every pair that shares a band is therefore checked, already connected, or provably too dissimilar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm import arrays, corpus, hyperminhash
from playtally.llm.corpus import (
    ROW_KEY_COLS,
    ROW_KEY_SCHEMA,
    ROW_KEY_TYPE,
    join_to_docs,
    find_duplicate_key_rows,
)
from playtally.llm.exact_dedup import sha256
from playtally.llm.words import Words
from playtally.llm.workers import Columns, make_arrow_udf, map_batches, map_groups
from playtally.operators.graph import connected_components, merge_components
from playtally.scratch import Store, stored, work_tables

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# When sizing blocks, a text gains one extra unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 2000

_ANY_BAND = -1
_MEMBER_COLS = ("node", "component", "weight")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets
    (``shingle_words`` consecutive words per shingle) is at least ``threshold``. LSH banding has a
    false negative rate of about ``miss_rate`` at the threshold, and far less for more similar
    pairs. A tile holds two blocks of about ``block_size`` documents, or fewer if they are long;
    this setting affects only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_size: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.block_size < 1:
            raise ValueError(f"Unusable settings: {self}")


def _build_shingle_sets(
    words: Words, word_ids: np.ndarray, size: int, combine: arrays.Combine
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles, padding short texts to one shingle."""
    pad_counts = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    pad_value = np.iinfo(word_ids.dtype).max
    word_ids = np.insert(word_ids, np.repeat(words.offsets[1:], pad_counts), pad_value)
    shingles = arrays.reduce_windows(word_ids, size, combine)
    shingle_sets = []
    for start, end in pairwise(
        arrays.counts_to_offsets(words.counts + pad_counts).tolist()
    ):
        ordered = np.sort(shingles[start : max(start, end - size + 1)])
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def _hash_shingle_sets(
    texts: list[bytes], similarity: SimilarityConfig
) -> list[np.ndarray]:
    words = Words(texts)
    return _build_shingle_sets(
        words, words.hashes(), similarity.shingle_words, arrays.hash_pairs
    )


def _sketch_batch(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    texts = [text.lower() for text in batch["text"].to_pylist()]
    shingle_sets = _hash_shingle_sets(texts, similarity)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    registers = hyperminhash.build_sketches(np.concatenate(shingle_sets), sizes)
    band_width = hyperminhash.band_width(similarity.threshold, similarity.miss_rate)
    bands = hyperminhash.band_keys(registers, band_width)
    yield {
        **{name: batch[name] for name in batch.column_names},
        "digest": [sha256(text)[:16] for text in texts],
        "n_shingles": sizes,
        "registers": [row.tobytes() for row in registers],
        "bands": arrays.to_list_array(
            bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]
        ),
    }


def _find_candidate_pairs(batch: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    """For each left-side tile member, find the right-side ``partners`` that pass the sketch filter.

    A pair must share a band. In a band-specific tile, the tile's band must be the first one they
    share. Members with no candidate pair are dropped.
    """
    num_rows = batch.num_rows
    registers = np.frombuffer(
        b"".join(batch["registers"].to_pylist()), np.uint16
    ).reshape(num_rows, -1)
    bands = batch["bands"].flatten().to_numpy().reshape(num_rows, -1)
    tile, band, sizes, is_left, is_right, node_hash, component = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in (
            "tile",
            "band",
            "n_shingles",
            "left",
            "right",
            "handle",
            "component_handle",
        )
    )
    margin = _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold))

    is_paired = np.zeros(num_rows, bool)
    partners = [node_hash[:0]] * num_rows
    for start, end in pairwise(arrays.run_offsets(tile).tolist()):
        right_rows = start + np.flatnonzero(is_right[start:end])
        for row in start + np.flatnonzero(is_left[start:end]):
            matches = right_rows[component[right_rows] != component[row]]
            matches = matches[
                ~(
                    is_right[row]
                    & is_left[matches]
                    & (node_hash[matches] < node_hash[row])
                )
            ]
            shared_bands = bands[matches] == bands[row]
            belongs_to_tile = (band[row] == _ANY_BAND) | (
                shared_bands.argmax(axis=1) == band[row]
            )
            matches = matches[shared_bands.any(axis=1) & belongs_to_tile]
            if len(matches):
                estimate, buckets = hyperminhash.estimate_jaccard(
                    registers[row], sizes[row], registers[matches], sizes[matches]
                )
                matches = matches[
                    estimate + margin / np.sqrt(buckets) + 1 / buckets >= threshold
                ]
                partners[row] = node_hash[matches]
                is_paired[matches] = True
                is_paired[row] |= len(matches) > 0
    paired_rows = np.flatnonzero(is_paired)
    columns = {
        name: batch[name].take(paired_rows)
        for name in ("tile", "node", "handle", "component")
    }
    yield {**columns, "partners": [partners[row] for row in paired_rows]}


def _verify_candidate_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Verify candidate pairs by exact Jaccard similarity and yield edges between components."""
    words = Words([text.lower() for text in batch["text"].to_pylist()])
    shingle_sets = _build_shingle_sets(
        words, words.numbers(), similarity.shingle_words, arrays.number_pairs
    )
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    row_by_hash = {
        node_hash: row for row, node_hash in enumerate(batch["handle"].to_pylist())
    }
    components = [tuple(node.values()) for node in batch["component"].to_pylist()]
    shingle_mask = np.zeros(1 + max(shingles[-1] for shingles in shingle_sets), bool)
    parents = {}

    def find_root(row: int) -> tuple:
        while components[row] in parents:
            components[row] = parents[components[row]]
        return components[row]

    for row, partners in enumerate(batch["partners"].to_pylist()):
        shingle_mask[shingle_sets[row]] = True
        for other in map(row_by_hash.get, partners):
            if find_root(row) != find_root(other):
                overlap = int(np.count_nonzero(shingle_mask.take(shingle_sets[other])))
                if denominator * overlap >= numerator * (
                    len(shingle_sets[row]) + len(shingle_sets[other]) - overlap
                ):
                    low, high = sorted([find_root(row), find_root(other)])
                    parents[high] = low
        shingle_mask[shingle_sets[row]] = False
    # Path compression: parents are linked after their children, so one reverse pass is enough.
    for high in reversed(parents):
        parents[high] = parents.get(parents[high], parents[high])
    yield {"high": list(parents), "low": list(parents.values())}


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges within ``tiles``, joining in text only after the sketch filter."""
    hash_cols = {
        "handle": F.xxhash64("node"),
        "component_handle": F.xxhash64("component"),
    }
    with_sketches = tiles.join(candidates.drop("text"), "node").withColumns(hash_cols)
    candidate_pairs = map_groups(
        with_sketches,
        "tile",
        partial(_find_candidate_pairs, threshold=similarity.threshold),
        f"tile long, node {ROW_KEY_TYPE}, handle long, component {ROW_KEY_TYPE}, partners array<long>",
    )
    with_texts = candidate_pairs.join(candidates.select("node", "text"), "node")
    verify_pairs = partial(_verify_candidate_pairs, similarity=similarity)
    return map_groups(
        with_texts, "tile", verify_pairs, f"high {ROW_KEY_TYPE}, low {ROW_KEY_TYPE}"
    )


def _assign_buckets(nodes: DataFrame, store: Store) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, each with its bucket's ``pivot``."""
    weight = (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)).alias("weight")
    banded = nodes.select("node", weight, F.posexplode("bands").alias("band", "bucket"))
    degree = F.sum("occurrences").over(Window.partitionBy("node"))
    members = store(
        find_duplicate_key_rows(banded, "bucket").withColumn("reach", degree)
    )
    pivot = F.max(F.struct("reach", "node"))["node"].alias("pivot")
    pivots = corpus.aggregate_by_key(members, "bucket", pivot)
    return store(members.drop("occurrences", "reach").join(pivots, "bucket"))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per node, with the pivots of its buckets on the right side."""
    return (
        members.filter("node != pivot")
        .groupBy(F.col("node").alias("member"))
        .agg(F.collect_set("pivot").alias("pivots"))
        .selectExpr("member", "explode(array_append(pivots, member)) AS node")
        .selectExpr(
            "xxhash64(member) AS tile",
            "node",
            "node AS component",
            f"{_ANY_BAND} AS band",
            "node = member AS left",
            "node != member AS right",
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.selectExpr("high AS node", "low")
    joined = df.join(labels, "node", "left")
    return joined.withColumn("component", F.coalesce("low", "node")).drop("low")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components and have a probing node (``seeks``).

    Adds the bucket's ``size`` and ``roster``, a hash shared by buckets with identical membership.
    """
    component_hash = F.xxhash64("component")
    bucket_stats = corpus.aggregate_by_key(
        members,
        "bucket",
        F.sum("weight").alias("size"),
        F.bit_xor(F.xxhash64("node", "seeks")).alias("roster"),
        (F.bool_or("seeks") & (F.min(component_hash) != F.max(component_hash))).alias(
            "contested"
        ),
    )
    return members.join(bucket_stats.filter("contested").drop("contested"), "bucket")


def _bucket_by_rare_shingles(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign nodes to a bucket for each of the rarest shingles in their text (prefix filtering).

    Shingles are ordered by document frequency. For two similar sets, the suffix starting at their
    first shared shingle contains their entire overlap. That is at least a ``threshold`` fraction of
    either set, and more of the smaller one, so a node probes (``seeks``) fewer buckets than it is
    indexed in.
    """

    def hash_shingles(texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = _hash_shingle_sets(
            [text.lower() for text in texts.to_pylist()], similarity
        )
        return [shingles.view(np.int64) for shingles in shingle_sets]

    shingle_hashes = make_arrow_udf(nodes.sparkSession, hash_shingles, "array<long>")(
        "text"
    )
    nodes = store(
        nodes.withColumns({"handle": F.xxhash64("node"), "own": shingle_hashes}).drop(
            "text"
        )
    )
    postings = nodes.selectExpr(
        "handle", "xxhash64(component) AS component", "explode(own) AS bucket"
    )
    doc_frequencies = corpus.aggregate_by_key(
        postings,
        "bucket",
        F.expr("if(min(component) = max(component), NULL, count(*)) AS holders"),
    )
    shingles_by_frequency = (
        postings.join(
            doc_frequencies.filter("holders IS NOT NULL").hint("merge"), "bucket"
        )
        .groupBy("handle")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holders, bucket)), false).bucket AS ordered"
            )
        )
    )
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    suffix_len, size = (
        F.col(name).cast("decimal(19)") for name in ("behind", "n_shingles")
    )
    return (
        shingles_by_frequency.join(nodes.drop("own"), "handle")
        .select("*", F.posexplode("ordered").alias("behind", "bucket"))
        .filter((suffix_len + 1) * denominator >= size * numerator)
        .withColumn(
            "seeks",
            (suffix_len + 1) * (numerator + denominator) >= size * (2 * numerator),
        )
        .select(*_MEMBER_COLS, "bucket", "seeks")
    )


def _build_search_buckets(
    non_pivots: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Combine unresolved band and rare-shingle buckets. Each node probes only the cheaper type."""
    by_band = store(
        _find_unresolved_buckets(non_pivots.withColumn("seeks", F.lit(True))).drop(
            "roster"
        )
    )
    nodes = by_band.select(*_MEMBER_COLS).distinct()
    texts = nodes.join(candidates.select("node", "n_shingles", "text"), "node")
    by_shingle = _find_unresolved_buckets(
        store(_bucket_by_rare_shingles(texts, similarity, store))
    ).selectExpr(
        *_MEMBER_COLS, "roster AS bucket", "seeks", "size", f"{_ANY_BAND} AS band"
    )
    is_band = F.col("band") != _ANY_BAND
    cost_delta = F.when(is_band, F.col("size")).when(F.col("seeks"), -F.col("size"))
    use_bands = F.sum(cost_delta).over(Window.partitionBy("node")) <= 0
    combined = by_band.unionByName(by_shingle).repartition("node").distinct()
    return store(
        combined.withColumn("seeks", F.col("seeks") & (is_band == use_bands)).drop(
            "size"
        )
    )


def _build_remaining_tiles(search_buckets: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each probing node with its bucket's members from other components.

    No comparisons are needed within the highest-weight component or among non-probing members. The
    larger of these two groups is split into inner blocks, which are never paired with each other.
    """
    components = search_buckets.groupBy(
        "bucket", F.xxhash64("component").alias("component")
    ).agg(F.expr("sum(weight) AS weight"), F.expr("sum(if(seeks, 0, weight)) AS idle"))
    inner_weight_sql = "greatest(max(weight), sum(idle))"
    unresolved_buckets = corpus.aggregate_by_key(
        components,
        "bucket",
        F.expr(
            "if(max(weight) > sum(idle), max(struct(weight, component)).component, NULL) core"
        ),
        F.expr(f"ceil({inner_weight_sql} / {block_size}) AS inner_blocks"),
        F.expr(
            f"ceil((sum(weight) - {inner_weight_sql}) / {block_size}) AS outer_blocks"
        ),
    ).filter("outer_blocks > 0")
    num_inner = F.col("inner_blocks")
    num_outer = F.col("outer_blocks")
    is_inner = F.expr("ifnull(xxhash64(component) = core, NOT seeks)")
    node_hash = F.xxhash64("node")
    block = F.when(is_inner, num_outer + F.pmod(node_hash, num_inner)).otherwise(
        F.pmod(node_hash, num_outer)
    )
    num_paired_blocks = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    return (
        search_buckets.join(unresolved_buckets, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "node",
            "component",
            "band",
            "block <= other AS left",
            "block >= other AS right",
        )
    )


def _candidates(
    docs: DataFrame,
    members: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each member's text and sketch, recomputed to avoid shuffling all sketches."""
    text = corpus.to_utf8(F.col("doc")[text_col]).alias("text")
    member_docs = join_to_docs(
        docs, members.select("node.*").distinct(), id_col, text_col
    )
    return map_batches(
        member_docs.select(
            *ROW_KEY_COLS, F.struct(*ROW_KEY_COLS).alias("node"), text
        ).dropDuplicates(ROW_KEY_COLS),
        partial(_sketch_batch, similarity=similarity),
        f"node {ROW_KEY_TYPE}, n_shingles long, registers binary, bands array<long>, text binary",
    )


def _cluster_documents(
    docs: DataFrame, id_col: str, text_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``ROW_KEY_COLS``, ``n_shingles`` and its component's ``first`` row key."""
    row_key = F.struct(*ROW_KEY_COLS)
    with work_tables(docs.sparkSession) as store:
        signatures = store(
            map_batches(
                corpus.select_keyed_texts(docs, id_col, text_col),
                partial(_sketch_batch, similarity=similarity),
                f"{ROW_KEY_SCHEMA}, digest binary, n_shingles long, bands array<long>",
            )
        )
        signature_aggs = (F.first(name).alias(name) for name in ("n_shingles", "bands"))
        non_empty = signatures.filter("n_shingles > 0")
        nodes = store(
            non_empty.groupBy("digest").agg(
                F.min(row_key).alias("node"), *signature_aggs
            )
        )
        members = _assign_buckets(nodes, store)
        candidates = store(_candidates(docs, members, id_col, text_col, similarity))

        pivot_components = connected_components(
            _links(_build_pivot_tiles(members), candidates, similarity)
        )
        non_pivots = store(
            _with_component(
                members.filter("node != pivot").drop("pivot"), pivot_components
            )
        )
        search_buckets = _build_search_buckets(
            non_pivots, candidates, similarity, store
        )
        tiles = _build_remaining_tiles(search_buckets, similarity.block_size)
        components = merge_components(
            pivot_components, _links(tiles, candidates, similarity)
        )

        labels = _with_component(nodes.select("digest", "node"), components)
        canonical_key = F.coalesce("component", row_key).alias("first")
        return stored(
            signatures.join(labels, "digest", "left").select(
                *ROW_KEY_COLS, "n_shingles", canonical_key
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
    shingle size forms a single shingle. Null or blank text has no shingles and matches nothing.
    Returns one row per input row: its ID, ``n_shingles``, ``component_id`` (the minimum ID in its
    group) and ``kept`` (whether the row has that ID).

    Texts are never truncated, and each needs a few dozen times its size in memory. Duplicate rows
    get the same result. A row with a null ID is kept only if all IDs in its group are null. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_id = corpus.get_doc_id(F.struct(*ROW_KEY_COLS))
    component_id = corpus.get_doc_id(F.col("first"))
    is_canonical = doc_id.eqNullSafe(component_id).alias("kept")
    groups = _cluster_documents(docs, id_col, text_col, similarity)
    return groups.select(
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``near_duplicate_groups`` group, with all its columns.

    Keeps the row with the minimum ID, breaking ties by text hash and then arbitrarily.
    """
    canonical_keys = (
        _cluster_documents(docs, id_col, text_col, similarity)
        .select("first.*")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLS).orderBy(*ROW_KEY_COLS)
    )
    canonical_docs = join_to_docs(docs, canonical_keys, id_col, text_col).withColumn(
        "copy", row_number
    )
    return canonical_docs.filter("copy = 1").select("doc.*")
