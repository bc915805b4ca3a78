"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into ``d + s`` blocks. Two fingerprints within Hamming distance ``d`` match on at least ``s``
blocks, so joining on every combination of ``s`` blocks makes each such pair a candidate, which is then verified by
Hamming distance (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). ``s`` grows with the corpus to
limit false-positive candidates. It does not affect the result.

Fingerprints are deduplicated before the join, and skewed buckets are split into tiles across tasks. Each task returns a
spanning forest of its verified edges rather than every pair. These forests overlap, since a matching pair shares many
blocks, so they are merged in bounded groups before the iterative connected components step.
"""

from collections.abc import Iterator
from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cabstand.llm.arrays import flatten_binary_array
from cabstand.llm.documents import (
    wrap_in_struct,
    doc_id,
    keep_first_per_group,
    text_or_empty,
)
from cabstand.llm.words import Words
from cabstand.llm.workers import distribute_package, make_arrow_udf
from cabstand.operators.components import connected_components
from cabstand.workspace import prepare_lookup_df, materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TILE_ROWS = 1024
EDGES_PER_MERGE = 500_000
# Shuffling one more copy of a fingerprint costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 128


def fingerprint(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of ``text`` as a signed long. A bit is 1 if set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return make_arrow_udf(
        spark, lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Empty texts get no special handling. Rows with a null id participate but never supply
    the component id; it is null if the component contains only such rows.
    """
    fingerprint_col = fingerprint(
        documents.sparkSession, text_or_empty(), shingle_words
    ).alias("fingerprint")
    members = _with_component(
        materialize(documents.select(doc_id(), fingerprint_col)), max_distance
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` component: the one with the smallest id.

    Null ids sort last, and ties are broken by text hash. If the selected row is duplicated, only one copy is kept.
    """
    key = struct(
        doc_id().isNull().alias("unnamed"),
        doc_id(),
        xxhash64(text_or_empty()).alias("text"),
    ).alias("key")
    fingerprint_col = fingerprint(
        documents.sparkSession, text_or_empty(), shingle_words
    ).alias("fingerprint")
    members = _with_component(
        materialize(documents.select(key, fingerprint_col)), max_distance
    )
    members = materialize(
        members.groupBy("component", "key").agg(F.count("*").alias("copies"))
    )
    components = members.groupBy("component").agg(
        F.min("key").alias("keeper"), F.sum("copies").alias("size")
    )
    keep_flags = members.join(
        materialize(components.filter("size > 1")), "component"
    ).selectExpr("key", "key = keeper AS stays", "copies")
    flagged = wrap_in_struct(documents, key).join(
        prepare_lookup_df(keep_flags.filter("NOT stays OR copies > 1")), "key", "left"
    )
    return (
        flagged.filter("stays IS NULL")
        .unionByName(keep_first_per_group(flagged.filter("stays"), ["key"]))
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    distribute_package(fingerprints.sparkSession)
    distinct, metrics = materialize_with_metrics(
        fingerprints.select("fingerprint").distinct(), count=F.count("*")
    )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(metrics["count"], max_distance)
        )
    )
    bucketed = distinct.withColumn("mask", explode(masks)).selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(F.count("*") / tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    # Salt skewed buckets into parts, with one tile per pair of parts. Other buckets have one part and so one tile.
    salted = (
        bucketed.join(prepare_lookup_df(skewed_buckets), "bucket", "left")
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
    )
    tiled = salted.filter("parts = 1 OR part != other").selectExpr(
        "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
        "fingerprint",
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _verify_tiles(batches, max_distance), "one long, other long"
        )
    )


def merge_spanning_forests(
    edges: DataFrame, links_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Reduce edge count and path length, preserving components. Edges are grouped by leaf to avoid skew from hubs."""

    def merge_group(group: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [group["one"].to_numpy(), group["other"].to_numpy()], return_inverse=True
        )
        return pa.table(
            _edges_to_roots(
                nodes, _union_trees(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            )
        )

    materialized, metrics = materialize_with_metrics(edges, count=F.count("*"))
    group_id = pmod(xxhash64("one"), lit(metrics["count"] // links_per_merge + 1))
    return (
        materialized.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(merge_group, edges.schema)
    )


def build_block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return one signed bit mask per combination of shared blocks, choosing the block count to minimize join cost."""

    def estimate_cost(num_shared: int) -> float:
        num_blocks = max_distance + num_shared
        expected_collisions = fingerprint_count / 2 ** (64 * num_shared / num_blocks)
        return comb(num_blocks, num_shared) * (
            _COMPARISONS_PER_COPY + expected_collisions / 2
        )

    num_shared = next(
        s
        for s in count(1)
        if max_distance + s == 64 or estimate_cost(s) <= estimate_cost(s + 1)
    )
    blocks = [
        sum(1 << bit for bit in bits.tolist())
        for bits in np.array_split(np.arange(64), max_distance + num_shared)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _with_component(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component``, the smallest fingerprint in each row's connected component."""
    edges = merge_spanning_forests(find_spanning_edges(df, max_distance))
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )
    return df.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    data, word_offsets = flatten_binary_array(words.values, suffix=b" ")
    shingle_starts = np.flatnonzero(
        (words.remaining >= shingle_words) | (words.before == 0)
    )
    end_offsets = (
        word_offsets[
            shingle_starts + np.minimum(words.remaining[shingle_starts], shingle_words)
        ]
        - 1
    )
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, memoryview(word_offsets[shingle_starts]), memoryview(end_offsets)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingle_starts)
    )

    has_words = words.counts > 0
    text_starts = np.searchsorted(shingle_starts, words.offsets[:-1][has_words])
    shingle_counts = np.diff(text_starts, append=len(shingle_starts)).astype(np.uint64)
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, text_starts)
        result[has_words] |= (2 * bit_counts > shingle_counts).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests for rows sorted by tile. Each batch's last tile is buffered, as it may span batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - rows - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_trees(roots, row_to_node[matches], row_to_node[matches + offset])
    return _edges_to_roots(nodes, roots)


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"one": nodes[is_child], "other": nodes[roots[is_child]]})


def _union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the node pairs. On input and output, ``roots`` maps each node to its tree's smallest node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
