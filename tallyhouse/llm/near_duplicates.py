"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Locality-sensitive hashing (LSH) puts similar documents in the same bucket, and every edge is
verified against the full shingle sets. The connected components match those of an all-pairs
comparison in every bucket, but a bucket's pairs are never materialized, regardless of its size:

1. Documents with identical sets are linked to the one with the smallest id, which represents them
   in the remaining steps.
2. Each bucket member is compared with the bucket's most central member. This connects a cluster
   of near duplicates in time linear in its size.
3. In buckets that still span several components, members are pruned if they share too few shingles
   with all other components combined to reach the threshold. This clears boilerplate buckets.
4. Remaining members outside a bucket's largest component are compared with all remaining members,
   in bounded-size tiles distributed across the cluster. Tiles emit only verified edges.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array, flatten_lists
from tallyhouse.llm.batches import apply_kernel, sanitize_text
from tallyhouse.llm.id_sets import filter_by_id
from tallyhouse.llm.minhash import Banding, intersection_sizes, shingle_sets
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, materialize_and_count

# Approximate document and shingle limits for one side of a tile, whichever is reached first.
TILE_DOCUMENTS = 128
TILE_SHINGLES = 2**19


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents share an edge if their Jaccard similarity is at least ``min_percent``. Each
    connected component is identified by its smallest id, which is the document kept. A pair exactly
    at the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.

    A null, empty or blank text has no shingles and no edges. Long texts are not truncated.
    Rows with the same id form one document with the edges of all its texts. A row with a null id
    is never compared and is kept, with a null component. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if not (0 < min_percent <= 100 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "Needs 0 < min_percent <= 100, 0 < miss_rate < 1 and shingle_words > 0"
        )
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    banding = Banding.for_similarity(min_percent / 100, miss_rate)
    sketches = materialize(_compute_sketches(texts, shingle_words, banding))

    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    agg_exprs = F.min("doc_id").alias("node"), any_value("buckets").alias("buckets")
    representatives = materialize(eligible.groupBy("digest").agg(*agg_exprs))
    exact_edges = eligible.join(representatives, "digest").select("doc_id", "node")

    members = materialize(_find_candidate_buckets(representatives))
    sets = materialize(
        _compute_shingle_sets(
            filter_by_id(texts, members.select("node")), shingle_words
        )
    )
    components = materialize(
        connected_components(
            exact_edges.union(_find_edges_to_centres(members, sets, min_percent))
        )
    )
    merges = connected_components(
        _find_cross_component_edges(members, components, sets, min_percent)
    )

    component_ids = _assign_component_ids(components, merges).withColumnRenamed(
        "node", "doc_id"
    )
    component = coalesce("component_id", "doc_id")
    return sketches.join(component_ids, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    labelled = materialize(find_near_duplicates(documents, shingle_words, min_percent))
    kept_id_counts = materialize(labelled.filter("kept").groupBy("doc_id").count())
    unique_id_docs = filter_by_id(
        documents, kept_id_counts.filter("count = 1").select("doc_id")
    )
    ambiguous_ids = kept_id_counts.filter("count > 1 OR doc_id IS NULL")
    if ambiguous_ids.isEmpty():
        return unique_id_docs
    ambiguous_id_docs = documents.join(
        ambiguous_ids, documents.doc_id.eqNullSafe(ambiguous_ids.doc_id), "left_semi"
    )
    return unique_id_docs.union(ambiguous_id_docs.dropDuplicates(["doc_id", "text"]))


def _meets_jaccard_threshold(overlap, size_a, size_b, min_percent: int):
    """Check Jaccard similarity from intersection and set sizes, given as Columns or arrays."""
    return 100 * overlap >= min_percent * (size_a + size_b - overlap)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    def kernel(batch: pa.Array) -> dict:
        shingles, offsets = sets = shingle_sets(batch, shingle_words)
        buckets = banding.buckets(sets).ravel()
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "buckets": to_list_array(buckets, np.arange(len(offsets)) * banding.bands),
        }

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return apply_kernel(texts, sanitize_text(), kernel, schema).drop("text")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def kernel(batch: pa.Array) -> dict:
        shingles, offsets = shingle_sets(batch, shingle_words)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    sets = apply_kernel(
        texts.distinct(), sanitize_text(), kernel, "size bigint, shingles array<bigint>"
    )
    return sets.select(col("doc_id").alias("node"), "size", "shingles")


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with the bucket size as ``crowd``."""
    members = representatives.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return members.join(materialize(bucket_sizes), "bucket")


def _find_edges_to_centres(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    # The least edited copy of a text has the most bucket collisions with the other copies.
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    centres = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(max_by("node", struct("company", "node")).alias("centre"))
    )
    pairs = (
        lookup_join(members, centres, "bucket")
        .filter("node != centre")
        .select("node", "centre")
    )
    overlap = size(array_intersect("shingles", "centre_shingles")).cast("bigint")
    return (
        pairs.distinct()
        .join(sets, "node")
        .join(sets.toDF("centre", "centre_size", "centre_shingles"), "centre")
        .filter(
            _meets_jaccard_threshold(
                overlap, col("size"), col("centre_size"), min_percent
            )
        )
        .select("node", "centre")
    )


def _find_cross_component_edges(
    members: DataFrame, components: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Find pairs of components that are connected within a bucket, but not through its centre."""
    members = (
        members.filter("crowd > 2")
        .join(components, "node", "left")
        .select("bucket", "node", coalesce("component", "node").alias("component"))
    )
    members, num_unresolved = materialize_and_count(
        _filter_multi_component_keys(members, "bucket")
    )
    if not num_unresolved:
        return members.select("node", "component")
    candidates = materialize(_prune_candidates(members, sets, min_percent))

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile, min_percent)

    tiles = (
        _assign_tiles(candidates).join(sets, "node").groupBy("bucket", "row", "column")
    )
    return tiles.applyInArrow(verify_tile, "a bigint, b bigint")


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one ``component``."""
    spans_components = (F.min("component") != F.max("component")).alias("spans")
    return lookup_join(
        df, df.groupBy(key).agg(spans_components).filter("spans"), key, "left_semi"
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the members whose upper bound on Jaccard similarity meets the threshold.

    The bound assumes that the bucket's smallest set contains every shingle that the member shares
    with other components.
    """
    nodes = members.select("node", "component").distinct().join(sets, "node")
    shingles = nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node")
        .agg(count("*").alias("shared"), F.min("size").alias("size"))
        .filter(100 * col("shared") >= min_percent * col("size"))
    )
    candidates = materialize(members.distinct().join(shared_counts, "node"))
    min_sizes = candidates.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return lookup_join(candidates, min_sizes, "bucket").filter(
        _meets_jaccard_threshold(
            col("shared"), col("size"), col("smallest"), min_percent
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each bucket's comparisons into a grid of tiles.

    Members outside the largest component are hashed to rows, and all members to columns.
    """
    load = greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(load).alias("load"), bit_xor(xxhash64("node")).alias("roll")
    )
    grids = component_stats.groupBy("bucket").agg(
        max_by("component", "load").alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("rows"),
        ceil(F.sum("load")).alias("columns"),
        bit_xor("roll").alias("roll"),
    )
    # The same documents often form a bucket in many bands, so deduplicate buckets by their
    # membership fingerprint ("roll") to compare them only once.
    with_grid = members.join(
        materialize(grids.filter("rows > 0").dropDuplicates(["roll"])), "bucket"
    )

    def hash_along(axis: str) -> Column:
        return pmod(xxhash64("node"), col(f"{axis}s")).alias(axis)

    def replicate_along(axis: str) -> Column:
        return explode(sequence(lit(0), col(f"{axis}s") - 1)).alias(axis)

    member_cols = ["bucket", "node", "component"]
    left = with_grid.filter("component != largest").select(
        *member_cols, hash_along("row"), replicate_along("column")
    )
    right = with_grid.select(*member_cols, replicate_along("row"), hash_along("column"))
    return left.withColumn("side", lit(0)).union(right.withColumn("side", lit(1)))


def _verify_tile_pairs(tile: pa.Table, min_percent: int) -> pa.Table:
    """Find a tile's similar pairs and reduce them to one edge per component, keeping connectivity."""
    sides = [tile.filter(tile["side"].to_numpy() == side) for side in (0, 1)]
    overlap = intersection_sizes(
        *(flatten_lists(side["shingles"].combine_chunks()) for side in sides)
    )
    left_size, right_size = (side["size"].to_numpy() for side in sides)
    pairs = np.nonzero(
        _meets_jaccard_threshold(overlap, left_size[:, None], right_size, min_percent)
    )
    edges = np.stack(
        [side["component"].to_numpy()[rows] for side, rows in zip(sides, pairs)]
    )
    components, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    labels = np.arange(len(components))
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, edges, labels[edges[::-1]])
    return pa.table({"a": components, "b": components[labels]})


def _assign_component_ids(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the component merges and return the ``component_id`` of each connected ``node``."""
    merged = components.join(merges.toDF("component", "merged"), "component", "left")
    merged = merged.select("node", coalesce("merged", "component").alias("component"))
    nodes = materialize(merged.union(merges).distinct())
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(nodes, min_ids, "component").select("node", "component_id")
