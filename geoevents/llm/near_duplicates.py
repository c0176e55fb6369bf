"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *node*, and each node is assigned to index buckets.
2. Each node is compared with its *leader*, the node with the most copies in any of its buckets. Nodes that match
   the same leader form a cluster (``family``). This resolves most near duplicates with one comparison each.
3. Within each bucket, signatures from different clusters are compared. Close pairs are *candidate edges*, which
   connect clusters into *candidate components*.
4. Within each candidate component, close pairs from different clusters are verified on their full shingle sets.

No bucket is capped or skipped: large buckets are split into tiles. Every pair within the layout's maximum distance
is therefore either verified on its shingle sets or connected through verified edges.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    isnull,
    struct,
    to_json,
)

from geoevents.llm.batches import map_whole_groups
from geoevents.llm.documents import join_doc_attributes, doc_key, stored
from geoevents.llm.hamming import SignatureLayout
from geoevents.llm.minhash import shingles, minhash_sketch
from geoevents.llm.tiles import EDGE_SCHEMA, assign_tiles, find_spanning_edges
from geoevents.operators.components import connected_components, with_component
from geoevents.operators.joins import join_lookup
from geoevents.operators.ordering import top_n_per_group, with_monotonic_id
from geoevents.operators.projection import repartition_for_fanout
from geoevents.operators.scratch import materialize

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
BLOCK_NODES = 512

# When sizing blocks, a node contributes one unit of weight per this many shingles, rounded up.
_SHINGLES_PER_WEIGHT = 1024
_CHUNK_BYTES = 4 << 20


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    layout: SignatureLayout | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group near duplicates, adding ``n_shingles``, ``component_id`` (the group's minimum ``doc_id``) and ``kept``.

    Two documents share an edge if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``similarity``, and each connected component is a group. The default layout misses about 1 in 100,000 pairs
    exactly at the threshold, and far fewer above it. ``block_nodes`` does not affect the result.

    Text with no words never matches. Null IDs sort last, so ``component_id`` is null only if every ID in the group
    is null. ``kept`` is true for every row whose ID equals ``component_id``, including duplicates of that row.
    """
    groups = _groups(docs, similarity, width, layout, block_nodes)
    is_representative = col("doc_key.doc_id").eqNullSafe(col("keeper.doc_id"))
    attributes = groups.select(
        "doc_key",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )
    return join_doc_attributes(docs, attributes, "inner")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    layout: SignatureLayout | None = None,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the row with the lowest ID, unchanged, from each group found by :func:`group_near_duplicates`.

    Ties are broken by the text hash and then by the row's JSON representation.
    """
    groups = _groups(docs, similarity, width, layout, block_nodes)
    unique_docs = join_doc_attributes(
        docs,
        materialize(
            groups.filter("doc_key != keeper or repeats > 1").select("doc_key")
        ),
        "left_anti",
    )
    tied_docs = join_doc_attributes(
        docs,
        materialize(
            groups.filter("doc_key = keeper and repeats > 1").select("doc_key")
        ),
        "left_semi",
    )
    tied_structs = tied_docs.select(
        doc_key().alias("doc_key"), struct("*").alias("row")
    )
    return unique_docs.union(
        top_n_per_group(tied_structs, ["doc_key"], [to_json("row")], 1).select("row.*")
    )


@stored
def _groups(
    docs: DataFrame,
    similarity: float,
    width: int,
    layout: SignatureLayout | None,
    block_nodes: int,
) -> DataFrame:
    """Return the row count (``repeats``), ``n_shingles`` and group representative (``keeper``) per ``doc_key``."""
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and width at least 1"
        )
    layout = layout or SignatureLayout.for_similarity(similarity)
    texts = docs.select(doc_key().alias("doc_key"), "text")
    sketches = materialize(
        texts.select(
            "doc_key", minhash_sketch("text", width, layout).alias("s")
        ).select("doc_key", "s.*")
    )
    grouped_sketches = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_sketches = materialize(
        grouped_sketches.agg(
            _min_doc_key().alias("doc_key"), count("*").alias("copies")
        )
    )
    nodes = with_monotonic_id(
        distinct_sketches, [desc("copies"), "digest"]
    ).withColumnRenamed("serial", "node")

    edges = _find_verified_edges(
        nodes, texts, Fraction(str(similarity)), width, layout, block_nodes
    )
    node_components = materialize(
        with_component(nodes.drop("signature"), connected_components(edges), "node")
    )
    representatives = node_components.groupBy("component").agg(
        _min_doc_key().alias("keeper")
    )
    representative_by_digest = join_lookup(
        node_components, representatives, ["component"]
    ).select("digest", "keeper")
    doc_counts = sketches.groupBy("doc_key", "digest", "n_shingles").agg(
        count("*").alias("repeats")
    )
    return doc_counts.join(representative_by_digest, "digest", "left").select(
        "doc_key",
        "repeats",
        "n_shingles",
        coalesce("keeper", "doc_key").alias("keeper"),
    )


def _find_verified_edges(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Fraction,
    width: int,
    layout: SignatureLayout,
    block_nodes: int,
) -> DataFrame:
    """Return enough verified edges to connect the nodes of each near-duplicate group."""

    def find_tile_edges(tiles: DataFrame, *compare_cols: str) -> DataFrame:
        tile_nodes = tiles.join(
            candidate_features.select("node", *compare_cols), "node"
        )
        compare = partial(
            _compare_signatures,
            layout=layout,
            similarity=similarity if "shingles" in compare_cols else None,
        )
        return materialize(
            map_whole_groups(tile_nodes, "tile", compare, EDGE_SCHEMA, _CHUNK_BYTES)
        )

    bucketed_nodes = _find_candidate_buckets(nodes, layout)
    leaders = bucketed_nodes.groupBy("node").agg(F.min("leader").alias("leader"))
    candidate_nodes = materialize(
        nodes.join(leaders, "node").select(
            "doc_key", "node", "leader", "n_shingles", "signature"
        )
    )
    candidate_texts = texts.join(candidate_nodes, "doc_key").drop("doc_key").distinct()
    candidate_features = materialize(
        candidate_texts.withColumn("shingles", shingles("text", width)).drop("text")
    )

    leader_pairs = candidate_nodes.filter("node != leader").selectExpr(
        "node as tile", "explode(array(node, leader)) as node"
    )
    leader_edges = find_tile_edges(
        leader_pairs.selectExpr("*", "0 as side", "xxhash64(tile, node) as family"),
        "signature",
        "shingles",
    )
    verified_leaders = leader_edges.selectExpr(
        "greatest(source, target) as node", "least(source, target) as family"
    )
    clusters = candidate_nodes.join(verified_leaders, "node", "left").selectExpr(
        "node", "n_shingles", "nvl(family, node) as family"
    )

    bucket_members = bucketed_nodes.join(clusters, "node").selectExpr(
        "bucket as group", "node", "family", "1 as weight"
    )
    candidate_edges = find_tile_edges(
        assign_tiles(materialize(bucket_members), block_nodes), "signature"
    )
    candidate_components = connected_components(
        leader_edges.union(candidate_edges)
    ).withColumnRenamed("component", "group")
    weight = ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT)
    component_members = materialize(
        candidate_components.join(clusters, "node").withColumn("weight", weight)
    )
    return leader_edges.union(
        find_tile_edges(
            assign_tiles(component_members, block_nodes), "signature", "shingles"
        )
    )


def _find_candidate_buckets(nodes: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` (the bucket's lowest node ID) for buckets with multiple nodes."""
    bucketed_nodes = layout.buckets(
        repartition_for_fanout(nodes.select("node", "signature"), "node")
    )
    bucket_bounds = bucketed_nodes.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = materialize(bucket_bounds.filter("leader != last").drop("last"))
    # Force a sort-merge join: Spark's size estimate ignores the bucket fan-out and could trigger a broadcast.
    return materialize(bucketed_nodes.hint("merge").join(shared_buckets, "bucket"))


def _compare_signatures(
    tiles: pa.RecordBatch, layout: SignatureLayout, similarity: Fraction | None
) -> pa.RecordBatch:
    """Find edges between close signatures, also checking exact Jaccard similarity if ``similarity`` is given."""
    signatures = tiles["signature"].flatten().to_numpy().reshape(-1, layout.chunks)

    def is_within_max_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            layout.distances(signatures[left], signatures[right]) <= layout.max_distance
        )

    if similarity is None:
        return find_spanning_edges(tiles, is_within_max_distance)
    shingle_sets = tiles["shingles"].to_numpy(zero_copy_only=False)

    def meets_jaccard_threshold(left: int, right: int) -> bool:
        overlap = len(
            np.intersect1d(shingle_sets[left], shingle_sets[right], assume_unique=True)
        )
        return (
            overlap * similarity.denominator
            >= (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            * similarity.numerator
        )

    return find_spanning_edges(tiles, is_within_max_distance, meets_jaccard_threshold)


def _min_doc_key() -> Column:
    return F.min(struct(isnull("doc_key.doc_id").alias("unnamed"), "doc_key"))[
        "doc_key"
    ]
