"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are deduplicated first. The members of each LSH bucket are
then compared with its leader (the most central member), which connects a group of duplicates in
linear time. Members that remain in different components are compared pairwise, so no bucket is
truncated and no edge is lost. Hot buckets, caused by pages that share a template, are first pruned
using each document's unique shingle count.
The comparisons run in the bounded tiles of :mod:`sortyard.llm.minhash_tiles`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.llm import minhash
from sortyard.llm.arrays import to_binary
from sortyard.llm.batches import derive_struct_column
from sortyard.llm.columns import document_id, sanitized_text
from sortyard.llm.minhash import SIGNATURE_DTYPE, SimilarityTest
from sortyard.llm.minhash_tiles import ANY_BAND, verified_links
from sortyard.operators.components import connected_components
from sortyard.operators.skew import broadcast_if_small, lookup_join, salted_join
from sortyard.operators.staging import Measured, stage

# Approximate number of shingles per block. Each document counts as at least _LEAST_WEIGHT.
BLOCK_WEIGHT = 1 << 20
_LEAST_WEIGHT = 1 << 11

# A bucket is hot if the documents outside its largest component fill more blocks than this.
_CROWDED_BLOCKS = 4

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature binary"


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Every edge is verified on the full sets; a pair exactly at the threshold is
    missed with a probability of about ``miss_probability``. A component's id is its minimum
    ``doc_id``, and that document is the one kept.

    Texts with no words never match. Neither do rows with a null id, which get a null component and
    are kept. Rows that share an id are treated as one document with the edges of all their texts.
    Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")
    test = SimilarityTest.of(threshold, miss_probability)
    texts = docs.select(document_id(), sanitized_text().alias("text"))
    sketch = derive_struct_column(
        partial(_compute_sketches, shingle_words=shingle_words),
        _SKETCH_SCHEMA,
        F.col("text"),
    )
    sketches = stage(texts.select("doc_id", sketch)).rows
    distinct_sets, duplicate_edges = _deduplicate_shingle_sets(sketches)
    members, doc_centrality = _with_leaders(
        stage(_find_shared_buckets(distinct_sets, test)).rows
    )
    candidates = _load_candidates(doc_centrality, distinct_sets, texts)
    verify = partial(
        verified_links, candidates=candidates, test=test, shingle_words=shingle_words
    )

    leader_components = connected_components(verify(_build_leader_tiles(members)))
    followers = _with_component(
        members.where("n_members > 2 AND doc_id != leader"), leader_components
    )
    unresolved_buckets = _find_unresolved_buckets(followers)
    if (unresolved_buckets.metrics["most_blocks"] or 0) > _CROWDED_BLOCKS:
        followers = _prune_hot_buckets(
            followers, unresolved_buckets.rows, candidates, test, shingle_words
        )
        unresolved_buckets = _find_unresolved_buckets(followers)
    remaining_edges = verify(
        _build_unresolved_tiles(followers, unresolved_buckets.rows)
    )
    labels = connected_components(
        remaining_edges.union(leader_components.rows).union(duplicate_edges)
    )
    labelled_docs = _with_component(sketches.select("doc_id", "n_shingles"), labels)
    return labelled_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group of :func:`find_near_duplicate_groups`.

    If several rows share the kept id, only one is retained. All rows with a null id are retained.
    """
    groups = find_near_duplicate_groups(
        docs, threshold, shingle_words, miss_probability
    )
    id_counts = groups.where("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicate_ids = stage(
        id_counts.where("count > 1 OR NOT kept"), any_kept=F.bool_or("kept")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    if duplicate_ids.metrics["any_kept"]:
        repeated_id_rows = rows.join(
            broadcast_if_small(duplicate_ids.where("kept")), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.groupBy("doc_id").agg(
                F.min_by("row", F.xxhash64("row.text"))
            )
        )
    return deduplicated.select("row.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = stage(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
    ).rows
    representatives = distinct_sets.where("n_copies > 1").selectExpr(
        "fingerprint", "doc_id AS b"
    )
    duplicate_edges = salted_join(
        valid_sketches.selectExpr("fingerprint", "doc_id AS a"),
        representatives,
        ["fingerprint"],
    )
    return distinct_sets, duplicate_edges.select("a", "b")


def _find_shared_buckets(distinct_sets: DataFrame, test: SimilarityTest) -> DataFrame:
    """Return the members of every LSH bucket that has more than one member."""
    band_bytes = test.band_hashes * SIGNATURE_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(test.n_bands)
    ]
    members = distinct_sets.select(
        "doc_id",
        "n_shingles",
        F.greatest("n_shingles", F.lit(_LEAST_WEIGHT)).alias("weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"), _n_blocks(F.sum("weight")).alias("n_blocks")
    )
    return salted_join(
        members, stage(bucket_sizes.where("n_members > 1")).rows, ["bucket"]
    )


def _with_leaders(members: DataFrame) -> tuple[DataFrame, Measured]:
    """Return ``members`` with each bucket's ``leader``, and one centrality row per document.

    The leader is the member with the highest centrality (``company``), the total size of all its
    buckets. Among an original and its edited copies this selects the original, which may be the
    only document that matches all the others.
    """
    doc_centrality = stage(
        members.groupBy("doc_id").agg(F.sum("n_members").alias("company"))
    )
    leaders = (
        members.join(broadcast_if_small(doc_centrality), "doc_id")
        .groupBy("bucket")
        .agg(F.expr("min_by(doc_id, struct(-company, doc_id)) AS leader"))
    )
    return (
        stage(salted_join(members, stage(leaders).rows, ["bucket"])).rows,
        doc_centrality,
    )


def _load_candidates(
    doc_centrality: Measured, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Load the signature and text of each document that shares a bucket, in one corpus scan."""
    candidate_ids = broadcast_if_small(doc_centrality.select("doc_id"))
    signatures = distinct_sets.select("doc_id", "signature").join(
        candidate_ids, "doc_id", "semi"
    )
    return stage(
        texts.join(candidate_ids, "doc_id", "semi")
        .join(signatures, "doc_id")
        .distinct()
    ).rows


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare one leader with a block of its followers from any bucket."""
    followers = (
        members.where("doc_id != leader")
        .groupBy("leader", "doc_id")
        .agg(F.max("n_blocks").alias("n_blocks"))
    )
    return followers.select(
        F.xxhash64("leader", _assign_block(F.col("n_blocks"))).alias("tile"),
        F.lit(ANY_BAND).alias("band"),
        F.expr(
            "stack(2, leader, leader, true, false, doc_id, doc_id, false, true)"
            " AS (doc_id, component_id, is_left, is_right)"
        ),
    ).distinct()


def _find_unresolved_buckets(followers: DataFrame) -> Measured:
    """Return the buckets that contain multiple components, with their block counts.

    In a large bucket, the ``main`` component (the largest by weight) gets dedicated blocks.
    """
    total_weight = F.sum("weight")
    largest_component = F.max(F.struct("weight", "component_id"))
    main_component = F.when(total_weight > BLOCK_WEIGHT, largest_component)
    main_weight = F.coalesce(main_component["weight"], F.lit(0))
    return stage(
        followers.groupBy("bucket", "component_id")
        .agg(total_weight.alias("weight"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_components"),
            main_component["component_id"].alias("main"),
            _n_blocks(main_weight).alias("n_main"),
            _n_blocks(total_weight - main_weight).alias("n_other"),
        )
        .where("n_components > 1"),
        most_blocks=F.max("n_other"),
    )


def _prune_hot_buckets(
    followers: DataFrame,
    unresolved_buckets: DataFrame,
    candidates: DataFrame,
    test: SimilarityTest,
    shingle_words: int,
) -> DataFrame:
    """Return the followers in ``unresolved_buckets``, except hot-bucket members that cannot match.

    A shingle that is unique to one of the hot-bucket documents counts toward every union with that
    document but toward no intersection. Counting these shingles gives an upper bound on Jaccard
    similarity without a pairwise comparison.
    """
    bucket_flags = unresolved_buckets.select(
        "bucket", (F.col("n_other") > _CROWDED_BLOCKS).alias("is_crowded")
    )
    unresolved_members = stage(salted_join(followers, bucket_flags, ["bucket"])).rows
    hot_members = unresolved_members.where("is_crowded")
    texts = candidates.join(hot_members.select("doc_id").distinct(), "doc_id", "semi")
    unique_counts = _count_unique_shingles(texts, shingle_words)
    with_counts = stage(
        hot_members.join(unique_counts, "doc_id", "left").fillna(0, "n_own")
    ).rows
    min_counts = stage(
        with_counts.groupBy("bucket").agg(F.min("n_own").alias("fewest_own"))
    ).rows
    n_shingles = F.col("n_shingles")
    viable_members = salted_join(with_counts, min_counts, ["bucket"]).where(
        test.confirms(n_shingles - F.col("n_own"), n_shingles + F.col("fewest_own"))
    )
    parts = (
        df.select(*followers.columns)
        for df in (viable_members, unresolved_members.where("!is_crowded"))
    )
    return stage(DataFrame.union(*parts)).rows


def _count_unique_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each row, and return the minimum per ``doc_id`` as ``n_own``."""

    def compute_shingles(text_array: pa.Array) -> dict:
        return {"shingles": minhash.compute_shingle_lists(text_array, shingle_words)}

    shingles_col = derive_struct_column(
        compute_shingles, "shingles array<bigint>", F.col("text")
    )
    # Append each text's hash as a sentinel shingle, so every text keeps at least one row.
    return (
        texts.select(
            "doc_id",
            F.xxhash64("doc_id", "signature", "text").alias("holder"),
            shingles_col,
        )
        .selectExpr(
            "doc_id", "holder", "explode(array_append(shingles, holder)) AS shingle"
        )
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "holder")),
            F.count("*").alias("n")
        )
        .where("n = 1")
        .groupBy("doc_id", "holder")
        .count()
        .groupBy("doc_id")
        .agg((F.min("count") - 1).alias("n_own"))
    )


def _build_unresolved_tiles(
    followers: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Build a tile for every pair of blocks in a bucket, except pairs within its main component."""
    n_main = F.col("n_main")
    n_other = F.col("n_other")
    in_main = F.col("component_id").eqNullSafe(F.col("main"))
    n_partners = F.when(in_main, n_other).otherwise(n_other + n_main)
    block_pairs = salted_join(followers, unresolved_buckets, ["bucket"]).select(
        "*",
        F.when(in_main, n_other + _assign_block(n_main))
        .otherwise(_assign_block(n_other))
        .alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    return block_pairs.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "band",
        "doc_id",
        "component_id",
        "block <= partner AS is_left",
        "block >= partner AS is_right",
    )


def _with_component(rows: DataFrame, labels: Measured) -> DataFrame:
    component_lookup = labels.select(
        F.col("node").alias("doc_id"), F.col("label").alias("component_id")
    )
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(rows, component_lookup, ["doc_id"]).withColumn(
        "component_id", component_id
    )


def _n_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_WEIGHT)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(n_blocks, F.lit(1)))


def _compute_sketches(texts: pa.Array, shingle_words: int) -> dict:
    shingles, bounds = minhash.compute_shingle_sets(texts, shingle_words)
    return {
        "n_shingles": np.diff(bounds),
        "fingerprint": to_binary(minhash.compute_fingerprints(shingles, bounds)),
        "signature": to_binary(minhash.compute_signatures(shingles, bounds)),
    }
