"""Group near-duplicate embeddings using an inverted index with product quantisation (IVF-PQ).

Exact duplicates are removed first. Each distinct vector is stored in one inverted list and probes
its nearest lists as a query. Lists are searched in *tiles*, each pairing a bounded block of members
with a bounded block of queries, so a skewed list is spread over many tasks. Lookup-table distances
select candidates, and exact cosine similarity verifies them. Pairs are only materialised inside a
tile's task, which emits a link count and one edge per linked vector.

A large cluster of near-duplicates pulls a list's centroid towards it. Vectors within half the
threshold angle of their centroid form the list's *core*. They are all guaranteed to be linked to
each other, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.llm.arrays import from_binary, to_binary
from sortyard.llm.batches import iter_group_batches, iter_key_runs
from sortyard.llm.columns import uniform
from sortyard.llm.quantiser import Quantiser, cosine_to_euclidean, l2_normalize
from sortyard.operators.components import union_edges, connected_components
from sortyard.operators.skew import lookup_join, salted_join
from sortyard.operators.staging import Measured, stage

BLOCK_MEMBERS = 4096
BLOCK_QUERIES = 8192

_SAMPLED_PER_LIST = 32
_LEAST_SAMPLE = 8192
_PAIRS_AT_ONCE = 1 << 19

# Tolerance for single-precision rounding error in dot products and squared distances.
_ROUNDING = 1e-4

_FINGERPRINT = ("first_hash", "second_hash")
_CODED_SCHEMA = "probes array<int>, codes binary, error float, in_core boolean"
_FOUND_SCHEMA = "number bigint, n_links bigint, node bigint, root bigint"


def find_similar_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    max_sample: int = 65_536,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the index retrieves them as a candidate pair and the double-precision
    cosine similarity of their ``embedding`` is at least ``threshold``. Enough lists are probed to
    reach roughly ``recall`` for pairs at the threshold; recall is higher for more similar pairs.
    Each connected component is identified by its minimum ``vec_id``, which is the one kept.

    The index is trained on at most ``max_sample`` vectors but contains all of them. The number of
    lists is the square root of the vector count, capped at ``max_sample // 32``, so increase
    ``max_sample`` for billions of rows.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. A row with a null id has no
    links and no component, and is kept. Duplicate rows count as links, and rows with the same id
    belong to the same component. Other columns are ignored. Empty input gives an empty result.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1 and max_sample > 0):
        raise ValueError(
            "threshold must be a cosine, recall a share and max_sample positive"
        )
    hashed_df = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.when(
            F.col("vec_id").isNotNull() & _is_valid_embedding(), F.col("embedding")
        ).alias("embedding"),
    ).withColumns({name: F.xxhash64(F.lit(name), "embedding") for name in _FINGERPRINT})
    valid_df = hashed_df.where("embedding IS NOT NULL")
    distinct = stage(
        valid_df.groupBy(*_FINGERPRINT, "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("n_copies"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    quantiser = _fit_quantiser(distinct, threshold, recall, max_sample)
    search = partial(_search_tiles, quantiser=quantiser, threshold=threshold)
    index = _build_index(distinct.rows, quantiser, threshold)
    matches = stage(
        _build_tiles(index)
        .mapInArrow(search, _FOUND_SCHEMA)
        .union(_build_core_links(index))
    ).rows

    neighbour_counts = matches.groupBy("number").agg(
        F.sum("n_links").alias("n_further")
    )
    link_counts = distinct.rows.join(neighbour_counts, "number", "left").selectExpr(
        *_FINGERPRINT, "node", "n_copies - 1 + coalesce(n_further, 0) AS n_links"
    )
    annotated_df = stage(
        salted_join(
            hashed_df.drop("embedding"),
            link_counts.where("n_links > 0"),
            _FINGERPRINT,
            "left",
        )
    ).rows
    edges = matches.selectExpr("node AS a", "root AS b").union(
        annotated_df.select("vec_id", "node")
    )
    labels = connected_components(edges).select(F.col("node").alias("vec_id"), "label")
    return lookup_join(annotated_df, labels, ["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(label, vec_id) AS component_id",
        "coalesce(label = vec_id, true) AS kept",
    )


def _is_valid_embedding() -> Column:
    """Check that ``embedding`` is non-zero and has no null or non-finite elements.

    Spark orders NaN above infinity, so the minimum and maximum reveal any non-finite element.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_null = F.array_contains("embedding", math.inf).isNull()
    return (max_abs > 0) & (max_abs < math.inf) & ~has_null


def _fit_quantiser(
    distinct: Measured, threshold: float, recall: float, max_sample: int
) -> Quantiser:
    """Fit the quantiser on a hash-based sample, filtered to its most common vector dimension."""
    n_lists = max(1, min(math.isqrt(distinct.n_rows), max_sample // _SAMPLED_PER_LIST))
    sample_size = min(max_sample, max(_LEAST_SAMPLE, n_lists * _SAMPLED_PER_LIST))
    sample_key = uniform(*_FINGERPRINT)
    oversampled_df = distinct.rows.where(
        sample_key * distinct.n_rows < sample_size + _LEAST_SAMPLE
    )
    sample = (
        oversampled_df.orderBy(sample_key)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return Quantiser.fit(np.ones((1, 1)), n_lists, threshold, recall)
    dimensions = pc.list_value_length(sample)
    training_vectors = sample.filter(
        pc.equal(dimensions, pc.mode(dimensions)[0]["mode"])
    ).combine_chunks()
    return Quantiser.fit(_to_unit_vectors(training_vectors), n_lists, threshold, recall)


def _build_index(
    distinct_df: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Add each vector's assigned inverted list (``home``) and the ``_CODED_SCHEMA`` columns."""

    @F.arrow_udf(_CODED_SCHEMA)
    def encode(embeddings: pa.Array) -> pa.Array:
        dimension_runs = iter_key_runs(embeddings.value_lengths().to_numpy())
        return pa.concat_arrays(
            [
                _encode_embeddings(embeddings[run], quantiser, threshold)
                for run in dimension_runs
            ]
        )

    encoded_df = distinct_df.drop(*_FINGERPRINT).select(
        "*", F.inline(F.array(encode("embedding")))
    )
    return stage(encoded_df.withColumn("home", F.col("probes")[0])).rows


def _build_core_links(index: DataFrame) -> DataFrame:
    """Compute the link counts and edges within each core by aggregation instead of search."""
    members = index.where("in_core").selectExpr(
        "home", "size(embedding) AS length", "number", "node", "n_copies"
    )
    cores = members.groupBy("home", "length").agg(
        F.sum("n_copies").alias("n_rows"), F.min("node").alias("root")
    )
    return lookup_join(members, stage(cores), ["home", "length"]).selectExpr(
        "number", "n_rows - n_copies", "node", "root"
    )


def _build_tiles(index: DataFrame) -> DataFrame:
    """Replicate each vector to every tile where it is a member or a query, and sort by tile.

    A vector is hashed to one block on its own side and paired with every block on the other side.
    Core blocks are numbered down from -1 and are never paired with each other.
    """
    members = index.withColumns({"list_no": F.col("home"), "is_member": F.lit(True)})
    queries = (
        index.withColumn("list_no", F.explode("probes"))
        .withColumns(
            {"is_member": F.lit(False), "in_core": F.expr("in_core AND list_no = home")}
        )
        .drop("probes", "codes", "error")
    )
    entries = members.unionByName(queries, allowMissingColumns=True)
    is_member = F.col("is_member")
    in_core = F.col("in_core")

    def count_blocks(side_filter: Column, block_size: int) -> Column:
        n_core, n_other = (
            F.ceil(F.count_if(side_filter & condition) / block_size)
            for condition in (in_core, ~in_core)
        )
        return F.struct(
            n_core.alias("core"), F.greatest(n_other, F.lit(1)).alias("other")
        )

    def explode_block_ids(is_own_side: Column, n_blocks: Column) -> Column:
        bucket = F.pmod(
            F.xxhash64("number"),
            F.when(in_core, n_blocks["core"]).otherwise(n_blocks["other"]),
        )
        own_block = F.array(F.when(in_core, -1 - bucket).otherwise(bucket))
        opposite_blocks = F.sequence(
            F.when(in_core, 0).otherwise(-n_blocks["core"]), n_blocks["other"] - 1
        )
        return F.explode(F.when(is_own_side, own_block).otherwise(opposite_blocks))

    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    block_counts = entries.groupBy("list_no").agg(
        count_blocks(is_member, BLOCK_MEMBERS).alias("n_member_blocks"),
        count_blocks(~is_member, BLOCK_QUERIES).alias("n_query_blocks"),
    )
    tile_key = F.xxhash64("list_no", F.size("embedding"), "member_block", "query_block")
    return (
        entries.join(F.broadcast(block_counts), "list_no")
        .withColumn(
            "member_block", explode_block_ids(is_member, F.col("n_member_blocks"))
        )
        .withColumn(
            "query_block", explode_block_ids(~is_member, F.col("n_query_blocks"))
        )
        .select(*entries.columns, tile_key.alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return l2_normalize(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _encode_embeddings(
    embeddings: pa.Array, quantiser: Quantiser, threshold: float
) -> pa.Array:
    points = quantiser.project(_to_unit_vectors(embeddings))
    probes = quantiser.probes(points)
    codes, errors = quantiser.encode(points, probes[:, 0])
    probe_lists = pa.ListArray.from_arrays(
        np.arange(len(probes) + 1) * probes.shape[1], probes.ravel()
    )
    centroids = quantiser.centres[probes[:, 0]]
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    min_dot_product = half_angle_cosine * np.linalg.norm(centroids, axis=1) + _ROUNDING
    in_core = (points * centroids).sum(axis=1) > min_dot_product
    columns = {
        "probes": probe_lists,
        "codes": to_binary(codes),
        "error": errors,
        "in_core": in_core,
    }
    return pa.record_batch(columns).to_struct_array()


def _search_tiles(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in iter_group_batches(batches, "tile"):
        n_copies = np.asarray(tile["n_copies"])
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for members, queries in _iter_linked_pairs(tile, quantiser, threshold):
            np.add.at(n_links, members, n_copies[queries])
            np.add.at(n_links, queries, n_copies[members])
            roots = union_edges(roots, members, queries)
        if n_links.any():
            columns = [tile["number"], n_links, tile["node"], tile["node"].take(roots)]
            names = ["number", "n_links", "node", "root"]
            yield pa.record_batch(columns, names=names).filter(n_links > 0)


def _iter_linked_pairs(
    tile: pa.RecordBatch, quantiser: Quantiser, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the linked member-query pairs in ``tile``.

    The search radius is widened by each member's quantisation error, so the lookup-table filter
    has no false negatives. If two vectors retrieve each other, the pair is only counted for the
    query with the lower ``number``.
    """
    is_member = np.asarray(tile["is_member"])
    members = np.flatnonzero(is_member)
    all_queries = np.flatnonzero(~is_member)
    if not len(members):
        return
    unit_vectors = _to_unit_vectors(tile["embedding"])
    vector_ids = np.asarray(tile["number"])
    assigned_lists = np.asarray(tile["home"].fill_null(-1))
    list_no = tile["list_no"][0].as_py()
    member_rows = tile.select(["codes", "probes", "error"]).take(members)
    codes = from_binary(member_rows["codes"])[0].reshape(len(members), -1)
    probes = member_rows["probes"].flatten().to_numpy().reshape(len(members), -1)
    squared_radii = (
        cosine_to_euclidean(threshold) + np.asarray(member_rows["error"])[:, None]
    ) ** 2 + _ROUNDING
    n_batches = 1 + len(members) * len(all_queries) // _PAIRS_AT_ONCE
    for queries in np.array_split(all_queries, n_batches):
        points = quantiser.project(unit_vectors[queries])
        is_candidate = (
            quantiser.squared_distances(codes, list_no, points) <= squared_radii
        )
        is_candidate &= vector_ids[members, None] != vector_ids[queries]
        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        left = members[member_mask]
        right = queries[query_mask]
        is_reciprocal = (probes[member_mask, :, None] == assigned_lists[right]).any(
            axis=1
        )
        is_canonical = (vector_ids[right] < vector_ids[left, None]) | ~is_reciprocal
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        i, j = np.nonzero(
            is_candidate[member_mask][:, query_mask] & is_canonical & is_similar
        )
        yield left[i], right[j]
