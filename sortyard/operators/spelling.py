"""Exact edit-distance matching without all-pairs comparison. Distances are in code points."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sortyard.operators.skew import lookup_join
from sortyard.operators.staging import stage

# Number of segments per name. More segments mean more probes but fewer false positives.
_NUM_SEGMENTS = 6

# Chunk size, in code points, used to split long strings for single-edit matching.
_CHUNK_SIZE = 32


def fuzzy_join_within_two_edits(
    df: DataFrame, column: str, names_df: DataFrame
) -> DataFrame:
    """Join ``df`` to each ``name`` within two edits of ``column`` and add the ``distance``.

    Two edits affect at most two segments of a name, so the rest appears unchanged in the text.
    Each name is indexed by one signature per pair of masked segments, and each text is probed with
    every possible length change of those segments. The result may contain duplicate pairs.
    """
    segment_pairs = list(combinations(range(_NUM_SEGMENTS), 2))
    index = stage(
        _hash_signatures(names_df, "name", [(i, j, 0, 0) for i, j in segment_pairs]),
        longest=F.max(F.length("name")),
    )
    # Adjacent segments have no text between them to align, so only the total length change matters.
    adjacent_deltas = [(0, delta) for delta in range(-2, 3)]
    nonadjacent_deltas = list(product((-1, 0, 1), repeat=2))
    masks = [
        (i, j, *deltas)
        for i, j in segment_pairs
        for deltas in (adjacent_deltas if j == i + 1 else nonadjacent_deltas)
    ]
    candidates_df = df.where(F.length(column) <= (index.metrics["longest"] or 0) + 2)
    return (
        lookup_join(
            _hash_signatures(candidates_df, column, masks),
            index,
            ["signature"],
            "inner",
        )
        .drop("signature")
        .withColumn("distance", F.levenshtein(column, "name", 2))
        .where("distance >= 0")
    )


def build_one_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Build edges (a, b) so that texts in ``texts_df`` (node, text) one edit apart are connected.

    Texts one edit apart become equal after deleting the character at the same position in both, or
    one character from the longer text. Texts that share a deletion variant are linked to a single
    representative rather than pairwise, so the edge count is bounded by the character count. Texts
    must be distinct and non-empty.
    """
    variant_window = Window.partitionBy("chunk", "surroundings").orderBy("place")
    shorter_text_node = F.min(F.when(F.col("place") == 0, F.col("node"))).over(
        variant_window
    )
    same_position_node = F.min("node").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        generate_deletion_variants(texts_df)
        .select(
            F.col("node").alias("a"),
            F.coalesce(shorter_text_node, same_position_node).alias("b"),
        )
        .where(F.col("a") != F.col("b"))
    )


def generate_deletion_variants(texts_df: DataFrame) -> DataFrame:
    """Generate all single-code-point deletions of ``texts_df`` (node, text) in linear time.

    A variant is one ``chunk`` of the text with the code point at ``place`` removed, plus a hash of
    the remaining text in ``surroundings``. Position 0 represents the unmodified text, chunked to
    match the variants of a text that is one code point longer.
    """
    deletions_df = (
        _build_hashed_chunks(texts_df, _CHUNK_SIZE)
        .where(F.col("chunk") != "")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("chunk"))))
        .withColumn("chunk", F.overlay("chunk", F.lit(""), "place", 1))
    )
    return deletions_df.unionByName(
        _build_hashed_chunks(texts_df, _CHUNK_SIZE - 1).withColumn("place", F.lit(0))
    )


def _hash_signatures(
    df: DataFrame, column: str, masks: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Hash ``column`` without segments i and j for each mask (i, j, length deltas of i and j)."""
    masks_sql = ", ".join(f"struct{mask}" for mask in masks)
    masked_df = (
        df.withColumn("_length", F.length(column))
        .selectExpr("*", f"inline(array({masks_sql})) AS (_i, _j, _grown_i, _grown_j)")
        .withColumn("_size", F.expr("_length - _grown_i - _grown_j"))
    )
    text = F.col(column)
    size = F.col("_size")
    i = F.col("_i")
    j = F.col("_j")
    start_i, end_i, start_j, end_j = (
        (segment * size / _NUM_SEGMENTS).cast("int") for segment in (i, i + 1, j, j + 1)
    )
    prefix = F.left(text, start_i)
    middle = text.substr(end_i + F.col("_grown_i") + 1, start_j - end_i)
    suffix = F.right(text, size - end_j)
    return masked_df.select(
        *df.columns, F.xxhash64(size, i, j, prefix, middle, suffix).alias("signature")
    )


def _build_hashed_chunks(texts_df: DataFrame, width: int) -> DataFrame:
    """Extract ``width`` code points every ``_CHUNK_SIZE``, each with a 128-bit hash of the rest.

    The hash is a cumulative XOR of the hashes of the preceding and following chunks, so no part of
    a text is copied or hashed more than a few times.
    """
    text = F.col("text")
    following_chunks = _split_into_chunks(F.substr(text, F.lit(width + 1)))
    chunk_pairs = F.arrays_zip(
        _split_into_chunks(text).alias("own"), following_chunks.alias("next")
    )
    exploded_df = texts_df.where(F.length(text) > width).select(
        "node", F.posexplode(chunk_pairs)
    )
    node_window = Window.partitionBy("node")
    prefix_window = node_window.orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = node_window.orderBy(F.desc("pos")).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def cumulative_hash(seed: int, field_name: str, window: WindowSpec) -> Column:
        chunk_text = F.col(f"col.{field_name}")
        chunk_hash = F.when(
            chunk_text != "",
            F.xxhash64(F.lit(seed), F.lit(field_name), "pos", chunk_text),
        )
        return F.zeroifnull(F.bit_xor(chunk_hash).over(window))

    hash_halves = [
        cumulative_hash(i, "own", prefix_window).bitwiseXOR(
            cumulative_hash(i, "next", suffix_window)
        )
        for i in (0, 1)
    ]
    chunk = F.left("col.own", F.lit(width))
    long_texts_df = exploded_df.select(
        "node", chunk.alias("chunk"), F.array(*hash_halves).alias("surroundings")
    )
    return long_texts_df.union(
        texts_df.where(F.length(text) <= width).select("node", text, F.lit([0, 0]))
    )


def _split_into_chunks(text: Column) -> Column:
    """Split ``text`` every ``_CHUNK_SIZE`` code points. The last chunk is shorter, maybe empty."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return F.when(
        F.length(text) % _CHUNK_SIZE == 0, F.array_append(chunks, "")
    ).otherwise(chunks)
