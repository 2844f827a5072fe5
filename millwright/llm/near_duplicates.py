"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Every pair that shares a band is a candidate, without capping bucket sizes or enumerating each bucket's pairs:

1. Documents with identical shingle sets are deduplicated, with the smallest id as the canonical one.
2. Buckets with the same centre are merged into a neighbourhood, so a document is processed once rather than once per
   band. Members are verified against the centre, which is enough to connect them all in most neighbourhoods.
3. Members of unresolved neighbourhoods are pruned with a prefix filter. It drops, for example, the many documents that
   share only a common passage.
4. Each neighbourhood's remaining members are compared in bounded-size tiles, which emit only edges between components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import deduplicate_by_key, select_texts
from millwright.llm.links import EDGE_SCHEMA, to_star_edges, find_connected_components
from millwright.llm.minhash import CirculantMinHash, with_shingles
from millwright.llm.sieve import apply_bloom_filter
from millwright.llm.tasks import (
    Batches,
    expand_counts,
    list_values,
    map_batches,
    packed,
    slices,
    store,
    store_result,
    summarise,
    unpack_array,
)
from millwright.operators.lookup import lookup
from millwright.sources.scratch import temporary_results

_NUM_FREQUENCY_BUCKETS = 1 << 22
_SHINGLE_BATCH_SIZE = 1 << 19
_COLUMN_BATCH_SIZE = 4_096
# Each document counts as at least 1/N of a tile, which bounds a tile's document count as well as its shingle count.
_DOCUMENTS_PER_TILE = 512


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash | None = None,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are connected when the Jaccard similarity of their shingle sets is at least ``threshold``. Each connected
    component is identified by its smallest id, and that document is kept. Texts that are null or have no words match
    nothing. Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the greatest text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(select_texts(docs), "doc_id")
    with temporary_results(docs.sparkSession):
        signatures = store(
            (minhash or CirculantMinHash.for_threshold(threshold)).sign(
                texts, shingle_words
            ),
            "signatures",
        )
        signatures = signatures.join(
            _find_canonical_ids(signatures), "fingerprint", "left"
        )
        signatures = signatures.withColumn("original", F.coalesce("original", "doc_id"))
        members = _build_candidate_neighbourhoods(
            signatures.filter("original = doc_id AND n_shingles > 0")
        )
        shingle_sets = store(
            with_shingles(
                _filter_by_doc_ids(texts, members.select("doc_id")), shingle_words
            ),
            "shingles",
        )

        members = members.filter("doc_id != centre")
        components = find_connected_components(
            store(_find_edges_to_centres(members, shingle_sets, min_jaccard), "links")
        )
        unresolved = store(
            _filter_unresolved_neighbourhoods(
                _with_component_id(members, components, "doc_id")
            ),
            "unsettled",
        )
        if not unresolved.isEmpty():
            shingle_sets = store(
                _filter_by_doc_ids(
                    shingle_sets, unresolved.select("doc_id", "component_id")
                ),
                "shingles",
            )
            candidates = store(
                unresolved.join(
                    _apply_prefix_filter(shingle_sets, min_jaccard),
                    "doc_id",
                    "left_semi",
                ),
                "undecided",
            )
            tile_edges = store(
                _find_edges_by_tile(
                    candidates,
                    shingle_sets.drop("component_id"),
                    min_jaccard,
                    tile_shingles,
                ),
                "links",
            )
            components = (
                components
                if tile_edges.isEmpty()
                else find_connected_components(components.union(tile_edges))
            )

        clustered = _with_component_id(signatures, components, "original")
        is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
        return store_result(
            clustered.select("doc_id", "n_shingles", "component_id", is_kept),
            "near-duplicates",
        )


def _is_similar(overlap, left_size, right_size, min_jaccard: Fraction):
    """Check the Jaccard threshold, given two set sizes and their intersection size. Accepts columns or arrays."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= (left_size + right_size) * min_jaccard.numerator
    )


def _filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter wide rows by document id. The ids grow with the corpus, so use a shuffle hash join, never a broadcast."""
    return apply_bloom_filter(df, doc_ids, "doc_id").join(
        doc_ids.distinct().hint("shuffle_hash"), "doc_id"
    )


def _find_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Return the smallest document id for each shingle set shared by multiple documents."""
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return store(duplicates.drop("copies"), "originals")


def _build_candidate_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with one row per document and distinct bucket ``centre``.

    A bucket's centre is the member with the most collisions across all its buckets, such as the source text of edited
    copies. It falls in one bucket per band, so a neighbourhood merges at most as many buckets as there are bands.
    """
    doc_buckets = signatures.select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    shared_buckets = store(
        doc_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("doc_id"))
    members = store(
        apply_bloom_filter(doc_buckets, shared_buckets, "bucket")
        .join(shared_buckets, "bucket")
        .withColumn("met", collisions),
        "members",
    )
    centres = members.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre")
    )
    members_with_centre = lookup(members, centres, ["bucket"], "inner")
    return store(
        members_with_centre.select("doc_id", "n_shingles", "centre").distinct(),
        "neighbourhoods",
    )


def _find_edges_to_centres(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    pairs = members.select(F.col("doc_id").alias("member"), "centre")
    # Renaming the shingle sets the same way on both sides lets the two joins reuse one shuffle.
    joined = pairs.join(shingle_sets.toDF("member", "own"), "member").join(
        shingle_sets.toDF("centre", "central"), "centre"
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("own", "central"), "own", "central")
    )
    return joined.filter(_is_similar(*sizes, min_jaccard)).select("member", "centre")


def _with_component_id(
    df: DataFrame, components: DataFrame, join_key: str
) -> DataFrame:
    joined = df.join(components.toDF(join_key, "component_id"), join_key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", join_key))


def _filter_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that still contain an unverified pair from different components."""
    return lookup(
        members,
        members.groupBy("centre").agg(_has_multiple_components()).filter("mixed"),
        ["centre"],
        "left_semi",
    )


def _has_multiple_components() -> Column:
    return (F.min("component_id") < F.max("component_id")).alias("mixed")


def _apply_prefix_filter(shingle_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the ids of documents that may be similar to a document in another component.

    With shingles in a global order, rarest first, the overlap of two sets is bounded by each set's suffix length
    (``left``) from their first common shingle. That shingle must therefore be in both prefixes (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). The order affects selectivity but causes no false negatives.
    """
    shared = shingle_sets.sparkSession.sparkContext.broadcast(
        _compute_bucket_frequencies(shingle_sets)
    )

    def extract_prefixes(batches: Batches) -> Iterator[list]:
        bucket_frequencies = unpack_array(shared.value, np.uint8)
        for batch, offsets, shingles in _iter_shingle_batches(batches):
            doc_indices, positions = expand_counts(np.diff(offsets))
            sizes = np.diff(offsets)[doc_indices]
            frequencies = bucket_frequencies[shingles % _NUM_FREQUENCY_BUCKETS]
            order = np.lexsort((frequencies, doc_indices))
            in_prefix = (
                (sizes - positions) * min_jaccard.denominator
                >= sizes * min_jaccard.numerator
            ) & (frequencies[order] > 0)
            prefix_docs = batch.select(["doc_id", "component_id"]).take(
                doc_indices[in_prefix]
            )
            yield [
                *prefix_docs.columns,
                shingles[order[in_prefix]],
                sizes[in_prefix],
                (sizes - positions)[in_prefix],
            ]

    schema = "doc_id long, component_id long, shingle long, size long, left long"
    prefixes = store(map_batches(shingle_sets, extract_prefixes, schema), "prefixes")
    shared = (
        prefixes.groupBy("shingle")
        .agg(F.min("size").alias("smallest"), _has_multiple_components())
        .filter("mixed")
    )
    could_match = _is_similar(*map(F.col, ("left", "size", "smallest")), min_jaccard)
    candidates = prefixes.join(store(shared, "shared"), "shingle").filter(could_match)
    cross_component_shingles = (
        candidates.groupBy("shingle").agg(_has_multiple_components()).filter("mixed")
    )
    return (
        lookup(candidates, cross_component_shingles, ["shingle"], "left_semi")
        .select("doc_id")
        .distinct()
    )


def _iter_shingle_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in slices(
            batch["shingles"].value_lengths().to_numpy(), _SHINGLE_BATCH_SIZE
        ):
            yield batch[row_slice], *list_values(batch["shingles"][row_slice])


def _compute_bucket_frequencies(shingle_sets: DataFrame) -> bytes:
    """Return log-scaled shingle counts for a fixed number of hash buckets, with 0 where the count is below two."""

    def count_by_bucket(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, _, shingles in _iter_shingle_batches(batches):
            buckets, counts = np.unique(
                (shingles % _NUM_FREQUENCY_BUCKETS).astype(np.int32), return_counts=True
            )
            yield buckets, counts.astype(np.float32)

    def merge_counts(
        *partial_counts: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(_NUM_FREQUENCY_BUCKETS, np.float32)
        for buckets, counts in partial_counts:
            totals[buckets] += counts
        non_empty_buckets = np.flatnonzero(totals > 0).astype(np.int32)
        return non_empty_buckets, totals[non_empty_buckets]

    def encode_log_counts(totals: tuple[np.ndarray, np.ndarray]) -> bytes:
        buckets, counts = totals
        log_counts = np.zeros(_NUM_FREQUENCY_BUCKETS, np.uint8)
        log_counts[buckets] = 4 * np.log2(counts)
        return packed(log_counts)

    return summarise(
        shingle_sets.select("shingles"),
        count_by_bucket,
        merge_counts,
        encode_log_counts,
    )


def _find_edges_by_tile(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_jaccard: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Return edges between components that connect all similar pairs in each neighbourhood.

    The largest component does not need to be compared with itself. All members are hash-partitioned into column tiles,
    those outside the largest component also into row tiles, and each row tile is compared with each column tile.
    """
    load = F.sum(
        F.greatest(
            F.col("n_shingles") / tile_shingles, F.lit(1 / _DOCUMENTS_PER_TILE)
        ).cast("decimal(20,6)")
    )
    component_loads = members.groupBy("centre", "component_id").agg(load.alias("load"))
    tilings = component_loads.groupBy("centre").agg(
        F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
        F.ceil(F.sum("load")).cast("int").alias("columns"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("rows"),
    )
    tiled = members.join(store(tilings.filter("rows > 0"), "tilings"), "centre").join(
        shingle_sets, "doc_id"
    )

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        tile_id = F.pmod(F.hash("doc_id"), f"{axis}s").alias(axis)
        other_tile_id = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_axis}s") - 1)
        ).alias(other_axis)
        member = F.struct("component_id", "shingles").alias(f"{axis}_set")
        return df.select(
            F.col("centre").alias(f"{axis}_centre"), tile_id, other_tile_id, member
        )

    def compare_tiles(row_tile: pa.Table, column_tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            *row_tile["row_set"].flatten(),
            *column_tile["column_set"].flatten(),
            min_jaccard,
        )

    row_tiles = assign_tiles(
        tiled.filter("component_id != largest"), "row", "column"
    ).groupBy("row_centre", "row", "column")
    column_tiles = assign_tiles(tiled, "column", "row").groupBy(
        "column_centre", "row", "column"
    )
    return row_tiles.cogroup(column_tiles).applyInArrow(compare_tiles, EDGE_SCHEMA)


def _find_spanning_edges(
    row_components: pa.ChunkedArray,
    row_sets: pa.ChunkedArray,
    column_components: pa.ChunkedArray,
    column_sets: pa.ChunkedArray,
    min_jaccard: Fraction,
) -> pa.Table:
    """Return a spanning forest (fewer edges than components) that connects the similar pairs of two tiles."""
    if not len(row_sets) or not len(column_sets):
        return to_star_edges(*np.empty((2, 0), np.int64))
    (row_offsets, row_shingles), (column_offsets, column_shingles) = list_values(
        row_sets
    ), list_values(column_sets)
    overlaps = _compute_intersection_sizes(
        row_offsets, row_shingles, column_offsets, column_shingles
    )
    is_match = _is_similar(
        overlaps, np.diff(row_offsets)[:, None], np.diff(column_offsets), min_jaccard
    )
    rows, columns = np.nonzero(is_match)
    return to_star_edges(
        row_components.to_numpy()[rows], column_components.to_numpy()[columns]
    )


def _compute_intersection_sizes(
    row_offsets: np.ndarray,
    row_shingles: np.ndarray,
    column_offsets: np.ndarray,
    column_shingles: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes between the sets of two tiles by multiplying incidence matrices."""
    shared_shingles = np.intersect1d(row_shingles, column_shingles)

    def build_incidence_matrix(
        offsets: np.ndarray, shingles: np.ndarray, vocab: np.ndarray
    ) -> np.ndarray:
        in_range = np.flatnonzero((shingles >= vocab[0]) & (shingles <= vocab[-1]))
        columns = np.searchsorted(vocab, shingles[in_range])
        is_match = vocab[columns] == shingles[in_range]
        matrix = np.zeros((len(offsets) - 1, len(vocab)), np.float32)
        matrix[
            np.searchsorted(offsets, in_range[is_match], side="right") - 1,
            columns[is_match],
        ] = 1
        return matrix

    overlaps = np.zeros((len(row_offsets) - 1, len(column_offsets) - 1), np.int64)
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        vocab = shared_shingles[start : start + _COLUMN_BATCH_SIZE]
        product = (
            build_incidence_matrix(row_offsets, row_shingles, vocab)
            @ build_incidence_matrix(column_offsets, column_shingles, vocab).T
        )
        overlaps += product.astype(np.int64)
    return overlaps
