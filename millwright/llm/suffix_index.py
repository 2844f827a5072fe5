"""Exact substring deduplication using a log-structured index of suffix arrays.

Documents are processed in batches. Each batch's suffix array is merge-scanned against the existing levels for long
matches and then added as a new level. Levels with the same batch count are compacted, so ``n`` batches occupy at most
``log2(n) + 1`` levels, which also bounds the number of times an entry is rewritten.

Suffixes are hash-partitioned into bounded-size shards by their leading bytes (the anchor). Each shard maintains its own
levels, so one shuffle handles any number of batches. Skew from frequent passages is mitigated in two ways: tasks
deduplicate entries map-side, keeping the earliest, and anchors that occur in many distinct contexts are treated as hot
keys (``crowded``) whose windows are partitioned individually.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import deduplicate_by_key, select_texts
from millwright.llm.suffix_arrays import (
    SPAN_DTYPE,
    SuffixArrayBuilder,
    merge_spans,
    merge,
)
from millwright.llm.tasks import (
    Batches,
    arrow_schema,
    list_column,
    map_batches,
    run_starts,
    store_result,
    iter_text_batches,
)
from millwright.sources import folders
from millwright.sources.tables import create_small_dataframe

_ANCHOR_LENGTH = 24
_RUN_ENTRIES = 120_000
# Hot anchors are tracked per hash slot. Each slot covers a fixed fraction of the anchor hash space.
_SLOT_BITS = 22

_NEW, _STORED, _SPANS = range(3)
_NO_LEVEL = -1
_BLOCKS_SCHEMA = "shard int, kind int, block binary"
_OUTPUT_SCHEMA = "shard int, block binary, doc_id long, start long, end long, level int"
_MANIFEST_SCHEMA = "length int, anchor_length int, shards int, crowded array<int>, levels array<array<int>>"


class Level(NamedTuple):
    """Metadata for the suffix array of ``size`` consecutive batches starting at ``first``, stored in ``generation``."""

    first: int
    size: int
    generation: int


def _add_batch_to_levels(levels: Sequence[Level], generation: int) -> list[Level]:
    """Return the levels after appending one batch and merging the last two levels while their sizes are equal."""
    levels = [*levels, Level(sum(level.size for level in levels), 1, generation)]
    while len(levels) > 1 and levels[-2].size == levels[-1].size:
        levels[-2:] = [Level(levels[-2].first, 2 * levels[-1].size, generation)]
    return levels


@dataclass(frozen=True)
class SuffixIndex:
    """A sharded suffix index, described by its partitioning scheme and the levels of the indexed documents.

    Input requires ``doc_id`` and ``text`` columns. Rows with a null id are ignored, and rows that share an id are
    deduplicated by keeping the maximum text. Null texts and texts below the minimum match length produce no matches.
    """

    windows: SuffixArrayBuilder
    shards: int
    crowded: np.ndarray
    levels: tuple[Level, ...] = ()
    location: str | None = None

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        length: int,
        location: str | None = None,
        growth: float = 1,
        shard_entries: int = 100_000,
    ) -> SuffixIndex:
        """Create an empty index for matches of ``length`` bytes, sized for ``growth`` times the text in ``docs``.

        The plan only affects load balancing. Rebuild the index when the corpus far exceeds the planned size.
        """
        builder = SuffixArrayBuilder(length, min(_ANCHOR_LENGTH, length - 1))

        def count_anchors(batches: Batches) -> Iterator[list]:
            for run, _ in _sorted_runs(builder, batches):
                anchors, counts = np.unique(
                    builder.anchor_hashes(run), return_counts=True
                )
                yield [
                    _hash_slots(anchors[counts > 1]),
                    counts[counts > 1],
                    counts[counts > 1],
                ]
                yield [[None], [0], [int((counts == 1).sum())]]

        texts_df = select_texts(docs, F.lit(0).alias("batch")).dropna()
        counts_df = map_batches(
            texts_df, count_anchors, "slot int, rivals long, entries long"
        )
        slots_df = counts_df.groupBy("slot").agg(
            F.sum("rivals").alias("rivals"), F.sum("entries").alias("entries")
        )
        is_hot = F.col("rivals") * growth > shard_entries
        weight = F.when(is_hot, builder.reach // 2 + 1).otherwise(1)
        num_entries, hot_slots = slots_df.agg(
            F.sum(F.col("entries") * weight),
            F.collect_list(F.when(is_hot, F.col("slot"))),
        ).first()
        num_shards = max(1, math.ceil((num_entries or 0) * growth / shard_entries))
        return cls(
            builder,
            num_shards,
            np.array(sorted(hot_slots), np.int32),
            location=location,
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> SuffixIndex:
        """Load the index at ``location`` as of the last committed :meth:`add`."""
        latest = max(
            folders.list_completed_writes(spark, f"{location}/manifests"), key=int
        )
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(f"{location}/manifests/{latest}")
            .first()
        )
        builder = SuffixArrayBuilder(manifest.length, manifest.anchor_length)
        levels = tuple(Level(*level) for level in manifest.levels)
        return cls(
            builder,
            manifest.shards,
            np.array(manifest.crowded, np.int32),
            levels,
            location,
        )

    def scan(self, docs: DataFrame, num_batches: int = 1) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for documents with duplicate substrings, without modifying the index.

        Spans are the maximal ``[start, end)`` byte ranges covered by duplicates. A substring is a duplicate if it
        occurs in the index, in a document with a smaller id, or earlier in the same document. Documents are processed
        in ``num_batches`` batches in ascending id order; the batch count does not affect the result.
        """
        return store_result(
            _spans_by_document(self._play(docs, num_batches, keep_levels=False)),
            "repeats",
        )

    def add(
        self, docs: DataFrame, num_batches: int = 1
    ) -> tuple[DataFrame, SuffixIndex]:
        """Like :meth:`scan`, but also write the changed levels and return the updated index.

        Writing the manifest commits the update. An interrupted update leaves the index unchanged.
        """
        if self.location is None:
            raise ValueError("an index without a location can only scan")
        spark = docs.sparkSession
        generation = 1 + max(
            map(int, folders.list_subfolders(spark, f"{self.location}/generations")),
            default=0,
        )
        path = f"{self.location}/generations/{generation}"
        self._play(docs, num_batches, keep_levels=True).write.parquet(
            path, partitionBy="level"
        )
        levels = self.levels
        for _ in range(num_batches):
            levels = _add_batch_to_levels(levels, generation)
        manifest = (
            self.windows.length,
            self.windows.anchor_length,
            self.shards,
            self.crowded,
            [*map(list, levels)],
        )
        writer = create_small_dataframe(spark, [manifest], _MANIFEST_SCHEMA).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.location}/manifests/{generation}"
        )
        return _spans_by_document(
            spark.read.schema(_OUTPUT_SCHEMA).parquet(path)
        ), replace(self, levels=tuple(levels))

    def _play(self, docs: DataFrame, num_batches: int, keep_levels: bool) -> DataFrame:
        """Process the batches in order per shard. Return duplicate spans, plus new levels if ``keep_levels`` is set."""
        if num_batches < 1:
            raise ValueError("there must be at least one batch")
        builder = self.windows
        stored_levels = self.levels
        schema = arrow_schema(_OUTPUT_SCHEMA)
        first_batch = sum(level.size for level in stored_levels)

        def process_shard(blocks: pa.Table) -> pa.Table:
            new, stored = (
                _decompress_records(blocks, kind, builder.entry)
                for kind in (_NEW, _STORED)
            )
            spans = [_decompress_records(blocks, _SPANS, SPAN_DTYPE)]
            levels = stored_levels
            arrays = [
                stored.compress((stored["batch"] >= lo) & (stored["batch"] < lo + n))
                for lo, n, _ in levels
            ]
            for batch in range(first_batch, first_batch + num_batches):
                array, duplicate_spans = builder.without_copies(
                    merge([new.compress(new["batch"] == batch)])
                )
                spans += [duplicate_spans, builder.merge_scan(array, arrays)]
                levels = _add_batch_to_levels(levels, generation=0)
                arrays[len(levels) - 1 :] = [merge([*arrays[len(levels) - 1 :], array])]
            merged_spans = merge_spans(np.concatenate(spans))
            level_column = np.full(len(merged_spans), _NO_LEVEL, np.int32)
            level_rows = [
                {
                    "shard": blocks["shard"][0].as_py(),
                    "level": level.first,
                    "block": _compress_records(array),
                }
                for level, array in zip(levels, arrays)
                if keep_levels and level not in stored_levels
            ]
            span_rows = pa.table(
                {
                    **{name: merged_spans[name] for name in SPAN_DTYPE.names},
                    "level": level_column,
                }
            )
            return pa.concat_tables(
                [pa.Table.from_pylist(level_rows, schema), span_rows],
                promote_options="default",
            )

        blocks_df = self._dealt(
            _assign_batches(
                deduplicate_by_key(select_texts(docs), "doc_id"),
                first_batch,
                num_batches,
            )
        )
        for level in stored_levels:
            path = f"{self.location}/generations/{level.generation}"
            level_df = (
                docs.sparkSession.read.schema(_OUTPUT_SCHEMA)
                .parquet(path)
                .filter(F.col("level") == level.first)
            )
            blocks_df = blocks_df.unionByName(
                level_df.select("shard", F.lit(_STORED).alias("kind"), "block")
            )
        return blocks_df.groupBy("shard").applyInArrow(process_shard, _OUTPUT_SCHEMA)

    def _dealt(self, texts_df: DataFrame) -> DataFrame:
        """Partition suffix entries into compressed per-shard blocks, along with the duplicate spans found map-side."""
        builder = self.windows
        num_shards = np.uint64(self.shards)
        hot_slots = texts_df.sparkSession.sparkContext.broadcast(self.crowded)

        def partition_entries(batches: Batches) -> Iterator[list]:
            for run, spans in _sorted_runs(builder, batches):
                anchors = builder.anchor_hashes(run)
                is_hot = np.isin(_hash_slots(anchors), hot_slots.value)
                yield _build_shard_blocks(
                    run, np.flatnonzero(~is_hot), anchors % num_shards, _NEW
                )
                yield [
                    anchors[-1:] % num_shards,
                    [_SPANS],
                    [_compress_records(merge_spans(spans))],
                ]
                hot_entries = run.compress(is_hot)
                step = max(1, _RUN_ENTRIES // builder.reach)
                for i in range(0, len(hot_entries), step):
                    windows, spans = builder.without_copies(
                        merge([builder.one_per_window(hot_entries[i : i + step])])
                    )
                    shard_ids = builder.content_hashes(windows) % num_shards
                    yield _build_shard_blocks(
                        windows, np.arange(len(windows)), shard_ids, _NEW
                    )
                    yield [
                        shard_ids[-1:],
                        [_SPANS],
                        [_compress_records(merge_spans(spans))],
                    ]

        # Sort so that a retried task produces identical output.
        return map_batches(
            texts_df.sortWithinPartitions("doc_id"), partition_entries, _BLOCKS_SCHEMA
        )


def _assign_batches(
    texts_df: DataFrame, first_batch: int, num_batches: int
) -> DataFrame:
    """Add a ``batch`` column, starting at ``first_batch``, that buckets documents by approximate id quantiles."""
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    bounds = (
        quantiles
        and texts_df.agg(F.percentile_approx("doc_id", quantiles, 1_000)).first()[0]
    )
    exceeds_bound = ((F.col("doc_id") > bound).cast("int") for bound in bounds or ())
    return texts_df.withColumn("batch", sum(exceeds_bound, F.lit(first_batch)))


def _sorted_runs(
    builder: SuffixArrayBuilder, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's entries as deduplicated, bounded-size suffix arrays, each with the spans of its duplicates."""
    pending = []
    for batch, texts in iter_text_batches(batches):
        for entries in builder.entries(
            texts, batch["doc_id"].to_numpy(), batch["batch"].to_numpy()
        ):
            pending.append(entries)
            if sum(map(len, pending)) >= _RUN_ENTRIES:
                run, pending = merge(pending), []
                yield builder.without_copies(run)
    if sum(map(len, pending)):
        yield builder.without_copies(merge(pending))


def _hash_slots(anchor_hashes: np.ndarray) -> np.ndarray:
    return (anchor_hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _build_shard_blocks(
    entries: np.ndarray, indices: np.ndarray, shard_ids: np.ndarray, kind: int
) -> list:
    """Group the entries at ``indices`` into one compressed block per target shard, preserving their order."""
    order = indices[np.argsort(shard_ids[indices], kind="stable")]
    shard_starts = np.flatnonzero(run_starts(shard_ids[order]))
    blocks = [
        _compress_records(entries.take(group))
        for group in np.split(order, shard_starts)[1:]
    ]
    return [shard_ids[order[shard_starts]], [kind] * len(blocks), blocks]


def _compress_records(records: np.ndarray) -> bytes:
    return zstandard.compress(records.tobytes(), 1)


def _decompress_records(blocks: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    matching_blocks = blocks["block"].filter(pc.equal(blocks["kind"], kind))
    return np.frombuffer(
        b"".join(zstandard.decompress(block.as_py()) for block in matching_blocks),
        dtype,
    )


def _spans_by_document(output_df: DataFrame) -> DataFrame:
    """Merge spans across shards by document. Group size is bounded because a document has fewer spans than bytes."""

    def merge_document_spans(batches: Batches) -> Iterator[list]:
        for batch in batches:
            flat_spans = batch["spans"].flatten()
            spans = np.empty(len(flat_spans), SPAN_DTYPE)
            spans["doc_id"] = (
                batch["doc_id"].take(batch["spans"].value_parent_indices()).to_numpy()
            )
            spans["start"], spans["end"] = (
                flat_spans.field("start").to_numpy(),
                flat_spans.field("end").to_numpy(),
            )
            merged_spans = merge_spans(spans)
            doc_starts = np.flatnonzero(run_starts(merged_spans["doc_id"]))
            values = pa.StructArray.from_arrays(
                [merged_spans["start"], merged_spans["end"]], ["start", "end"]
            )
            yield [
                merged_spans["doc_id"][doc_starts],
                list_column(np.append(doc_starts, len(merged_spans)), values),
            ]

    spans_df = (
        output_df.filter(F.col("level") == _NO_LEVEL)
        .select("doc_id", "start", "end")
        .repartition("doc_id")
    )
    grouped_df = spans_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return map_batches(
        grouped_df,
        merge_document_spans,
        "doc_id long, spans array<struct<start: long, end: long>>",
    )
