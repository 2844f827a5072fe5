"""Token ids stored as Parquet list columns, optimized for selective document reads and length-only scans.

A store has two directories. ``tokens`` contains one file per shard, sorted by ascending ``doc_id`` across and within
files. ``shards`` records each shard's starting token offset, so global offsets do not require a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import select_texts
from millwright.llm.encoding import BATCH_BYTES, BroadcastTokenizer
from millwright.llm.tasks import Batches, list_column, map_batches, iter_text_batches
from millwright.sources.tables import create_small_dataframe

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding, compression, row group and page settings.

    Token ids use either dictionary encoding, whose bit width depends on the vocabulary in use, or delta encoding. Other
    columns are always delta-encoded. Parquet statistics and page indexes let readers skip row groups and pages.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 512
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding of ids: {self.id_encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Check page sizes frequently because document lengths vary widely.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store at ``location``. The ``start`` column is a document's global token offset."""

    spark: SparkSession
    location: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. Filters on ``doc_id`` push down to page indexes."""
        return self._positioned(self._tokens())

    def metadata(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``n_tokens`` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the slice of each document that overlaps the global token range ``[start, stop)``."""
        shards_df = self._shards().filter(
            F.col("shard_start") + F.col("shard_tokens") > start
        )
        min_shard, max_shard = (
            shards_df.filter(F.col("shard_start") < stop)
            .agg(F.min("shard"), F.max("shard"))
            .first()
        )
        docs = self._positioned(
            self._tokens().filter(F.col("shard").between(min_shard, max_shard))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return docs.filter(length > 0).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.location}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.location}/shards")

    def _positioned(self, tokens_df: DataFrame) -> DataFrame:
        start = F.col("shard_start") + F.col("start_in_shard")
        # The shard table has one row per file, so it is small enough to broadcast.
        return tokens_df.join(F.broadcast(self._shards()), "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_id: int,
    layout: FileLayout = FileLayout(),
) -> TokenStore:
    """Tokenize each full ``text``, append ``eos_id``, and write a new store in ascending ``doc_id`` order.

    Each row is one document. Empty and null texts encode to just ``eos_id``. Null document ids sort first, and rows
    with duplicate ids are ordered by text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)

    def encode_shard(batches: Batches) -> Iterator[list]:
        base_offset = 0
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            offsets, ids = tokenizer.encode(texts, eos_id)
            yield [
                batch["doc_id"],
                batch["shard"],
                base_offset + offsets[:-1],
                np.diff(offsets),
                list_column(offsets, ids),
            ]
            base_offset += len(ids)

    # Sort before tokenizing: texts are smaller than token ids, and range sampling avoids running the tokenizer.
    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encoded_df = map_batches(
        sorted_df.withColumn("shard", F.spark_partition_id()),
        encode_shard,
        _TOKENS_SCHEMA,
    )
    encoded_df.write.options(**layout.options()).parquet(f"{location}/tokens")

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{location}/tokens")
    sizes = sorted(tokens_df.groupBy("shard").sum("n_tokens").collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    shards = [(shard, start, size) for (shard, size), start in zip(sizes, starts)]
    create_small_dataframe(spark, shards, _SHARDS_SCHEMA).coalesce(1).write.parquet(
        f"{location}/shards"
    )
    return TokenStore(spark, location)
