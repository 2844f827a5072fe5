"""Small test corpora. All text is synthetic, including the edge-case strings."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millwright.llm.encoding import get_tokenizer_path
from millwright.sources.tables import create_small_dataframe
from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "it's  they'll   I'M\n\n\nnew  \n line \n",
    "a  b  c 　d\u0085 e \x1c f\x00g \x00",
    "é ́x ΟΔΟΣ İstanbul straße ﬁn 1234 ½ ٣",
    "中文没有空格。日本語も、😀 👨‍👩‍👧 x",
    "a<|endoftext|>b \n\n<|endoftext|> <|startoftext|>. <|ENDOFTEXT|> <|endoftext|",
    "x.,;y!? z'. 'tis a_b #tag&&& $5.00",
    "w" * 3_000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = "score spans shard batch length start row key count ids kept rank piece sequence_id bucket host".split()

_SYLLABLES = "ka lo mi nu pe ra si tu ve zo bé dü".split()
_COMMON_WORDS = "the of and to in".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        return word + rng.choices(["", ",", "."], [20, 1, 2])[0]

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "swapped") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a partitioned (doc_id, text) DataFrame, with extra columns to expose column name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions, "doc_id"
    )
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows("documents", scale)}


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return get_tokenizer_path(name)


def reference_token_ids(path: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
