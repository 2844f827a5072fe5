"""Encode texts with a ``tokenizers`` file, many times faster than calling the library on each text.

A BPE model encodes each pre-token (a word, number or run of punctuation) independently, and most pre-tokens repeat.
Texts are therefore split at guaranteed pre-token boundaries, and each distinct fragment is encoded once. A fragment is
one pre-token, or several if the boundaries between them are ambiguous. The token ids match the library's output.
"""

from __future__ import annotations

import codecs
import json
import os
import string
from array import array
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from millwright.llm.tasks import offsets_of

# Large enough that most fragments in a batch are duplicates.
BATCH_BYTES = 4 << 20

_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 64
_FRAGMENTS_PER_CALL = 256

# Tokenizer configurations with known safe split points: byte-level BPE and BPE with an end-of-word suffix.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL = {
    "type": "Sequence",
    "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}],
}

# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A plain word contains only UTF-8 encoded Latin-1, Cyrillic or common Chinese letters, and is a single pre-token.
_PLAIN_LETTERS_PATTERN = r"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xD0\xD1][\x80-\xBF]|[\xE5-\xE8][\x80-\xBF]{2})+"
_PLAIN_LETTER_LEAD_BYTES = bytes(
    [*string.ascii_letters.encode(), 0xC3, 0xD0, 0xD1, *range(0xE5, 0xE9)]
)
# Byte-level vocabularies map these non-printable bytes to U+0100 onward, and all others to their Latin-1 characters.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Fragments(NamedTuple):
    """Texts concatenated in ``data`` and split at ``bounds``. Text ``i`` starts at fragment ``offsets[i]``."""

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray

    def column(self) -> pa.Array:
        """Return the fragments as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def _get_safe_split_rules(config: dict) -> list[tuple[set[int], set[int]]]:
    """Return byte-set pairs that match whitespace before a visible character, and a letter before punctuation.

    The sets are empty for unsupported tokenizers, so their texts are encoded without splitting.
    """
    added_tokens = config["added_tokens"]
    reserved_bytes = set("".join(token["content"] for token in added_tokens).encode())
    is_supported = (config["normalizer"], config["pre_tokenizer"]) in (
        (None, _BYTE_LEVEL),
        (_WORD_NORMALIZER, _WORD_LEVEL),
    )
    needs_context = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    whitespace = set(string.whitespace.encode())
    if not is_supported or needs_context or reserved_bytes & whitespace:
        return [(set(), set()), (set(), set())]
    # An added token ends the preceding text segment, whose trailing whitespace forms a single pre-token.
    added_lead_bytes = {token["content"].encode()[0] for token in added_tokens}
    return [
        (whitespace, set(range(256)) - set(_WHITESPACE_LEAD_BYTES) - added_lead_bytes),
        (
            set(string.ascii_letters.encode()),
            set(string.punctuation.encode()) - reserved_bytes,
        ),
    ]


class BroadcastTokenizer:
    """A tokenizer that is broadcast once. Each Python worker reuses its cache across tasks that use this instance."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        split_rules = _get_safe_split_rules(json.loads(definition))
        self._cuts = [
            [bytes(byte in byte_set for byte in range(256)) for byte_set in rule]
            for rule in split_rules
        ]
        self._is_joinable = split_rules[0][1] >= set(_PLAIN_LETTER_LEAD_BYTES)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def split(self, texts: Sequence[bytes]) -> Fragments:
        """Split texts before the whitespace character preceding a word, and between a letter and punctuation."""
        text_offsets = offsets_of([len(text) for text in texts])
        data = b"".join([*texts, bytes(16)])
        is_boundary, before_punctuation = (
            np.frombuffer(data.translate(left_table), bool)[:-1]
            & np.frombuffer(data.translate(right_table), bool)[1:]
            for left_table, right_table in self._cuts
        )
        # Ignore a match on the last byte of a text, since the next byte belongs to a different text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[1:] |= before_punctuation[:-1]
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return Fragments(data, bounds, np.searchsorted(bounds, text_offsets))

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and a flat array of token ids, with ``end_id`` appended to each text."""
        fragments = self.split(texts)
        dict_array = fragments.column().dictionary_encode()
        encoded = self._cache().encode(dict_array.dictionary).take(dict_array.indices)
        _, bounds, data = encoded.buffers()
        offsets = np.frombuffer(bounds, np.int64)[fragments.offsets] // 4
        token_ids = np.insert(
            np.frombuffer(data, np.int32, offsets[-1]), offsets[1:], end_id
        )
        return offsets + np.arange(len(offsets)), token_ids

    def lengths(self, fragments: pa.Array) -> np.ndarray:
        """Return the token count of each fragment."""
        dict_array = fragments.dictionary_encode()
        byte_lengths = pc.binary_length(
            self._cache().encode(dict_array.dictionary)
        ).to_numpy()
        return byte_lengths[dict_array.indices.to_numpy()] // 4

    def _cache(self) -> _WorkerCache:
        state = self._shared.value
        if "cache" not in state:
            state["cache"] = _WorkerCache(state["definition"], self._is_joinable)
        return state["cache"]


class _WorkerCache:
    """A tokenizer wrapper with a bounded cache of encoded fragments."""

    def __init__(self, definition: str, is_joinable: bool):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        whitespace_pattern = " " if self._tokenizer.normalizer is None else r"[ \n]"
        self._plain_word = f"^{whitespace_pattern}?{_PLAIN_LETTERS_PATTERN}$"
        self._known: dict[bytes, bytes] = {}
        # In a byte-level vocabulary, each character of a token represents one input byte.
        self._word_end = (
            getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token.removesuffix(self._word_end)) for token in vocabulary
        ]
        self._is_joinable = is_joinable

    def encode(self, unique_fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as packed 32-bit integers."""
        self._make_room()
        fragments = unique_fragments.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, fragments), object, len(fragments)
        )
        misses = np.flatnonzero(np.equal(packed_ids, None))
        is_plain = pc.match_substring_regex(
            unique_fragments.take(misses), self._plain_word
        ).to_numpy(zero_copy_only=False)
        is_plain &= self._is_joinable
        for indices, encode in (
            (misses[is_plain], self._encode_joined),
            (misses[~is_plain], self._encode_each),
        ):
            for start in range(0, len(indices), _FRAGMENTS_PER_CALL):
                batch_idx = indices[start : start + _FRAGMENTS_PER_CALL]
                packed_ids[batch_idx] = np.fromiter(
                    encode(fragments[batch_idx]), object, len(batch_idx)
                )
        cacheable_idx = misses[
            pc.binary_length(unique_fragments).to_numpy()[misses]
            <= _MAX_CACHED_FRAGMENT_BYTES
        ]
        self._known.update(zip(fragments[cacheable_idx], packed_ids[cacheable_idx]))
        return pa.array(packed_ids, pa.large_binary())

    def _encode_each(self, fragments: Sequence[bytes]) -> list[bytes]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _encode_joined(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode plain words as one text directly with the BPE model, then split the ids by each word's byte offset."""
        joined = b"\0".join([*words, b""])
        if self._tokenizer.normalizer is not None:
            joined = joined.decode().lower().encode().translate(None, b" \n")
        byte_level_text, _ = codecs.charmap_decode(
            joined, "strict", f" {_BYTE_TO_UNICODE[1:]}"
        )
        packed_ids = array(
            "i", self._model.encode_batch_fast([byte_level_text])[0].ids
        ).tobytes()
        token_offsets = offsets_of(
            self._token_bytes[np.frombuffer(packed_ids, np.int32)]
        )
        word_offsets = offsets_of([len(word) for word in joined.split(b"\0")[:-1]])
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_each(words)
        bounds = (4 * np.searchsorted(token_offsets, word_offsets)).tolist()
        return [packed_ids[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def _make_room(self) -> None:
        """Shrink an over-capacity cache to 75% of its limit by evicting the newest entries.

        Frequent fragments tend to be cached early, so the newest entries are likely to be rare.
        """
        if len(self._known) > _CACHED_FRAGMENTS:
            for _ in range(len(self._known) - _CACHED_FRAGMENTS * 3 // 4):
                self._known.popitem()
