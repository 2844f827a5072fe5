"""Split large JSON files at record boundaries so each byte range can be read by a separate task.

JSON Lines files are split at newlines. Arrays are split at top-level commas, which a task can only identify given its
parser :class:`Context`. Each range therefore first computes a delta with :func:`effect`, and the deltas are accumulated
into the starting contexts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

_WHITESPACE = b" \t\r\n"
_BLOCK_BYTES = 256 << 10
_DEPTH_DELTAS = bytes(
    1 if byte in b"[{" else 255 if byte in b"]}" else 0 for byte in range(256)
)
# Valid outlines: what remains between two separators once whitespace and the record's contents are removed.
_LINE_OUTLINE = re.compile(rb"(\{\})?")
_ELEMENT_OUTLINE = re.compile(rb"\[?(\{\}|null)?\]?")
_MAX_OUTLINE_BYTES = len(b"[null]")
# Spark values must be under 2 GB, and records grow somewhat when parsed.
_MAX_VALUE_BYTES = 1 << 30


class Context(NamedTuple):
    """JSON parser state at a byte offset: whether it is inside a string, and its nesting depth."""

    quoted: bool = False
    depth: int = 0


class ContextDelta(NamedTuple):
    """The change in parser context over a range. The depth change depends on whether it starts inside a string."""

    odd_quotes: bool
    depth_if_unquoted: int
    depth_if_quoted: int


def first_non_whitespace_byte(file: BinaryIO) -> bytes:
    """The byte that tells a file's layout; none if the file is blank."""
    file.seek(0)
    while block := file.read(4_096):
        if stripped := block.lstrip(_WHITESPACE):
            return stripped[:1]
    return b""


def effect(file: BinaryIO, start: int, end: int) -> ContextDelta:
    """Compute the context delta of a byte range, independently of the preceding ranges."""
    context, net_brackets = Context(), 0
    for _, block, quoted, depths in _scan_structure(file, start, end, context):
        context = Context(bool(quoted[-1]), int(depths[-1]))
        net_brackets += sum(map(block.count, b"[{")) - sum(map(block.count, b"]}"))
    return ContextDelta(context.quoted, context.depth, net_brackets - context.depth)


def accumulate_contexts(deltas: Iterable[ContextDelta]) -> Iterator[Context]:
    """Yield the starting context of each range in a file, given the deltas of all its ranges in order."""
    quoted, depth = Context()
    for odd_quotes, if_unquoted, if_quoted in deltas:
        yield Context(quoted, depth)
        quoted, depth = quoted != odd_quotes, depth + (
            if_quoted if quoted else if_unquoted
        )


def piece(
    file: BinaryIO, start: int, end: int, size: int, context: Context | None
) -> tuple[int, bytes] | None:
    """Return the offset and content of the split from this range's first separator to the first one after the range.

    The first range starts at offset 0; any other returns None if it has no separator. ``context`` is None for JSON
    Lines. Array splits get brackets added at their boundaries; if every split is then a valid array, so is the file.
    """
    if not start and end >= size:
        return 0, _read(file, 0, size)
    first_sep = last_sep = None if start else -1
    split_end = size
    for block_end, separators in _find_separators(file, start, size, context):
        if len(seps_in_range := separators[separators < end]):
            first_sep = int(seps_in_range[0]) if first_sep is None else first_sep
            last_sep = int(seps_in_range[-1])
        if len(seps_in_range) < len(separators):
            split_end = int(separators[len(seps_in_range)])
        if split_end < size or (first_sep is None and block_end >= end):
            break
    if first_sep is None:
        return None
    if split_end - last_sep > end - start:
        content = _read(file, first_sep + 1, last_sep + 1) + _read_long_record(
            file, last_sep + 1, split_end, is_array=context is not None
        )
    else:
        content = _read(file, first_sep + 1, split_end)
    if context is None or (first_sep < 0 and split_end == size):
        return first_sep + 1, content
    bracketed = b"[" * (first_sep >= 0) + content + b"]" * (split_end < size)
    # An empty split means a comma had no adjacent element, so keep the result malformed.
    return first_sep + 1, (
        b"[,]" if re.fullmatch(rb"\s*\[\s*\]\s*", bracketed) else bracketed
    )


def _read_long_record(file: BinaryIO, start: int, end: int, is_array: bool) -> bytes:
    """Read a long range with no separators as one record, or return a short malformed placeholder if it is not one.

    Only the outline is buffered during this check, so a corrupt upload of any size is rejected in bounded memory.
    """
    outline = b""
    positions = []
    record_depth = int(is_array)
    depth = int(is_array and start > 0)
    for offset, block, _, depths in _scan_structure(
        file, start, end, Context(depth=depth)
    ):
        byte_values = np.frombuffer(block, np.uint8)
        is_top_level = np.minimum(depths, np.append(depth, depths[:-1])) <= record_depth
        indices = np.flatnonzero(
            is_top_level & ~np.isin(byte_values, list(_WHITESPACE))
        )[: _MAX_OUTLINE_BYTES + 1]
        depth = depths[-1]
        outline = outline + byte_values[indices].tobytes()
        positions = [*positions, *(indices + offset).tolist()]
        if len(outline) > _MAX_OUTLINE_BYTES:
            break
    if not (_ELEMENT_OUTLINE if is_array else _LINE_OUTLINE).fullmatch(outline):
        return b"?" if _is_utf8(file, start, end) else b"\xff"
    if (brace_idx := outline.find(b"{")) < 0:
        return outline
    if positions[brace_idx + 1] - positions[brace_idx] > _MAX_VALUE_BYTES:
        raise OSError(
            f"the record at byte {positions[brace_idx]} is larger than any value that Spark can hold"
        )
    return (
        outline[:brace_idx]
        + _read(file, positions[brace_idx], positions[brace_idx + 1])
        + outline[brace_idx + 1 :]
    )


def _find_separators(
    file: BinaryIO, start: int, end: int, context: Context | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's end offset and the offsets of its record separators."""
    if context is None:
        for offset, block in _read_blocks(file, start, end):
            yield offset + len(block), offset + np.flatnonzero(
                np.frombuffer(block, np.uint8) == ord("\n")
            )
        return
    for offset, block, quoted, depths in _scan_structure(file, start, end, context):
        is_comma = np.frombuffer(block, np.uint8) == ord(",")
        yield offset + len(block), offset + np.flatnonzero(
            is_comma & ~quoted & (depths == 1)
        )


def _scan_structure(
    file: BinaryIO, start: int, end: int, context: Context
) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Yield each block's offset, its bytes with escaped quotes masked, and the parser context after each byte."""
    is_escaped = _is_escaped(file, start)
    for offset, block in _read_blocks(file, start, end):
        block = (
            (b"\\" * is_escaped + block)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")[is_escaped:]
        )
        quoted = (
            np.logical_xor.accumulate(np.frombuffer(block, np.uint8) == ord('"'))
            ^ context.quoted
        )
        depths = (
            np.cumsum(np.frombuffer(block.translate(_DEPTH_DELTAS), np.int8) * ~quoted)
            + context.depth
        )
        yield offset, block, quoted, depths
        is_escaped = block.endswith(b"\\")
        context = Context(quoted[-1], depths[-1])


def _is_escaped(file: BinaryIO, place: int) -> bool:
    """Return whether the byte at offset ``place`` is preceded by an odd number of backslashes."""
    run_start = place
    while run_start:
        block = _read(file, max(run_start - 4_096, 0), run_start)
        run_start -= len(block) - len(stripped := block.rstrip(b"\\"))
        if stripped:
            break
    return (place - run_start) % 2 == 1


def _is_utf8(file: BinaryIO, start: int, end: int) -> bool:
    try:
        return all(
            codecs.iterdecode(
                (block for _, block in _read_blocks(file, start, end)), "utf-8"
            )
        )
    except UnicodeDecodeError:
        return False


def _read_blocks(file: BinaryIO, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    for offset in range(start, end, _BLOCK_BYTES):
        if block := _read(file, offset, min(offset + _BLOCK_BYTES, end)):
            yield offset, block


def _read(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)
