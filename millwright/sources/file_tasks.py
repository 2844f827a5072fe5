"""Per-file tasks for :class:`millwright.sources.files.FileStore`, run on executors with ``mapInArrow``.

These functions only perform raw file I/O. Most take one row's columns as arguments and yield plain tuples.
"""

from __future__ import annotations

import io
import os
import posixpath
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from millwright.sources.pieces import (
    Context,
    ContextDelta,
    accumulate_contexts,
    effect,
    first_non_whitespace_byte,
    piece,
)

Rows = Iterator[tuple]

_BATCH_ROWS = 4_096
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 64 << 10
# The overhead of listing a directory is roughly the cost of returning this many entries.
_FOLDER_ENTRIES = 100


class ArrowFileStore:
    """A directory on any file system. Always passes full paths to PyArrow so they cannot be mistaken for URIs."""

    def __init__(self, root: str):
        scheme, _, rest = root.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        self.files, base_dir = fs.FileSystem.from_uri(uri)
        self.folder = f"{base_dir.rstrip('/')}/"

    def status(self, path: str) -> tuple[int, int] | None:
        """Return a file's size and modification time, or None if the path is not a file."""
        file_info = self.files.get_file_info(self.folder + path)
        return (
            (file_info.size, file_info.mtime_ns // 1_000) if file_info.is_file else None
        )

    def open(self, path: str) -> BinaryIO:
        return io.BufferedReader(self.files.open_input_file(self.folder + path))

    def make_room_for(self, path: str) -> str:
        """Create a file's parent directory and return the file's full path."""
        self.files.create_dir(posixpath.dirname(self.folder + path))
        return self.folder + path

    def entries(self, path: str) -> Rows:
        """Yield each entry's path, size and mtime (path only for subdirectories). Local listings are streamed."""
        directory = (self.folder + path).rstrip("/")
        if isinstance(self.files, fs.LocalFileSystem):
            dir_entries = os.scandir(directory) if os.path.isdir(directory) else ()
            file_infos = (self.files.get_file_info(entry.path) for entry in dir_entries)
        else:
            file_infos = self.files.get_file_info(
                fs.FileSelector(directory, allow_not_found=True)
            )
        for entry in file_infos:
            if entry.is_file:
                yield entry.path.removeprefix(
                    self.folder
                ), entry.size, entry.mtime_ns // 1_000
            elif entry.type == fs.FileType.Directory:
                yield entry.path.removeprefix(self.folder), None, None


def arrow_task(
    func: Callable[..., Rows], schema: pa.Schema, root: str | None = None
) -> Callable:
    """Wrap ``func`` for ``mapInArrow``, with bounded output batches. If ``root`` is set, its store is passed first."""

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process_row = partial(func, ArrowFileStore(root)) if root else func
        rows, size = [], 0
        for kwargs in (row for batch in batches for row in batch.to_pylist()):
            for row in process_row(**kwargs):
                rows.append(row)
                size += sum(len(value) for value in row if isinstance(value, bytes))
                if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                    yield to_batch(rows)
                    rows, size = [], 0
        if rows:
            yield to_batch(rows)

    return task


def list_folder(store: ArrowFileStore, path: str, effort: int) -> Rows:
    """Yield files under a directory breadth-first. After about ``effort`` entries, yield the unvisited directories."""
    pending_dirs = deque([path])
    while pending_dirs and effort > 0:
        effort -= _FOLDER_ENTRIES
        for entry in store.entries(pending_dirs.popleft()):
            effort -= 1
            if entry[1] is None and effort > 0:
                pending_dirs.append(entry[0])
            else:
                yield entry
    yield from ((directory, None, None) for directory in pending_dirs)


def look_up(store: ArrowFileStore, path: str) -> Rows:
    """Yield the listing entry for a file, if it exists."""
    if status := store.status(path):
        yield path, *status


def survey_range(
    store: ArrowFileStore,
    name: str,
    path: str,
    size_bytes: int,
    modified: int,
    start: int,
    length: int,
) -> Rows:
    """Yield a byte range with its parser context delta.

    JSON Lines files need no delta. I/O errors are suppressed because they resurface when the range is read.
    """
    delta = ContextDelta(False, 0, 0)
    with suppress(OSError), store.open(path) as file:
        if first_non_whitespace_byte(file) != b"{":
            delta = effect(file, start, min(start + length, size_bytes))
    yield name, path, size_bytes, modified, start, *delta


def read_range(
    store: ArrowFileStore,
    name: str,
    path: str,
    size_bytes: int,
    modified: int,
    start: int,
    length: int,
    **context: int,
) -> Rows:
    """Yield the split for one byte range, and an error row if the read fails or the file has changed."""
    try:
        with store.open(path) as file:
            yield from _read_split(
                name, file, size_bytes, start, length, Context(**context)
            )
        if store.status(path) != (size_bytes, modified):
            yield name, start, None, None, "the file changed while it was being read"
    except OSError as error:
        yield name, start, None, None, f"the file could not be read: {error}"


def cut_content(name: str, content: bytes, length: int) -> Rows:
    """Yield all splits of an in-memory file."""
    file = io.BytesIO(content)
    starts = range(0, len(content) or 1, length)
    needs_contexts = len(starts) > 1 and first_non_whitespace_byte(file) != b"{"
    deltas = (effect(file, start, start + length * needs_contexts) for start in starts)
    for start, context in zip(starts, accumulate_contexts(deltas)):
        yield from _read_split(name, file, len(content), start, length, context)


def _read_split(
    name: str, file: BinaryIO, size: int, start: int, length: int, context: Context
) -> Rows:
    first_byte = first_non_whitespace_byte(file)
    if split := piece(
        file, start, start + length, size, None if first_byte == b"{" else context
    ):
        yield name, *split, first_byte, None


def move_file(
    store: ArrowFileStore, path: str, size_bytes: int, modified: int, target: str
) -> Rows:
    """Move a file unless it changed since it was listed or the target exists. Yield whether the source is gone.

    A task retried after executor loss may find that some of its files were already moved.
    """
    with suppress(OSError):
        if store.status(path) == (size_bytes, modified) and not store.status(target):
            store.files.move(store.folder + path, store.make_room_for(target))
    yield (not store.status(path),)


def write_file(
    store: ArrowFileStore, name: str, path: str, uploaded: int, content: bytes
) -> Rows:
    """Write ``content`` to a file unchanged and yield the file's metadata."""
    with store.files.open_output_stream(
        store.make_room_for(path), compression=None
    ) as file:
        file.write(content)
    yield name, path, uploaded


def line_writer(root: str) -> Callable:
    """Return a ``mapInArrow`` task that writes rows as lines and yields the file names. Rows must be sorted by path."""

    def write_files(rows: Iterator[dict]) -> Iterator[str]:
        store = ArrowFileStore(root)
        for (name, path), file_rows in groupby(rows, itemgetter("name", "path")):
            target = store.make_room_for(path)
            with store.files.open_output_stream(
                target, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                file.writelines(row["line"] + b"\n" for row in file_rows)
            yield name

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = write_files(row for batch in batches for row in batch.to_pylist())
        while name_batch := list(islice(names, _BATCH_ROWS)):
            yield pa.record_batch([name_batch], names=["name"])

    return task
