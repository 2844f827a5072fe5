"""Tests that splitting a JSON file into arbitrary byte ranges never drops, duplicates or alters records.

The malformed files are synthetic test data.
"""

import json
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.sources.file_tasks import (
    ArrowFileStore,
    cut_content,
    read_range,
    survey_range,
)
from millwright.sources.pieces import accumulate_contexts

# Strings containing JSON delimiters that could be mistaken for record boundaries.
TEXTS = st.lists(
    st.sampled_from(
        ["},{", "}, {", '{"a', '"', "\\", ":", ",", "]", " ", "\n", "é", "a"]
    )
).map("".join)
NESTED = st.lists(
    st.fixed_dictionaries({"a": TEXTS | st.just([{"b": 1}, {"b": 2}])}), max_size=4
)
VALUES = TEXTS | st.integers() | st.none() | NESTED
RECORDS = st.lists(st.dictionaries(TEXTS, VALUES, max_size=3), min_size=1, max_size=8)


def read_in_ranges(path, length: int) -> list[tuple]:
    store = ArrowFileStore(f"file:{path.parent}")
    file_args = (store, path.name, path.name, *store.status(path.name))
    offsets = range(0, path.stat().st_size, length)
    ranges = zip(
        offsets,
        accumulate_contexts(
            next(survey_range(*file_args, start, length))[-3:] for start in offsets
        ),
    )
    return [
        row
        for start, context in ranges
        for row in read_range(*file_args, start, length, **context._asdict())
    ]


def split_into_pieces(path, text: str, length: int) -> list[bytes]:
    path.write_bytes(text.encode())
    rows = read_in_ranges(path, length)
    assert rows == list(cut_content(path.name, text.encode(), length))
    return [content for _, _, content, _, _ in rows]


def is_array_of_objects(text: str | bytes) -> bool:
    try:
        return isinstance(parsed := json.loads(text), list) and all(
            isinstance(record, dict) for record in parsed
        )
    except ValueError:
        return False


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(records=RECORDS, indent=st.sampled_from([None, 0, 2]), length=st.integers(1, 90))
def test_splitting_json_array_preserves_records(
    tmp_path_factory, records, indent, length
):
    text = json.dumps(records, indent=indent, ensure_ascii=False)
    chunks = split_into_pieces(
        tmp_path_factory.getbasetemp() / "array.json", text, length
    )
    assert [record for chunk in chunks for record in json.loads(chunk)] == records


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    records=RECORDS,
    newline=st.sampled_from(["\n", "\r\n", "\n\n"]),
    length=st.integers(1, 90),
)
def test_splitting_jsonl_preserves_lines_ignoring_surrounding_whitespace(
    tmp_path_factory, records, newline, length
):
    text = "".join(
        json.dumps(record, ensure_ascii=False) + newline for record in records
    )
    lines = b"\n".join(
        split_into_pieces(tmp_path_factory.getbasetemp() / "lines.json", text, length)
    ).split(b"\n")
    assert [line.strip() for line in lines] == [
        line.strip() for line in text.encode().split(b"\n")
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    records=RECORDS,
    index=st.integers(0),
    replacement=st.sampled_from(["", *',"[]{}\\x']),
    length=st.integers(5, 90),
)
def test_malformed_array_yields_malformed_chunk(records, index, replacement, length):
    valid_json = json.dumps(records)
    index = 1 + index % (len(valid_json) - 1)
    text = valid_json[:index] + replacement + valid_json[index + 1 :]
    chunks = [
        content for _, _, content, _, _ in cut_content("a.json", text.encode(), length)
    ]
    assert all(map(is_array_of_objects, chunks)) == is_array_of_objects(text)


@pytest.mark.parametrize("length", [1 << 20, 4 << 20])
def test_large_nested_array_is_not_split(tmp_path, length):
    records = [{"id": 1}, {"id": 2, "parts": [{"code": "x" * 30}] * 250_000}, {"id": 3}]
    chunks = split_into_pieces(tmp_path / "array.json", json.dumps(records), length)
    assert [record for chunk in chunks for record in json.loads(chunk)] == records


@pytest.mark.parametrize(
    ("opening", "unit"),
    [(b"", b'{"id": 1}'), (b"[", b'{"id": 1}'), (b'{"id": "', b"unclosed ")],
)
def test_long_malformed_line_is_not_fully_loaded_into_memory(tmp_path, opening, unit):
    (path := tmp_path / "broken.json").write_bytes(opening + unit * 3_000_000)
    tracemalloc.start()
    try:
        rows, (_, peak_bytes) = (
            read_in_ranges(path, 1 << 20),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert [content for _, _, content, _, _ in rows] == [b"?"]
    assert peak_bytes < path.stat().st_size / 2
