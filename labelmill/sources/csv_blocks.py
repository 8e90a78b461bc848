"""Record boundary detection, the only CSV parsing step that must process lines sequentially.

It runs on executors over byte arrays. ``csv_lines`` supplies the lines and consumes the records.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_RECORDS_PER_GROUP = 10_000
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".deflate", ".lz4", ".snappy")

RECORD_GROUP_FIELDS = pa.schema(
    {
        "first": pa.int64(),
        "records": pa.list_(pa.string()),
        "decodable": pa.bool_(),
        "unclosed": pa.bool_(),
    }
)
_LOCATION_FIELDS = pa.schema(
    {
        "file_path": pa.string(),
        "block": pa.int64(),
        "part_of": pa.int64(),
        "lost_mark": pa.bool_(),
    }
)


class Block(NamedTuple):
    """An input split: the byte range of a file whose lines are read by one task."""

    file_path: str
    file_size: int
    start: int
    length: int


class BlockBoundaries(NamedTuple):
    """The parser state at a block's boundaries.

    If the block's first record began in an earlier block, ``continues`` is that block's start
    offset. ``ends_file`` is only set for a block that ends inside quotes (``open``), and
    ``unclosed_since`` is then the start offset of the block where the unterminated record began.
    ``lost_mark`` and ``added_line_feed`` indicate whether Spark's line reader stripped a byte-order
    mark (BOM) or appended a trailing LF.
    """

    continues: int | None = None
    open: bool = False
    ends_file: bool = False
    unclosed_since: int | None = None
    lost_mark: bool = False
    added_line_feed: bool = False


def find_record_ends(data: np.ndarray, starts_inside: bool) -> tuple[np.ndarray, bool]:
    """Return exclusive record end offsets in LF-terminated data, and whether it ends in quotes."""
    quotes = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    # An even-length run of quotes preserves the quote state. An odd-length run toggles it right
    # after a comma or line break; elsewhere it closes a field or is literal, so it resets it.
    odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
    toggles = np.append(starts_inside, np.isin(data[odd_runs - 1], (_COMMA, _CR, _LF)))
    toggle_counts = np.cumsum(toggles)
    in_quotes = (
        toggle_counts - np.maximum.accumulate(toggle_counts * ~toggles)
    ) % 2 == 1

    newlines = np.flatnonzero((data == _LF) | (data == _CR))
    newlines = newlines[
        (data[newlines] == _LF) | (data.take(newlines + 1, mode="clip") != _LF)
    ]
    return newlines[~in_quotes[np.searchsorted(odd_runs, newlines)]] + 1, bool(
        in_quotes[-1]
    )


class RecordSplitter:
    """Splits consecutive chunks of complete lines into records, stripping line terminators."""

    def __init__(self, starts_inside: bool = False):
        self.inside = starts_inside
        self.bytes_seen = 0
        self._unfinished: list[bytes] = []

    def feed(self, chunk: bytes) -> pa.Array:
        """Consume a chunk and return the records that end in it."""
        ends, self.inside = find_record_ends(
            np.frombuffer(chunk, np.uint8), self.inside
        )
        self.bytes_seen += len(chunk)
        self._unfinished.append(chunk)
        if not len(ends):
            return _to_string_array(b"", [0])
        data = b"".join(self._unfinished)
        self._unfinished = [chunk[ends[-1] :]]
        return pc.ascii_rtrim(
            _to_string_array(data, np.append(0, ends + len(data) - len(chunk))), "\r\n"
        )

    def rest(self, *, added_line_feed: bool = False) -> pa.Array:
        """Return the buffered incomplete record as a single-element array."""
        data = b"".join(self._unfinished)
        return _to_string_array(data, [0, len(data) - added_line_feed])


def to_record_group(
    records: pa.Array, first_index: int, *, unclosed: bool = False
) -> dict:
    """Pack consecutive records into the columns of a single ``RECORD_GROUP_FIELDS`` row."""
    return {
        "first": [first_index],
        "records": pa.ListArray.from_arrays([0, len(records)], records),
        "decodable": [_is_utf8(records)],
        "unclosed": [unclosed],
    }


def to_record_groups(records: pa.Array, first_index: int) -> Iterator[dict]:
    """Yield ``to_record_group`` rows of at most ``_RECORDS_PER_GROUP`` records each."""
    for start in range(0, len(records), _RECORDS_PER_GROUP):
        yield to_record_group(
            records[start : start + _RECORDS_PER_GROUP], first_index + start
        )


def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its final quote state for both possible initial states."""
    for block, chunks in _blocks(batches):
        state_if_unquoted = False
        state_if_quoted = True
        has_record_end = False
        bytes_seen = 0
        for chunk in chunks:
            data = np.frombuffer(chunk, np.uint8)
            ends, next_state = find_record_ends(data, state_if_quoted)
            converged = state_if_unquoted == state_if_quoted
            state_if_unquoted = (
                next_state
                if converged
                else find_record_ends(data, state_if_unquoted)[1]
            )
            state_if_quoted = next_state
            has_record_end = has_record_end or len(ends) > 0
            bytes_seen = bytes_seen + len(chunk)
        summary = {
            "opens": state_if_unquoted,
            "stays_open": state_if_quoted,
            "closes": has_record_end,
            "seen": bytes_seen,
        }
        yield pa.RecordBatch.from_pylist([block._asdict() | summary])


def resolve_block_boundaries(
    summaries: Iterable[tuple],
) -> dict[Block, BlockBoundaries]:
    """Scan each file's block summaries in order and return the non-default boundaries by block."""
    resolved = {}
    for _, file_summaries in groupby(sorted(summaries), itemgetter(0)):
        boundaries, open_since, total_bytes = {}, None, 0
        for (
            *block_fields,
            opens,
            stays_open,
            has_record_end,
            bytes_seen,
        ) in file_summaries:
            block, starts_outside = Block(*block_fields), open_since is None
            boundaries[block] = BlockBoundaries(
                open_since, opens if starts_outside else stays_open
            )
            origin_offset = (
                block.start if starts_outside or has_record_end else open_since
            )
            open_since = origin_offset if boundaries[block].open else None
            total_bytes = total_bytes + bytes_seen
        file_boundaries = _infer_whole_file_boundaries(block, total_bytes)
        first = min(boundaries)
        last = max(boundaries)
        boundaries[first] = boundaries[first]._replace(
            lost_mark=file_boundaries.lost_mark
        )
        if boundaries[last].open:
            boundaries[last] = boundaries[last]._replace(
                ends_file=True,
                unclosed_since=open_since,
                added_line_feed=file_boundaries.added_line_feed,
            )
        resolved |= {
            block: state
            for block, state in boundaries.items()
            if state != BlockBoundaries()
        }
    return resolved


def cut_blocks(
    known: Mapping[Block, BlockBoundaries],
    textless: Container[tuple[str, int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split blocks into record groups, tagging cross-block fragments with their starting block.

    Each block's final quote state is checked against ``known``, defaulting to outside quotes. A
    file's first block always has the correct initial state, so either all of its blocks are split
    correctly or one of them raises.

    Fragments of a record whose file and starting block are in ``textless`` are validated as usual,
    but their text is replaced with null.
    """
    schema = pa.schema([*_LOCATION_FIELDS, *RECORD_GROUP_FIELDS])
    for block, chunks in _blocks(batches):
        location = dict(
            zip(
                _LOCATION_FIELDS.names,
                ([block.file_path], [block.start], [None], [False]),
            )
        )
        for group in _split_block(block, known.get(block, BlockBoundaries()), chunks):
            if "part_of" in group and (block.file_path, *group["part_of"]) in textless:
                group["records"] = [[None]]
            yield pa.RecordBatch.from_pydict(location | group, schema)


def _split_block(
    block: Block, boundaries: BlockBoundaries, chunks: Iterable[bytes]
) -> Iterator[dict]:
    continued_from = boundaries.continues
    record_count = 0
    splitter = RecordSplitter(starts_inside=continued_from is not None)
    for records in map(splitter.feed, chunks):
        if continued_from is not None and len(records):
            yield to_record_group(records[:1], 0) | {"part_of": [continued_from]}
            continued_from, records = None, records[1:]
        yield from to_record_groups(records, record_count)
        record_count += len(records)

    if block.length >= block.file_size:
        boundaries = _infer_whole_file_boundaries(block, splitter.bytes_seen)
        origin_offset = None
    elif splitter.inside == boundaries.open:
        origin_offset = block.start if continued_from is None else continued_from
    else:
        raise ValueError(
            f"An unexpected record crosses the end of a block of {block.file_path}"
        )
    if splitter.inside:
        fragment = splitter.rest(added_line_feed=boundaries.added_line_feed)
        yield to_record_group(fragment, record_count, unclosed=boundaries.ends_file) | {
            "part_of": [origin_offset]
        }
    if boundaries.lost_mark:
        yield to_record_group(_to_string_array(b"", [0]), record_count + 1) | {
            "lost_mark": [True]
        }


def _infer_whole_file_boundaries(block: Block, bytes_seen: int) -> BlockBoundaries:
    """Detect a stripped BOM or an appended LF by comparing the file size with the bytes read."""
    size_diff = (
        0
        if block.file_path.endswith(COMPRESSED_EXTENSIONS)
        else block.file_size - bytes_seen
    )
    return BlockBoundaries(
        ends_file=True, lost_mark=size_diff >= 2, added_line_feed=size_diff in (-1, 2)
    )


def _blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Block, Iterator[bytes]]]:
    """Group rows of the four ``Block`` fields plus a line into ``(block, line chunks)`` pairs."""

    def iter_chunks() -> Iterator[tuple[Block, bytes]]:
        for batch in batches:
            *block_cols, lines = batch.columns
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends
                for name in ("file_path", "start")
            ]
            for start, end in pairwise(
                sorted({0, *pa.concat_arrays(run_ends).to_pylist()})
            ):
                joined = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines), b"\n"
                )
                yield Block(*(column[start].as_py() for column in block_cols)), joined[
                    0
                ].as_py() + b"\n"

    for block, block_chunks in groupby(iter_chunks(), itemgetter(0)):
        yield block, map(itemgetter(1), block_chunks)


def _to_string_array(data: bytes, offsets: Iterable[int]) -> pa.Array:
    offset_array = np.asarray(offsets, np.int32)
    return pa.StringArray.from_buffers(
        len(offset_array) - 1, pa.py_buffer(offset_array), pa.py_buffer(data)
    )


def _is_utf8(strings: pa.Array) -> bool:
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True
