"""Vectorized parsing of the tuples in replication messages into cells.

Each cell's offset depends on the length of the previous cell, which is slow to evaluate with Spark
expressions. This module parses a whole Arrow batch one column at a time instead, so the Python
loop runs once per column rather than once per message.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CELLS_TYPE = "ARRAY<STRUCT<column_no: INT, content: BINARY>>"
_TUPLES_SCHEMA = f"width INT, cells {CELLS_TYPE}, old_width INT, old_cells {CELLS_TYPE}, key_only BOOLEAN"

# Serialize this module with the UDF, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TupleBatch(NamedTuple):
    """Parsed tuples for a batch, one per message."""

    found: np.ndarray
    width: pa.Array
    cells: pa.Array
    end: np.ndarray


def split_tuples(payload: Column, body: Column) -> Column:
    """Parse the tuples of an insert, update or delete whose relation id is at position ``body``.

    The result is null for a malformed message, and otherwise a struct of:

    - ``width`` and ``cells``: the column count and cells of the new row, or a delete's old row.
      A null column has a null ``content``; an unchanged column has no cell.
    - ``old_width`` and ``old_cells``: the same for an update's old row, if present.
    - ``key_only``: whether the old row contains only the key columns.
    """
    return arrow_udf(_split_messages, _TUPLES_SCHEMA)(payload, body)


def _split_messages(payload: pa.Array, body: pa.Array) -> pa.Array:
    messages = payload.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = messages.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[messages.offset :][
        : len(messages) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)
    start = offsets[:-1]
    end = offsets[1:]

    def byte_matches(position: np.ndarray, choices: bytes) -> np.ndarray:
        return (position < end) & np.isin(
            data.take(position, mode="clip"), list(choices)
        )

    marker_pos = start + body.to_numpy() + 3
    has_old = byte_matches(marker_pos, b"KO")
    is_delete = byte_matches(start, b"D")
    old_tuples = _split(data, marker_pos + 1, end, byte_matches(start, b"U") & has_old)
    main_marker_pos = np.where(old_tuples.found, old_tuples.end, marker_pos)
    has_main = np.where(is_delete, has_old, byte_matches(main_marker_pos, b"N"))
    main_tuples = _split(data, main_marker_pos + 1, end, has_main)
    fields = {
        "width": main_tuples.width,
        "cells": main_tuples.cells,
        "old_width": old_tuples.width,
        "old_cells": old_tuples.cells,
        "key_only": pa.array(byte_matches(marker_pos, b"K")),
    }
    malformed = pa.array(~main_tuples.found)
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=malformed
    )


def _split(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, has_tuple: np.ndarray
) -> _TupleBatch:
    """Parse a column count, then each cell: 'n' (null), 'u' (unchanged) or 't' (length, text)."""
    position = start + 2
    found = has_tuple & (position <= end)
    width = _read_uint(data, start, 2)
    rows = np.flatnonzero(found & (width > 0))
    column_no = 1
    spans = [np.empty((4, 0), np.int64)]
    while rows.size:
        cell_start = position[rows]
        marker = data.take(cell_start, mode="clip")
        cell_end = cell_start + np.where(
            marker == ord("t"), 5 + _read_uint(data, cell_start + 1, 4), 1
        )
        is_valid = (cell_end <= end[rows]) & np.isin(marker, list(b"nut"))
        found[rows], position[rows] = is_valid, cell_end
        cells = np.stack([rows, np.full_like(rows, column_no), cell_start, cell_end])
        spans.append(cells[:, is_valid & (marker != ord("u"))])
        rows = rows[is_valid & (width[rows] > column_no)]
        column_no = column_no + 1
    cells = _build_cell_lists(data, len(start), np.concatenate(spans, axis=1))
    return _TupleBatch(found, pa.array(width, pa.int32(), mask=~found), cells, position)


def _build_cell_lists(
    data: np.ndarray, message_count: int, spans: np.ndarray
) -> pa.Array:
    """Group cell spans (message index, column number, start, end) into one list per message."""
    message_idx, column_no, start, end = spans[:, np.argsort(spans[2])]
    # View the batch as alternating values and gaps to avoid copying bytes before the take().
    offsets = np.append(
        np.column_stack([np.minimum(start + 5, end), end]).ravel(), len(data)
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    values = segments.take(pa.array(2 * np.arange(len(start)), mask=end - start == 1))
    cells = pa.StructArray.from_arrays(
        [pa.array(column_no, pa.int32()), values.cast(pa.binary())],
        ["column_no", "content"],
    )
    list_offsets = np.searchsorted(message_idx, np.arange(message_count + 1))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), cells)


def _read_uint(data: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
    byte_values = data.take(position[:, None] + np.arange(size), mode="clip")
    return byte_values @ (256 ** np.arange(size - 1, -1, -1))
