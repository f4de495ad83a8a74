"""Helpers for code that works on Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of about this size, which bounds a task's memory. A longer text is a slice of its own.
SLICE_BYTES = 1 << 21


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``column``, which must not be null."""
    for batch in batches:
        if batch.num_rows:
            filled = (
                np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
                // size
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(filled)), batch.num_rows]
            ):
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1 << 18
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that never cut through a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = np.flatnonzero(run_start_mask(batch[key].to_numpy())).max(
            initial=0
        )
        if last_key_start and sum(map(len, held)) + last_key_start >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last_key_start)])
            held, batch = [], batch.slice(last_key_start)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of ``lists`` end to end, and their offsets. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(elements: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The reverse of :func:`flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def to_byte_buffer(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` end to end, each between ``before`` and ``after``, and their offsets."""
    framed = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    offsets = lengths_to_offsets(pc.binary_length(framed).to_numpy())
    return np.frombuffer(framed.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space, with A to Z in lower case, and where each text's words start."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return flatten(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def dictionary_encode_terms(
    texts: pa.Array, ascii_letters: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms, which of them stands at each position, and where each text's positions start.

    A term is a longest run of ``ascii_letters`` and characters beyond ASCII, after A to Z are put in lower case.
    """
    data, offsets = to_byte_buffer(pc.ascii_lower(texts), after=b" ")
    in_term = (
        np.isin(np.arange(256), list(ascii_letters.encode())) | (np.arange(256) > 127)
    )[data]
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    encoded = to_binary_array(
        data[in_term], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return (
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def lookup_indices(values: pa.Array | np.ndarray, among: pa.Array) -> np.ndarray:
    """The position of each value in ``among``, or -1."""
    return pc.index_in(values, value_set=among).fill_null(-1).to_numpy()
