"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from platemart.errors import InputError
from platemart.llm.batches import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern: contractions and runs of letters, digits, symbols or whitespace are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_SPLIT_PATTERN = r"(?s).+"

# The rank file is shipped to every executor, so cap its size. The largest public files are about 4 MB.
MAX_RANK_FILE_BYTES = 1 << 25

# Safe split points: the start of a whitespace run, and between a letter and punctuation. No pre-token crosses them,
# and no earlier one depends on what follows. The latter case only uses characters whose class is stable across
# Unicode versions.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])[!-/:-@、。！，？]"
)

# tiktoken's regex engine uses one stack entry per character of a whitespace run and overflows at a million.
_MAX_WHITESPACE_RUN = 1 << 14
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_MAX_WHITESPACE_RUN},}}(?!\P{{White_Space}})"
)


@lru_cache(maxsize=4)
def _get_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding from the rank file contents, cached per Python worker."""
    fields = rank_file.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if sorted(ranks.values()) != list(range(len(ranks))) or not all(
        bytes([byte]) in ranks for byte in range(256)
    ):
        raise ValueError(
            "the ranks must count from 0 without gaps and include all 256 single bytes"
        )
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache(maxsize=4)
def _token_byte_lengths(rank_file: bytes) -> np.ndarray:
    """Return the byte length of each token, indexed by id, with a trailing 0 for null and unknown ids."""
    encoding = _get_encoding(rank_file, SPLIT_PATTERN)
    return np.array(
        [*map(len, encoding.decode_tokens_bytes(range(encoding.n_vocab))), 0]
    )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters, preserving its pre-tokens."""
    start = 0
    while len(text) > start + chunk_chars and (
        boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class ByteTokenizer:
    """Byte-level BPE tokenizer backed by the contents of a rank file.

    Texts are encoded in chunks of about ``chunk_chars`` characters. Chunking does not affect the token ids.
    """

    rank_file: bytes
    chunk_chars: int = 1 << 16

    def _parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield the chunks of ``text`` in order, each with its pre-tokenization pattern."""
        start = 0
        for whitespace_run in (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) >= _MAX_WHITESPACE_RUN
            else ()
        ):
            yield from (
                (chunk, SPLIT_PATTERN)
                for chunk in split_at_safe_boundaries(
                    text[start : whitespace_run.start()], self.chunk_chars
                )
            )
            yield whitespace_run[0], _NO_SPLIT_PATTERN
            start = whitespace_run.end()
        yield from (
            (chunk, SPLIT_PATTERN)
            for chunk in split_at_safe_boundaries(text[start:], self.chunk_chars)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        ids = array("i")
        offsets = [0]
        get_encoding = cache(partial(_get_encoding, self.rank_file))
        for text in texts.to_pylist():
            for chunk, pattern in self._parts(text):
                ids.fromlist(get_encoding(pattern).encode_ordinary(chunk))
            offsets.append(len(ids))
        return to_list_array(pa.array(np.array(ids, np.int32)), np.array(offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes. Null lists stay null; null and unknown ids are skipped."""
        encoding, (ids, offsets) = _get_encoding(
            self.rank_file, SPLIT_PATTERN
        ), flatten(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < encoding.n_vocab)
        ids, offsets = ids[in_vocab], lengths_to_offsets(in_vocab)[offsets]
        decoded = [
            encoding.decode_bytes(ids[start:end].tolist())
            for start, end in pairwise(offsets)
        ]
        return pa.array(
            decoded, pa.binary(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def spans(self, id_lists: pa.Array) -> pa.Array:
        """Return each token's ``start`` and ``end`` byte offsets within its decoded list. Null lists stay null."""
        token_lengths, (ids, offsets) = _token_byte_lengths(self.rank_file), flatten(
            id_lists
        )
        byte_offsets = lengths_to_offsets(
            token_lengths[
                np.clip(ids.fill_null(-1).to_numpy(), -1, len(token_lengths) - 1)
            ]
        )
        row_starts = np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
        spans = pa.StructArray.from_arrays(
            [byte_offsets[:-1] - row_starts, byte_offsets[1:] - row_starts],
            ["start", "end"],
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), spans, mask=id_lists.is_null()
        )


def load_tokenizer(rank_file: str | None = None) -> ByteTokenizer:
    """Load a local ``.tiktoken`` file, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "name a rank file, or set TOKENIZER_DIR to the folder of the default one"
        )
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    try:
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"it has more than {MAX_RANK_FILE_BYTES} bytes")
        _get_encoding(content := path.read_bytes(), SPLIT_PATTERN)
    except (OSError, ValueError) as error:
        raise InputError(f"{path} cannot be used as a rank file: {error}") from error
    return ByteTokenizer(content)


def encode_texts(
    docs: DataFrame, tokenizer: ByteTokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, token ``ids`` and, optionally, their ``decoded`` bytes.

    There are no special tokens, so their string forms are encoded as ordinary text. Null or empty text yields no ids,
    and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated, and ties between merges go to the leftmost.
    Duplicate rows and rows with a null id are preserved. Other columns are ignored, and empty input yields empty
    output. No shuffle is required.
    """
    texts = docs.select("doc_id", make_valid_utf8(null_to_empty("text")).alias("text"))
    result_fields = StructType.fromDDL(
        "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    )
    schema = StructType([texts.schema["doc_id"], *result_fields])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids = tokenizer.encode(batch["text"])
            decoded = [tokenizer.decode(ids)] if with_decoded else []
            yield pa.record_batch([batch["doc_id"], ids, *decoded], schema.names)

    return texts.mapInArrow(encode_batches, schema)


def decode_ids(ids: Column, tokenizer: ByteTokenizer) -> Column:
    """Apply :meth:`ByteTokenizer.decode` to a column. The result is binary because ids may end mid-character."""

    @arrow_udf("binary")
    def decode_bytes(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return decode_bytes(ids)


def token_spans(ids: Column, tokenizer: ByteTokenizer) -> Column:
    """Apply :meth:`ByteTokenizer.spans` to a column, to locate a passage's tokens without re-encoding the text.

    Offsets are zero-based, end-exclusive UTF-8 byte positions. A null or unknown id has an empty span.
    """

    @arrow_udf("array<struct<start: bigint, end: bigint>>")
    def byte_spans(id_lists: pa.Array) -> pa.Array:
        return tokenizer.spans(id_lists)

    return byte_spans(ids)
