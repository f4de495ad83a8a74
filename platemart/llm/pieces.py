"""SentencePiece encoding and decoding, with document-level n-best segmentation.

Texts are split into chunks at byte boundaries that no piece can span, and each distinct chunk in a batch is segmented
once. A document's ``n`` best segmentations differ from its best only in the ``n - 1`` chunks with the smallest margin
between their best and second-best scores, so the backward search only visits those chunks.
"""

import os
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, concat, reverse, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemart.errors import InputError
from platemart.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty
from platemart.llm.lattice import Lattice, build_trie

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_ENCODED_SCHEMA = """ids array<int>, score double,
    alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>,
    round_trip boolean"""

# Scores are quantised to multiples of this value, so sums are exact and ties do not depend on summation order.
_SCORE_UNIT = 2.0**-20

# Limit the batch size, since a lattice uses about 100 bytes of memory per byte of text.
_SLICE_BYTES = 1 << 20


class Vocabulary:
    """Pieces and their log probabilities. ``byte_ids`` holds the ids of the 256 byte-fallback pieces."""

    def __init__(
        self,
        piece_to_id: dict[bytes, int],
        byte_ids: list[int],
        scores: np.ndarray,
        leading_space: bool,
    ) -> None:
        self.trie = build_trie(piece_to_id)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.leading_space = leading_space
        self.scores = np.append(np.round(scores / _SCORE_UNIT) * _SCORE_UNIT, -np.inf)
        id_to_piece = {id_: piece for piece, id_ in piece_to_id.items()} | {
            id_: bytes([b]) for b, id_ in enumerate(byte_ids)
        }
        self.surfaces = pa.array(
            [id_to_piece.get(id_, b"") for id_ in range(len(scores) + 1)], pa.binary()
        )
        # Byte pairs that must not be split because they occur within a piece or a multi-byte UTF-8 character.
        self.inseparable = np.zeros((256, 256), bool)
        self.inseparable[:, 0x80:0xC0] = True
        for pair in {pair for piece in piece_to_id for pair in pairwise(piece)}:
            self.inseparable[pair] = True

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries shared by all segmentations. Return the chunks and each text's offset into them."""
        if self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        data, offsets = to_byte_buffer(texts)
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~self.inseparable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids, offsets = flatten(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        empty_piece_id = len(self.surfaces) - 1
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < empty_piece_id), ids, empty_piece_id)
        )
        byte_strings = pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist()
        texts = [
            text.removeprefix(b" " * self.leading_space).decode(errors="replace")
            for text in byte_strings
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback, by default the one in the folder named by ``TOKENIZER_DIR``.

    A unigram model's scores are used as they are. A BPE model stores merge ranks, which cannot be added up, so its
    pieces get probabilities by Zipf's law from their ids. Its best path need not be the one that merging would take.
    The model's normalisation rules are not applied, so that decoding restores every text exactly.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a SentencePiece model file, or set TOKENIZER_DIR")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise InputError(f"{path} has no byte fallback, so it cannot spell every text")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        id_ for id_ in ids if not any(is_special(id_) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(id_) for id_ in ids])
    if np.array_equal(scores, np.round(scores)):
        frequencies = 1 / (np.array(ids) + 1)
        scores = np.log(frequencies / frequencies[normal_ids].sum())
    scores[byte_ids] = scores[normal_ids].min() - 10
    piece_to_id = {
        model.id_to_piece(id_).replace(SPACE_MARK, " ").encode(): id_
        for id_ in normal_ids
    }
    return Vocabulary(
        piece_to_id,
        byte_ids,
        scores,
        model.encode("a", out_type=str)[0].startswith(SPACE_MARK),
    )


def _next_best_segmentations(
    lattice: Lattice,
    chunk_codes: np.ndarray,
    ids: np.ndarray,
    id_offsets: np.ndarray,
    best_score: float,
    n: int,
) -> list[tuple]:
    """Return up to ``n`` next-best segmentations of one document as ``(score, edits)`` pairs.

    The best segmentation of the document's chunk ``k`` is ``ids[id_offsets[k] : id_offsets[k + 1]]``.
    """
    if not n or not len(chunk_codes):
        return []
    margins = lattice.leads[chunk_codes]
    candidates = np.flatnonzero(
        margins <= np.partition(margins, min(n, len(margins)) - 1)[:n].max()
    )
    ambiguous_chunks = np.sort(
        candidates[np.argsort(margins[candidates], kind="stable")[:n]]
    ).tolist()
    best_spans = [
        (
            id_offsets.item(k) - id_offsets.item(0),
            ids[id_offsets[k] : id_offsets[k + 1]].tolist(),
        )
        for k in ambiguous_chunks
    ]
    alternatives = []
    for score_gap, path in islice(
        lattice.ranked_paths(chunk_codes[ambiguous_chunks].tolist()), n + 1
    ):
        if edits := [
            (start, len(old_ids), new_ids)
            for (start, old_ids), new_ids in zip(best_spans, path)
            if new_ids != old_ids
        ]:
            alternatives.append((best_score - score_gap, edits))
    return alternatives[:n]


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list:
    chunks, chunk_offsets = vocabulary.chunks(texts)
    encoded_chunks = chunks.dictionary_encode()
    chunk_codes = encoded_chunks.indices.to_numpy()
    lattice = Lattice(
        encoded_chunks.dictionary,
        vocabulary.trie,
        vocabulary.byte_ids,
        vocabulary.scores,
    )
    path_ids, path_offsets = lattice.best_paths()
    lengths = np.diff(path_offsets)[chunk_codes]
    id_offsets = lengths_to_offsets(lengths)
    ids = path_ids[
        np.arange(id_offsets[-1])
        + np.repeat(path_offsets[chunk_codes] - id_offsets[:-1], lengths)
    ]
    scores = np.bincount(
        offsets_to_parent_indices(chunk_offsets),
        lattice.best_scores[chunk_codes],
        len(texts),
    ).astype(float)
    alternatives = [
        _next_best_segmentations(
            lattice,
            chunk_codes[start:end],
            ids,
            id_offsets[start : end + 1],
            score,
            n_best - 1,
        )
        for (start, end), score in zip(
            pairwise(chunk_offsets.tolist()), scores.tolist()
        )
    ]
    id_lists = to_list_array(pa.array(ids), id_offsets[chunk_offsets])
    return [id_lists, scores, alternatives, pc.equal(vocabulary.spell(id_lists), texts)]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Encode each row of ``docs`` as ``doc_id``, the best ``ids``, their ``score``, ``alternatives`` and ``round_trip``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first. Each is stored as a list of edits
    to ``ids``, which :func:`alternative_ids` applies. ``round_trip`` is true if ``ids`` decode to the original text.

    A null or empty text gets no ids and a score of zero. Long texts are not truncated. Ties are broken in favour of
    the segmentation with the shorter last piece. Every input row yields one output row, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    if n_best < 1:
        raise InputError("n_best must be at least 1")
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_ENCODED_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=_SLICE_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], *_encode_batch(batch["text"], vocabulary, n_best)],
                schema=arrow_schema,
            )

    return texts.mapInArrow(encode_partition, schema)


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Apply the edits of ``alternative`` to ``ids`` to get its full id sequence, or null if ``alternative`` is null."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(alternative["edits"]), ids, apply_edit)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control, unknown, null and out-of-range ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists)

    return decode_pieces(ids)
