"""Subword segmentation lattices with Viterbi and n-best decoding."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platemart.llm.batches import lookup_indices, to_byte_buffer

NO_PIECE = -1

# Sentinel prepended to every string. No piece contains this byte, so edges never cross string boundaries.
_START_MARKER = b"\xff"

# A vectorised step over all strings costs about as much as 100 scalar steps. Past the length of a normal word, the last
# few strings are therefore processed individually, in chunks of bytes.
_WORD_BYTES = 64
_FEW_STRINGS = 64
_STRETCH_BYTES = 1 << 14


class TrieLevel(NamedTuple):
    """All piece prefixes of one length: the key ``256 * parent + byte`` of each, and its piece id or ``NO_PIECE``."""

    keys: pa.Array
    pieces: np.ndarray


def build_trie(pieces: dict[bytes, int]) -> list[TrieLevel]:
    """Build a trie of ``pieces``, stored by level so that traversal can be vectorised across strings."""
    levels, parents = [], {b"": 0}
    for length in range(1, max(map(len, pieces)) + 1):
        prefixes = sorted({piece[:length] for piece in pieces if len(piece) >= length})
        keys = pa.array(
            [256 * parents[prefix[:-1]] + prefix[-1] for prefix in prefixes], pa.int32()
        )
        levels.append(
            TrieLevel(
                keys,
                np.array(
                    [pieces.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
                ),
            )
        )
        parents = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    return levels


def _find_edges(
    data: np.ndarray, trie: Sequence[TrieLevel], byte_ids: np.ndarray
) -> np.ndarray:
    """Return a matrix where ``edges[length - 1, end]`` is the piece of ``length`` bytes whose last byte is at ``end``.

    Characters that are not themselves in the vocabulary fall back to byte pieces.
    """
    rows = []
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int32)
    for level in trie:
        nodes = lookup_indices(256 * nodes + data[ends], level.keys)
        matched = np.flatnonzero(nodes >= 0)
        ends, nodes = ends[matched], nodes[matched]
        rows.append(np.full(len(data), NO_PIECE, np.int32))
        rows[-1][ends] = level.pieces[nodes]
        if not len(ends):
            break
        ends += 1
    edges = np.array(rows)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    widths = np.diff(char_starts, append=len(data))
    in_vocab = (widths <= len(edges)) & (
        edges[np.minimum(widths, len(edges)) - 1, char_starts + widths - 1] != NO_PIECE
    )
    needs_fallback = np.repeat(~in_vocab, widths)
    edges[0, needs_fallback] = byte_ids[data[needs_fallback]]
    return edges


class Lattice:
    """Segmentation lattices for a batch of non-empty strings, with a vectorised forward Viterbi pass.

    ``scores`` has one entry per piece, plus a trailing ``-inf`` that is indexed by ``NO_PIECE``.
    """

    def __init__(
        self,
        strings: pa.Array,
        trie: Sequence[TrieLevel],
        byte_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        data, offsets = to_byte_buffer(strings, _START_MARKER)
        data = np.append(data, np.uint8(_START_MARKER[0]))
        self._origins = offsets[:-1]
        self._ends = offsets[1:] - 1
        self._scores = scores
        self._edges = _find_edges(data, trie, byte_ids)
        self._forward = np.zeros(len(data))
        self._last_length = np.zeros(len(data), np.int32)
        self._margins, self._is_reached = (
            np.full(len(data), np.inf),
            self._edges.max(axis=0) != NO_PIECE,
        )
        self._run_forward()
        self._path_ends = self._trace_back()
        self._path_starts = np.searchsorted(self._path_ends, self._origins)
        # Each string's best path score, and its margin over the second-best path.
        self.best_scores = self._forward[self._ends]
        self.leads = np.minimum.reduceat(
            self._margins[self._path_ends], self._path_starts
        )

    def _run_forward(self) -> None:
        origins = self._origins
        sizes = self._ends - self._origins
        for depth in range(1, sizes.max(initial=0) + 1):
            origins = origins[sizes >= depth]
            sizes = sizes[sizes >= depth]
            if depth > _WORD_BYTES and len(origins) <= _FEW_STRINGS:
                for first, stop in zip(
                    (origins + depth).tolist(), (origins + sizes + 1).tolist()
                ):
                    for start in range(first, stop, _STRETCH_BYTES):
                        self._advance_alone(start, min(start + _STRETCH_BYTES, stop))
                return
            self._choose_edges(origins + depth, depth)

    def _choose_edges(self, positions: np.ndarray, max_length: int) -> None:
        """Select the best incoming edge at each position and record its margin over the second best.

        Forward scores must already be known at the positions where the edges start.
        """
        positions = positions[self._is_reached[positions]]
        edges = self._edges[:max_length]
        path_scores = (
            self._forward[positions - np.arange(1, len(edges) + 1)[:, None]]
            + self._scores[edges[:, positions]]
        )
        best_idx = path_scores.argmax(axis=0), np.arange(len(positions))
        self._forward[positions], self._last_length[positions] = (
            path_scores[best_idx],
            best_idx[0] + 1,
        )
        path_scores[best_idx] = -np.inf
        self._margins[positions] = self._forward[positions] - path_scores.max(axis=0)

    def _advance_alone(self, start: int, stop: int) -> None:
        """Compute forward scores for a chunk of one string in a scalar loop, then select all its edges at once."""
        base = max(start - len(self._edges), 0)
        chunk = self._edges[:, start:stop].T
        ends, rows = np.nonzero(chunk != NO_PIECE)
        edge_scores = self._scores[chunk[ends, rows]]
        ends = ends + start - base
        forward = self._forward[base:start].tolist() + [-np.inf] * (stop - start)
        for prev, end, edge_score in zip(
            (ends - rows - 1).tolist(), ends.tolist(), edge_scores.tolist()
        ):
            if (score := forward[prev] + edge_score) > forward[end]:
                forward[end] = score
        self._forward[base:stop] = forward
        self._choose_edges(np.arange(start, stop), len(self._edges))

    def _trace_back(self) -> np.ndarray:
        """Return the end positions of the pieces on the best paths, in ascending order."""
        on_path = np.zeros(len(self._forward), bool)
        positions = self._ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self._last_length[positions]
            positions = positions[self._last_length[positions] > 0]
        return np.flatnonzero(on_path)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all best paths, and each string's offset into them."""
        ends = self._path_ends
        return self._edges[self._last_length[ends] - 1, ends], np.append(
            self._path_starts, len(ends)
        )

    def ranked_paths(
        self, string_indices: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield paths through a sequence of strings, best first, as (score loss from the best, pieces per string).

        Uses a backward A* search. Forward scores are an exact heuristic for the remaining prefix, so each path that
        reaches the start is the next best. Ties favour the most recently pushed, and therefore longest, path.
        """
        tiebreaker = count(0, -1)
        heap = [
            (
                0.0,
                next(tiebreaker),
                len(string_indices) - 1,
                self._ends.item(string_indices[-1]),
                None,
            )
        ]
        while heap:
            loss, _, seq_idx, position, suffix = heapq.heappop(heap)
            if position == self._origins.item(string_indices[seq_idx]):
                if seq_idx == 0:
                    pieces: list[list[int]] = [[] for _ in string_indices]
                    while suffix:
                        piece_seq_idx, piece, suffix = suffix
                        pieces[piece_seq_idx].append(piece)
                    yield loss, pieces
                    continue
                seq_idx, position = seq_idx - 1, self._ends.item(
                    string_indices[seq_idx - 1]
                )
            for length, piece in enumerate(self._edges[:, position].tolist(), 1):
                if piece != NO_PIECE:
                    edge_loss = (
                        self._forward.item(position)
                        - self._forward.item(position - length)
                        - self._scores.item(piece)
                    )
                    heapq.heappush(
                        heap,
                        (
                            loss + edge_loss,
                            next(tiebreaker),
                            seq_idx,
                            position - length,
                            (seq_idx, piece, suffix),
                        ),
                    )
