"""Segmentation lattices for text chunks over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

import bisect
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from airlens.llm.arrays import (
    sizes_to_bounds,
    span_coverage_mask,
    from_binary_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)

# This byte never occurs in UTF-8 text, so no piece can span it.
_SEPARATOR = 0xFF
_GROUP_BYTES = 1 << 15


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece ID, the byte fallback IDs, and a trie of the remaining pieces.

    Trie state ``i + 1`` is reached by the transition ``steps[i]``, encoded as ``256 * state + byte``. ``pieces[i + 1]``
    is the ID of the piece ending at that state, or -1 if there is none.
    """

    surfaces: pa.LargeBinaryArray
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    steps: pd.Index
    pieces: np.ndarray

    def matches(
        self, data: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and ID of every piece at ``positions``. Unknown characters fall back to bytes."""
        starts = positions
        states = np.zeros(len(positions), np.int64)
        length = 0
        matches = [(positions[:0], positions[:0], self.pieces[:0])]
        while len(starts):
            states = self.steps.get_indexer(256 * states + data[starts + length]) + 1
            active = np.flatnonzero(states)
            length = length + 1
            starts, states = starts[active], states[active]
            terminal = np.flatnonzero(self.pieces[states] >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + length,
                    self.pieces[states[terminal]],
                )
            )
        starts, ends, ids = map(np.concatenate, zip(*matches))
        char_matches = np.flatnonzero(self.is_character[ids])
        unknown = positions[
            ~span_coverage_mask(starts[char_matches], ends[char_matches], len(data))[
                positions
            ]
        ]
        return (
            np.append(starts, unknown),
            np.append(ends, unknown + 1),
            np.append(ids, self.byte_ids[data[unknown]]),
        )


class Lattice:
    """Lattices for a batch of chunks after the Viterbi forward pass. Nodes are positions in the concatenated chunks.

    ``forward[node]`` is the best score from the start of the node's chunk. For each chunk, ``scores`` holds the best
    path's score, ``best_ids`` sliced by ``best_bounds`` holds its piece IDs, and ``regrets`` holds the score margin
    over the second-best path.
    """

    def __init__(self, vocabulary: Vocabulary, chunks: pa.LargeBinaryArray):
        data, bounds = from_binary_array(chunks)
        sizes = np.diff(bounds)
        node_bounds = sizes_to_bounds(sizes + 1)
        self._firsts = node_bounds[:-1]
        self._lasts = node_bounds[1:] - 1
        positions = concat_ranges(self._firsts, sizes)
        starts, ends, ids = vocabulary.matches(
            np.insert(data, bounds[1:], _SEPARATOR), positions
        )

        # Edges that end at the same offset within their chunks are relaxed together.
        end_offsets = concat_ranges(0, sizes + 1)[ends]
        order = stable_argsort(end_offsets)
        self._starts, self._ends, self._ids = starts, ends, ids = (
            starts[order],
            ends[order],
            ids[order],
        )
        self._weights = vocabulary.scores[ids]
        self.forward = np.full(node_bounds[-1], -np.inf)
        self.forward[self._firsts] = 0.0
        for low, high in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(end_offsets[order])).tolist(), len(order)]
        ):
            np.maximum.at(
                self.forward,
                ends[low:high],
                self.forward[starts[low:high]] + self._weights[low:high],
            )
        self.scores = self.forward[self._lasts]
        self._trace_back(node_bounds)

    def _trace_back(self, node_bounds: np.ndarray) -> None:
        path_scores = self.forward[self._starts] + self._weights
        optimal_edges = np.flatnonzero(path_scores == self.forward[self._ends])
        backpointers = np.full(len(self.forward), len(path_scores))
        np.minimum.at(backpointers, self._ends[optimal_edges], optimal_edges)
        path_scores[backpointers[backpointers < len(path_scores)]] = -np.inf
        second_best_scores = np.full(len(self.forward), -np.inf)
        np.maximum.at(second_best_scores, self._ends, path_scores)

        on_path = np.zeros(len(self.forward), bool)
        nodes = self._lasts
        while len(nodes := nodes[backpointers[nodes] < len(path_scores)]):
            on_path[nodes] = True
            nodes = self._starts[backpointers[nodes]]
        path = np.flatnonzero(on_path)
        self.best_ids, self.best_bounds = self._ids[
            backpointers[path]
        ], np.searchsorted(path, node_bounds)
        self.regrets = np.full(len(self.scores), np.inf)
        np.minimum.at(
            self.regrets,
            parent_indices(self.best_bounds),
            self.forward[path] - second_best_scores[path],
        )

    def searcher(self) -> "PathSearch":
        """Build a ``PathSearch`` for n-best decoding of this lattice."""
        edges = stable_argsort(self._ends)
        edge_bounds = sizes_to_bounds(
            np.bincount(self._ends, minlength=len(self.forward))
        )
        columns = (
            self._starts[edges],
            self._ids[edges],
            self._weights[edges],
            self.forward,
            self._firsts,
            self._lasts,
        )
        return PathSearch(*map(memoryview, (edge_bounds, *columns)))


def viterbi(
    vocabulary: Vocabulary, chunks: pa.LargeBinaryArray
) -> tuple[np.ndarray, ...]:
    """Return the concatenated best-path piece IDs, plus each chunk's piece count, score and margin over second best.

    Chunks are processed in groups whose lattice fits in the CPU cache, and edges are not retained.
    """
    splits = np.flatnonzero(
        run_start_mask(from_binary_array(chunks)[1][:-1] // _GROUP_BYTES)
    )[1:].tolist()
    lattices = (
        Lattice(vocabulary, chunks[low:high])
        for low, high in itertools.pairwise([0, *splits, len(chunks)])
    )
    results = [
        (
            lattice.best_ids,
            np.diff(lattice.best_bounds),
            lattice.scores,
            lattice.regrets,
        )
        for lattice in lattices
    ]
    return tuple(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class PathSearch:
    """Lattice edges and forward scores, stored as memoryviews for fast scalar indexing.

    The incoming edges of a node start at ``edge_bounds[node]``.
    """

    edge_bounds: memoryview
    starts: memoryview
    ids: memoryview
    weights: memoryview
    forward: memoryview
    firsts: memoryview
    lasts: memoryview

    def best_paths(
        self, chunks: list[int], num_paths: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield up to ``num_paths`` paths through the sequence of chunks, best first.

        Each result is the score loss relative to the best path and the piece IDs for each chunk.

        Uses backward A* search. Each hypothesis is a path suffix, and the forward score of its current node is an exact
        heuristic for the best prefix. Every hypothesis therefore represents a full path, so the queue only needs
        ``num_paths`` entries.
        """
        tiebreaker = itertools.count(0, -1)
        queue = [(0.0, next(tiebreaker), len(chunks), None, None)]
        while queue and num_paths:
            loss, _, chunk_index, node, suffix = queue.pop(0)
            if node is None or node == self.firsts[chunks[chunk_index]]:
                chunk_index -= 1
                if chunk_index < 0:
                    paths = [[] for _ in chunks]
                    while suffix:
                        piece_chunk_index, piece_id, suffix = suffix
                        paths[piece_chunk_index].append(piece_id)
                    yield loss, paths
                    num_paths -= 1
                    continue
                node = self.lasts[chunks[chunk_index]]
            for edge in reversed(
                range(self.edge_bounds[node], self.edge_bounds[node + 1])
            ):
                start = self.starts[edge]
                new_loss = (
                    loss + self.forward[node] - self.forward[start] - self.weights[edge]
                )
                if len(queue) < num_paths or new_loss <= queue[-1][0]:
                    bisect.insort(
                        queue,
                        (
                            new_loss,
                            next(tiebreaker),
                            chunk_index,
                            start,
                            (chunk_index, self.ids[edge], suffix),
                        ),
                    )
                    del queue[num_paths:]
