"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for inner-product search on one shard.

Nodes are in random order, and each layer contains a prefix of the nodes in the layer below. A layer is an adjacency
array with one row of neighbours per node, padded with -1. Searches and insertions are vectorised in batches.
"""

import numpy as np

from airlens.llm.arrays import concat_ranges

# Searches or insertions per batch, sized to keep the working arrays in the CPU cache.
_BATCH_SIZE = 128
# Low mantissa bits left unused when a float32 value is stored as a float64.
_SPARE_BITS = 29
_MAX_DISTANCE = float(np.finfo(np.float32).max)


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _score_nodes(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes >= 0,
        (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        -np.inf,
    )


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer and return each query's top ``width`` nodes and scores, best first.

    The best unexpanded node in each beam is expanded until none remain. A beam is one sorted row of negated scores,
    each with its node id and an "unexpanded" flag packed into the spare mantissa bits.
    """
    beams = np.full((len(queries), width + layer.shape[1]), _MAX_DISTANCE)
    query_idx = np.arange(len(queries))
    tags = beams.view(np.int64)
    tag_mask = (1 << _SPARE_BITS) - 1
    # Each query's visited flags are preceded by a slot for the -1 padding, which is marked as visited.
    visited = np.zeros(len(queries) * (len(layer) + 1), bool)
    offsets = query_idx[:, None] * (len(layer) + 1) + 1
    visited[offsets - 1] = True
    candidates = np.pad(
        entry_points, [(0, 0), (0, layer.shape[1] - 1)], constant_values=-1
    )
    while True:
        unvisited = np.where(visited.take(offsets + candidates), -1, candidates)
        visited[offsets + candidates] = True
        beams[:, width:] = np.minimum(
            -_score_nodes(vectors, unvisited, queries), _MAX_DISTANCE
        )
        tags[:, width:] |= np.maximum(2 * unvisited + 1, 0)
        beams.sort(axis=1)
        unexpanded = (tags[:, :width] & 1).astype(bool)
        if not unexpanded.any():
            valid = beams[:, :width] < _MAX_DISTANCE
            return np.where(valid, (tags[:, :width] & tag_mask) >> 1, -1), np.where(
                valid, -beams[:, :width], -np.inf
            )
        best_idx = unexpanded.argmax(axis=1)
        tags[query_idx, best_idx] &= ~1
        candidates = layer[(tags[query_idx, best_idx] & tag_mask) >> 1]


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Select ``k`` neighbours from candidates sorted best first, using the HNSW diversity heuristic.

    Prefer candidates closer to the node being linked than to any already selected, then fill with the best pruned ones.
    """
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    selected = candidates >= 0
    for rank in range(candidates.shape[1] - 1):
        selected[:, rank + 1 :] &= ~(
            selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    return np.take_along_axis(
        candidates, np.argsort(~selected, axis=1, kind="stable")[:, :k], 1
    )


def _link_neighbours(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Link new nodes and their neighbours bidirectionally, pruning the links of nodes that exceed the maximum degree."""
    layer[new_nodes, : neighbours.shape[1]] = neighbours
    sources = np.repeat(new_nodes, neighbours.shape[1])
    targets = neighbours.ravel()
    missing = np.flatnonzero(
        (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
    )
    missing = missing[np.argsort(targets[missing], kind="stable")]
    nodes, starts, counts = np.unique(
        targets[missing], return_index=True, return_counts=True
    )
    # Bucket target nodes so that those with a similar number of new links are processed together.
    bucket_ids = np.ceil(np.log2(counts))
    for bucket_id in np.unique(bucket_ids):
        bucket = np.flatnonzero(bucket_ids == bucket_id)
        incoming = np.full((len(bucket), counts[bucket].max()), -1, np.int32)
        is_link = np.arange(incoming.shape[1]) < counts[bucket, None]
        incoming[is_link] = sources[
            missing[concat_ranges(starts[bucket], counts[bucket])]
        ]
        links = np.sort(np.hstack([layer[nodes[bucket]], incoming]), axis=1)[:, ::-1]
        overflow = links[:, layer.shape[1]] >= 0
        ranked = _select_top_k(
            links[overflow],
            _score_nodes(vectors, links[overflow], vectors[nodes[bucket[overflow]]]),
            links.shape[1],
        )
        links[overflow, : layer.shape[1]] = _select_diverse_neighbours(
            vectors, *ranked, layer.shape[1]
        )
        layer[nodes[bucket]] = links[:, : layer.shape[1]]


def build_layers(vectors: np.ndarray, links: int, width: int) -> list[np.ndarray]:
    """Build the HNSW layers, returned base first, selecting ``links`` neighbours per node from a beam of ``width``.

    The base layer allows twice as many neighbours, plus a link to the next node so that every node is reachable.
    """
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * links:
        sizes.append(sizes[-1] // links)
    layers = [
        np.full((size, links if level else 2 * links), -1, np.int32)
        for level, size in enumerate(sizes)
    ]
    n_inserted = 1
    while n_inserted < len(vectors):
        end = min(
            2 * n_inserted,
            n_inserted + _BATCH_SIZE,
            *(size for size in sizes if size > n_inserted)
        )
        new_nodes = np.arange(n_inserted, end, dtype=np.int32)
        new_vectors = vectors[n_inserted:end]
        # Nodes in the same batch cannot reach each other through the graph yet, so score them directly.
        peers = np.where(np.eye(len(new_nodes), dtype=bool), -1, new_nodes)
        peer_scores = np.where(peers >= 0, new_vectors @ new_vectors.T, -np.inf)
        nearest = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(layers):
            in_layer = end <= len(layer)
            nearest, scores = _search_layer(
                vectors, layer, new_vectors, nearest[:, :1], width if in_layer else 1
            )
            if in_layer:
                candidates = _select_top_k(
                    np.hstack([nearest, peers]), np.hstack([scores, peer_scores]), width
                )
                _link_neighbours(
                    vectors,
                    layer,
                    new_nodes,
                    _select_diverse_neighbours(vectors, *candidates, links),
                )
        n_inserted = end
    next_nodes = np.roll(np.arange(len(vectors), dtype=np.int32), -1)[:, None]
    already_linked = (layers[0] == next_nodes).any(axis=1, keepdims=True)
    return [
        np.hstack([layers[0], np.where(already_linked, -1, next_nodes)]),
        *layers[1:],
    ]


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int
) -> np.ndarray:
    """Return each query's ``width`` approximate nearest neighbours, best first and padded with -1.

    The search descends greedily through the upper layers, then runs beam search on the base layer.
    """
    results = []
    for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
        nearest = np.zeros((len(batch), 1), np.int32)
        for level in reversed(range(len(layers))):
            nearest, _ = _search_layer(
                vectors, layers[level], batch, nearest, 1 if level else width
            )
        results.append(nearest)
    return np.vstack(results)
