"""Shuffle a few integers per token without the overhead of one Spark row per token.

Records are the columns of an int64 matrix whose first row holds the target id. Each task compresses its records for a
target into a single binary value, called a pack, and Spark shuffles and groups the packs.
"""

import itertools
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from airlens.llm.arrays import sizes_to_bounds, mix64, run_start_mask, stable_argsort

PACKS_SCHEMA = "node bigint, pack binary"


def _pack_runs(records: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Encode one pack per run of records. Runs are encoded together, so compression is the only per-pack cost.

    Mostly non-decreasing rows are delta- and zigzag-encoded. All rows are split into byte planes, and all-zero planes
    are omitted. A pack contains the row count, the per-row delta flags, a bitmap of stored planes, the record count,
    the first record and then the compressed planes.
    """
    records = np.ascontiguousarray(records, np.int64)
    n_records = bounds[-1]
    starts = bounds[:-1]
    delta_flags, plane_masks, planes = [], [], []
    for row in records:
        deltas = np.zeros(n_records + 1, np.int64)
        np.subtract(row[1:], row[:-1], out=deltas[1:n_records])
        deltas[starts] = 0
        delta_flags.append(bool(10 * np.count_nonzero(deltas < 0) < n_records))
        encoded = (
            ((deltas << 1) ^ (deltas >> 63))[:n_records] if delta_flags[-1] else row
        )
        plane_masks.append(
            np.bitwise_or.reduce(encoded, keepdims=True).view(np.uint8) > 0
        )
        planes += [
            encoded.view(np.uint8)[byte::8] for byte in np.flatnonzero(plane_masks[-1])
        ]
    planes = np.array(planes, np.uint8).reshape(len(planes), n_records)
    common_header = (
        bytes([len(records), *delta_flags]) + np.packbits(plane_masks).tobytes()
    )
    first_records = (
        records[:, starts]
        if n_records
        else np.zeros((len(records), len(starts)), np.int64)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = zip(
        np.vstack([np.diff(bounds), first_records]).T,
        itertools.pairwise(bounds.tolist()),
    )
    return [
        common_header
        + run_header.tobytes()
        + compress(planes[:, start:end].copy().ravel())
        for run_header, (start, end) in runs
    ]


def pack(records: np.ndarray) -> bytes:
    """Compress a record matrix into a single pack."""
    return _pack_runs(records, np.array([0, np.shape(records)[1]]))[0]


def _unpack_same_encoding(packs: list[bytes]) -> np.ndarray:
    """Decode a batch of packs that have the same delta-encoded rows."""
    n_fields = packs[0][0]
    run_header_start = 1 + 2 * n_fields
    payload_start = run_header_start + 8 * (1 + n_fields)

    def read_headers(start: int, end: int, dtype) -> np.ndarray:
        return np.frombuffer(
            b"".join(data[start:end] for data in packs), dtype
        ).reshape(len(packs), -1)

    plane_masks = np.unpackbits(
        read_headers(1 + n_fields, run_header_start, np.uint8), axis=1
    ).view(bool)
    sizes, *first_records = read_headers(run_header_start, payload_start, np.int64).T
    bounds = sizes_to_bounds(sizes)
    plane_indices = np.flatnonzero(plane_masks.any(axis=0))
    planes = np.zeros((len(plane_indices), bounds[-1]), np.uint8)
    decompress = zstandard.ZstdDecompressor().decompress
    for data, mask, (start, end) in zip(
        packs, plane_masks[:, plane_indices], itertools.pairwise(bounds.tolist())
    ):
        if start < end:
            planes[mask, start:end] = np.frombuffer(
                decompress(data[payload_start:]), np.uint8
            ).reshape(-1, end - start)

    records = np.zeros((n_fields, bounds[-1]), np.int64)
    for index, plane in zip(plane_indices, planes):
        records[index // 8].view(np.uint8)[index % 8 :: 8] = plane
    for index in np.flatnonzero(np.frombuffer(packs[0], bool, n_fields, 1)):
        row = records[index]
        if index in plane_indices // 8:
            np.cumsum((row.view(np.uint64) >> 1).view(np.int64) ^ -(row & 1), out=row)
        row += np.repeat(first_records[index] - row[bounds[:-1]], sizes)
    return records


def unpack(packs: Iterable[pa.Scalar]) -> np.ndarray:
    """Decode one or more packs into a record matrix, preserving order."""
    by_encoding = itertools.groupby(
        (scalar.as_py() for scalar in packs), lambda data: data[: 1 + data[0]]
    )
    decoded = [_unpack_same_encoding(list(group)) for _, group in by_encoding]
    return decoded[0] if len(decoded) == 1 else np.hstack(decoded)


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to about ``targets`` targets, each of which receives roughly one batch's worth of records.

    With millions of targets, a batch would hold a single record for each. Above ``fanout`` targets, records are
    therefore repartitioned in several hops, as in a radix sort, to keep packs large. One shuffle handles gigabytes, and
    three shuffles handle petabytes.
    """

    targets: int
    fanout: int = 1024

    def _spans(self) -> list[int]:
        """Return the size of the target range that a record is narrowed down to after each shuffle."""
        hops = max(math.ceil(math.log(self.targets, self.fanout)), 1)
        radix = math.ceil(self.targets ** (1 / hops))
        return [radix**hop for hop in reversed(range(hops))]

    @property
    def regroups(self) -> bool:
        return self.targets > self.fanout

    def deal(self, records: np.ndarray, hop: int = 0) -> pa.Table:
        """Partition records into ``PACKS_SCHEMA`` rows for the given hop. Deterministic, so task retries are safe."""
        nodes, span = records[0], self._spans()[hop]
        if span > 1:
            buckets = (mix64(nodes) % self.targets).view(np.int64)
            nodes = (
                buckets
                - buckets % span
                + int(mix64(records[:2].sum(axis=0)).sum()) % span
            )
        if (nodes[1:] < nodes[:-1]).any():
            order = stable_argsort(nodes)
            nodes = nodes[order]
            records = records.take(order, axis=1)
        starts = np.flatnonzero(run_start_mask(nodes))
        packs = _pack_runs(records, np.append(starts, len(nodes)))
        return pa.table({"node": nodes[starts], "pack": pa.array(packs, pa.binary())})

    def deliver(
        self, packs: DataFrame, combine: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> DataFrame:
        """Shuffle the output of ``deal`` through the remaining hops until ``node`` is the final target to group by.

        ``combine`` can pre-aggregate records at each hop, so a hot key emitted by every batch arrives only a few times.
        """

        def make_repartitioner(hop: int):
            return lambda group: self.deal(combine(unpack(group["pack"])), hop)

        for hop in range(1, len(self._spans())):
            packs = packs.groupBy("node").applyInArrow(
                make_repartitioner(hop), PACKS_SCHEMA
            )
        return packs
