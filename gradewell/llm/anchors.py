"""Select the small subset of suffixes that must be sorted to find every repeated window.

A window's anchor is the start offset of its core, the fixed-length substring with the smallest hash
(winnowing; Schleimer, Wilkerson and Aiken 2003). It depends only on the window's bytes, so identical
windows have the same relative anchor offset and no duplicate is missed. Adjacent windows usually share
an anchor; together they form that anchor's span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from gradewell.llm.arrays import each, to_struct_array

ANCHORS_TYPE = (
    "core array<long>, content array<binary>, start array<int>, anchor array<int>, stop array<int>, "
    "cycle_start array<int>, cycle_stop array<int>"
)
WINDOWS_PER_STEP = 32_768

_HASH_BASE = 0x9E3779B97F4A7C15
# Rank ties resolve to the first core, so no matches are missed; with this many ranks, ties add few extra anchors.
_RANKS_PER_CANDIDATE = 64


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class AnchorFinder:
    """Finds anchors among the first ``reach`` positions of every window of ``length`` bytes."""

    def __init__(self, length: int, reach: int):
        self.length = length
        self.reach = reach
        self.core_length = length - reach + 1
        max_batch_bytes = 2 * WINDOWS_PER_STEP + length
        self._rising = _powers(_HASH_BASE, max_batch_bytes) * np.uint64(_HASH_BASE)
        self._falling = _powers(pow(_HASH_BASE, -1, 1 << 64), max_batch_bytes)
        # A rank packs a core's high hash bits above its position. 32-bit minima are several times faster to compute.
        self._place_mask = (1 << max_batch_bytes.bit_length()) - 1
        fits_uint32 = self._place_mask * reach * _RANKS_PER_CANDIDATE < 1 << 32
        self._places = np.arange(
            max_batch_bytes, dtype=np.uint32 if fits_uint32 else np.uint64
        )

    def _steps(self, texts: pa.BinaryArray) -> Iterator[list[tuple[int, int, bytes]]]:
        """Yield batches of (row, offset, bytes) chunks to hash together: many short texts, or part of a long one."""
        batch, batch_bytes = [], 0
        for row, text in enumerate(each(texts)):
            for offset in range(0, len(text) - self.length + 1, WINDOWS_PER_STEP):
                chunk = text[offset : offset + WINDOWS_PER_STEP + self.length - 1]
                batch.append((row, offset, chunk))
                if (batch_bytes := batch_bytes + len(chunk)) >= WINDOWS_PER_STEP:
                    yield batch
                    batch, batch_bytes = [], 0
        if batch:
            yield batch

    def _stretches(self, part: bytes, chunk_ends: np.ndarray) -> list[np.ndarray]:
        """Return the chunk index, core hash, start, anchor and stop of each span that lies within a single chunk."""
        prefix_sums = np.empty(len(part) + 1, np.uint64)
        prefix_sums[0], prefix_sums[1:] = 0, np.frombuffer(part, np.uint8)
        prefix_sums[1:] *= self._rising[: len(part)]
        np.cumsum(prefix_sums, out=prefix_sums)
        core_hashes = prefix_sums[self.core_length :] - prefix_sums[: -self.core_length]
        core_hashes *= self._falling[: len(core_hashes)]
        high_bits = np.right_shift(
            core_hashes,
            64 - 8 * self._places.itemsize,
            out=prefix_sums[: len(core_hashes)],
        )
        ranks = high_bits.astype(self._places.dtype)
        ranks &= ~ranks.dtype.type(self._place_mask)
        ranks |= self._places[: len(core_hashes)]
        min_ranks = sliding_minimum(ranks, self.reach)

        is_boundary = np.concatenate(([True], min_ranks[1:] != min_ranks[:-1], [True]))
        is_boundary[chunk_ends[:-1]] = is_boundary[chunk_ends - self.length + 1] = True
        bounds = np.flatnonzero(is_boundary)
        start = bounds[:-1]
        stop = bounds[1:] + self.length - 1
        chunk_index = np.searchsorted(chunk_ends, start, "right")
        anchor = (min_ranks[start] & self._place_mask).astype(np.int64)
        within_chunk = stop <= chunk_ends[chunk_index]
        return [
            column[within_chunk]
            for column in (
                chunk_index,
                core_hashes[anchor].view(np.int64),
                start,
                anchor,
                stop,
            )
        ]

    def _in_step(
        self, batch: list[tuple[int, int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Return a batch's anchors (row, core hash, start, anchor, stop), span digests and cycles (row, start, stop)."""
        rows, offsets, chunks = zip(*batch)
        buffer = b"".join(chunks)
        sizes = np.array(list(map(len, chunks)))
        chunk_index, core_hashes, start, anchor, stop = self._stretches(
            buffer, chunk_ends := sizes.cumsum()
        )
        row = np.array(rows)[chunk_index]
        shift = (offsets - chunk_ends + sizes)[chunk_index]
        spans = map(buffer.__getitem__, map(slice, start.tolist(), stop.tolist()))
        digests = np.fromiter(map(xxh3_128_digest, spans), object, len(start))

        keep_mask, cycles = np.ones(len(start), bool), []
        for first, last in self._runs(
            (digests[1:] == digests[:-1]) & (chunk_index[1:] == chunk_index[:-1])
        ):
            period = start[first + 1] - start[first]
            begin = start[first]
            end = stop[last]
            if buffer[begin : end - period] == buffer[begin + period : end]:
                keep_mask[first + 1 : last + 1] = False
                cycles.append((row[first], begin + shift[first], end + shift[first]))
        return (
            np.stack([row, core_hashes, start + shift, anchor + shift, stop + shift])[
                :, keep_mask
            ],
            digests[keep_mask],
            cycles,
        )

    @staticmethod
    def _runs(matches_next: np.ndarray) -> Iterator[np.ndarray]:
        if matches_next.any():
            yield from np.flatnonzero(
                np.diff(matches_next, prepend=False, append=False)
            ).reshape(-1, 2)

    def find(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return parallel lists per text of each anchor's ``core`` hash, position and span (``start`` to ``stop``).

        ``content`` is a 128-bit hash used in place of the span's bytes.

        Text with a short period would produce one anchor per period. Such a cycle is repetitive
        throughout, so it is reported as a single range and only its first span is kept for comparison.
        """
        anchors = [np.empty((5, 0), np.int64)]
        digests = []
        cycles = []
        for batch_anchors, batch_digests, batch_cycles in map(
            self._in_step, self._steps(texts)
        ):
            anchors.append(batch_anchors)
            digests += batch_digests.tolist()
            cycles += batch_cycles
        rows, core_hashes, *positions = np.concatenate(anchors, axis=1)
        cycle_rows, *cycle_positions = np.array(cycles, np.int64).reshape(-1, 3).T

        def group_by_text(
            rows: np.ndarray, values: np.ndarray | list, dtype: pa.DataType
        ) -> pa.ListArray:
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, pa.array(values, dtype))

        fields = {
            "core": group_by_text(rows, core_hashes, pa.int64()),
            "content": group_by_text(rows, digests, pa.binary()),
        }
        for name, values in zip(("start", "anchor", "stop"), positions):
            fields[name] = group_by_text(rows, values, pa.int32())
        for name, values in zip(("cycle_start", "cycle_stop"), cycle_positions):
            fields[name] = group_by_text(cycle_rows, values, pa.int32())
        return to_struct_array(fields)
