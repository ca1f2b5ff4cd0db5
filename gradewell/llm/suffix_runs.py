"""Front coding, k-way merging and repeat detection for sorted runs of suffixes.

Each suffix is stored with its LCP, the length of its longest common prefix with its predecessor.
That prefix is neither serialized nor compared again during the merge (Ng and Kakehi 2008; Bingmann,
Sanders and Schimek 2020).
"""

from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

KEY_BYTES = 16


class Suffix(NamedTuple):
    """A segment of the text ``key``: ``ahead`` starts at ``position``; ``behind`` is the preceding bytes, reversed."""

    ahead: bytes
    behind: bytes
    key: bytes
    position: int


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes match."""
    end = min(len(first), len(second))
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress a sorted sequence of suffixes."""
    header, parts, previous = [len(suffixes)], [], b""
    for ahead, behind, key, position in suffixes:
        lcp = common_prefix(previous, ahead)
        previous = ahead
        header += lcp, len(ahead) - lcp, len(behind), position
        parts += behind[::-1], ahead[lcp:], key
    return zstandard.compress(b"".join([np.array(header, "<i4").tobytes(), *parts]), 1)


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a run, yielding ``(lcp, suffix)`` pairs."""
    content, ahead = zstandard.decompress(run), b""
    count = int.from_bytes(content[:4], "little")
    start = 4 + 16 * count
    for lcp, tail_len, behind_len, position in (
        np.frombuffer(content, "<i4", 4 * count, 4).reshape(-1, 4).tolist()
    ):
        tail_start = start + behind_len
        end = start + behind_len + tail_len
        ahead = ahead[:lcp] + content[tail_start:end]
        yield lcp, Suffix(
            ahead,
            content[start:tail_start][::-1],
            content[end : end + KEY_BYTES],
            position,
        )
        start = end + KEY_BYTES


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge sorted runs with a loser tree, yielding each suffix with its LCP in the merged order.

    A loser's LCP is relative to the suffix that beat it. When the winner is replaced, all LCPs on its
    path are therefore relative to the same string, so the suffix with the longer LCP sorts first.
    Only equal LCPs need a byte comparison, which starts after the prefix. An exhausted run has LCP -1.
    """
    lcps, heads = [-1] * len(runs), [None] * len(runs)

    def advance(run: int) -> None:
        lcps[run], heads[run] = next(runs[run], (-1, None))

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        known = lcps[first]
        if known != lcps[second] or known < 0:
            return (first, second) if known > lcps[second] else (second, first)
        first_bytes = heads[first].ahead
        second_bytes = heads[second].ahead
        lcp = common_prefix(first_bytes, second_bytes, known)
        winner, loser = (
            (first, second)
            if first_bytes[lcp : lcp + 1] <= second_bytes[lcp : lcp + 1]
            else (second, first)
        )
        lcps[loser] = lcp
        return winner, loser

    if not runs:
        return
    for run in range(len(runs)):
        advance(run)
    losers = [0] * len(runs)
    winners = [0] * len(runs) + list(range(len(runs)))
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner]
        advance(winner)
        node = (winner + len(runs)) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2


def _find_longest_matches(
    suffixes: list[Suffix], lcps: list[int], length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Extend matches between sorted suffixes backwards without comparing all pairs.

    Adjacent clusters are merged small-to-large in descending LCP order, and each is kept sorted by
    its members' ``behind`` bytes. Only pairs that are adjacent in that order at some point need
    comparing, because no other pair extends a match further in either direction.
    """
    if len(suffixes) == 2:
        behind_len, ahead_len = (
            common_prefix(suffixes[0].behind, suffixes[1].behind),
            lcps[1],
        )
        if behind_len + ahead_len >= length:
            yield from (
                (suffix.key, suffix.position - behind_len, suffix.position + ahead_len)
                for suffix in suffixes
            )
        return
    max_behind = [0] * len(suffixes)
    max_ahead = [0] * len(suffixes)
    clusters = [[(suffix.behind, i)] for i, suffix in enumerate(suffixes)]
    for boundary in sorted(range(1, len(suffixes)), key=lcps.__getitem__, reverse=True):
        ahead_len = lcps[boundary]
        smaller, larger = sorted((clusters[boundary - 1], clusters[boundary]), key=len)
        for entry in smaller:
            insert_at = bisect(larger, entry)
            larger.insert(insert_at, entry)
            clusters[entry[1]] = larger
            for (first_bytes, first), (second_bytes, second) in pairwise(
                larger[max(0, insert_at - 1) : insert_at + 2]
            ):
                if (
                    behind_len := common_prefix(first_bytes, second_bytes)
                ) + ahead_len >= length:
                    for i in (first, second):
                        max_behind[i], max_ahead[i] = max(
                            max_behind[i], behind_len
                        ), max(max_ahead[i], ahead_len)
    for suffix, behind_len, ahead_len in zip(suffixes, max_behind, max_ahead):
        if ahead_len:
            yield suffix.key, suffix.position - behind_len, suffix.position + ahead_len


def iter_repeated_spans(
    merged: Iterable[tuple[int, Suffix]], core_length: int, length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield ``(key, start, stop)`` for the span around each suffix covered by matches of at least ``length`` bytes."""
    suffixes, lcps = [], []
    for lcp, suffix in merged:
        if lcp < core_length:
            yield from _find_longest_matches(suffixes, lcps, length)
            suffixes, lcps = [], []
        suffixes.append(suffix)
        lcps.append(lcp)
    yield from _find_longest_matches(suffixes, lcps, length)
