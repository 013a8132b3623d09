"""Front coding and k-way merging of sorted suffix runs.

The merge tracks longest common prefix (LCP) lengths to avoid comparing known prefixes again. It
uses the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting"
(2017).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# (truncated suffix, left context, document row key, byte position in the document)
Suffix = tuple[bytes, bytes, bytes, int]

# LCP length with the previous suffix, remaining length, left context length, position and key.
_HEADER = "<HHHI16s"
_HEADER_BYTES = struct.calcsize(_HEADER)
MAX_DEPTH = 2**16 - 1

_EXHAUSTED = (-1, None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of ``a`` and ``b``, assuming the first ``known`` bytes match."""
    limit = min(len(a), len(b))
    step = 16
    while known < limit:
        stop = min(known + step, limit)
        difference = int.from_bytes(a[known:stop], "big") ^ int.from_bytes(
            b[known:stop], "big"
        )
        if difference:
            return stop - (difference.bit_length() + 7) // 8
        known, step = stop, 4 * step
    return limit


def encode_run(suffixes: Iterable[Suffix]) -> bytes:
    """Front-code sorted ``suffixes`` and compress them into one block."""
    parts, previous = [], b""
    for text, context, key, position in suffixes:
        lcp = common_prefix(previous, text)
        header = struct.pack(_HEADER, lcp, len(text) - lcp, len(context), position, key)
        parts += (header, context, text[lcp:])
        previous = text
    return zstandard.compress(b"".join(parts), level=1)


def decode_run(block: bytes) -> Iterator[tuple[int, Suffix]]:
    """Decode a block into (LCP length with the previous suffix, suffix) pairs."""
    data = zstandard.decompress(block)
    end = 0
    text = b""
    while end < len(data):
        lcp, tail_length, context_length, position, key = struct.unpack_from(
            _HEADER, data, end
        )
        tail_start = end + _HEADER_BYTES + context_length
        end = tail_start + tail_length
        text = text[:lcp] + data[tail_start:end]
        yield lcp, (text, data[tail_start - context_length : tail_start], key, position)


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge decoded runs into one sorted stream of (LCP length, suffix) pairs.

    Each tree node stores the run that lost there, and ``lcps`` stores the LCP length of that run's
    head with the winner. Of two heads that follow the same suffix, the one with the longer LCP
    sorts first. Bytes are compared only on ties, and only beyond the known prefix.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        if lcps[a] != lcps[b] or heads[a] is None:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        first, second = heads[a][0], heads[b][0]
        lcp = common_prefix(first, second, lcps[a])
        if first[lcp : lcp + 1] > second[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (n_runs + winner) // 2
        while node:
            if lcps[losers[node]] >= lcps[winner]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
