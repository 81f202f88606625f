"""Edit distance of very long texts, of which each word is one character.

Near copies have most runs of three words in common, in the same order. Where such a run
is unique in both texts it anchors them to each other, and only what lies between anchors
can differ: that gives an upper bound in the time of a sort. Only where the bound does not
decide are the texts aligned in full, a whole column at a time in the bits of one number.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np


def _unique_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of three characters that occur once, and where."""
    runs = (codes[:-2] << np.int64(32)) + (codes[1:-1] << np.int64(16)) + codes[2:]
    values, first, counts = np.unique(runs, return_index=True, return_counts=True)
    return values[counts == 1], first[counts == 1]


def most_differences(a: np.ndarray, b: np.ndarray) -> int:
    """An upper bound of the edit distance, by anchors in the same order in both."""
    (runs_a, at_a), (runs_b, at_b) = _unique_runs(a), _unique_runs(b)
    _, i, j = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a[i])
    left, right = at_a[i][order], at_b[j][order]
    # The longest row of anchors that also ascends in the other text.
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(right), -1)
    for k, place in enumerate(right.tolist()):
        rank = bisect_left(ends, place)
        ends[rank : rank + 1] = [place]
        last[rank : rank + 1] = [k]
        before[k] = last[rank - 1] if rank else -1
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    x = np.concatenate([[-1], left[chain[::-1]], [len(a)]])
    y = np.concatenate([[-1], right[chain[::-1]], [len(b)]])
    return int(np.maximum(np.diff(x), np.diff(y)).sum() - len(x) + 1)


def edit_distance(a: np.ndarray, b: np.ndarray, allowed: int) -> int:
    """The edit distance, or some number above ``allowed`` if it is larger than that. Bits
    hold whether neighbouring cells of a column go up or down."""
    if not len(a):
        return len(b)
    places = np.argsort(a, kind="stable")
    ordered = a[places]

    @lru_cache(maxsize=1000)
    def matches(letter: int) -> int:
        here = places[np.searchsorted(ordered, letter) : np.searchsorted(ordered, letter, "right")]
        bits = np.zeros(len(a), np.uint8)
        bits[here] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little") if len(here) else 0

    full, top = (1 << len(a)) - 1, len(a) - 1
    up, down, distance = full, 0, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b.tolist()):
        same = matches(letter)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(diagonal | up)), diagonal & up
        distance += (rises >> top & 1) - (falls >> top & 1)
        if distance - left > allowed:
            return distance - left
        rises, falls = (rises << 1 | 1) & full, falls << 1 & full
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
    return distance


def within(a: str, b: str, allowed: int) -> bool:
    """Whether ``allowed`` edits turn one text into the other."""
    x, y = (np.frombuffer(t.encode("utf-32-le"), np.uint32).astype(np.int64) for t in (a, b))
    if abs(len(x) - len(y)) > allowed:
        return False
    return (min(len(x), len(y)) > 3 and most_differences(x, y) <= allowed) or edit_distance(x, y, allowed) <= allowed


def pairs_within(texts: list[np.ndarray], a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether ``allowed`` edits turn text ``a`` into text ``b``, for many pairs at once:
    every step takes the next word of each pair's second text, and has the rows of the
    first in the bits of numbers. Pairs that need more edits already are left out."""
    near = np.zeros(len(a), bool)
    lengths = np.array([len(t) for t in texts])
    firsts, table = np.unique(a, return_inverse=True)
    blocks = max(1, -(-int(lengths[firsts].max()) // 64))
    # Each first text has a line for each of its words, after an empty one for all others.
    letters, tables, start = [], [], [0]
    for first in firsts.tolist():
        known, place = np.unique(texts[first], return_inverse=True)
        at = np.arange(len(place))
        bits = np.zeros((len(known) + 1, blocks), np.uint64)
        np.bitwise_or.at(bits, (place + 1, at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        letters.append(known)
        tables.append(bits)
        start.append(start[-1] + len(bits))
    lines = np.concatenate(tables).T.copy()
    words = np.zeros((int(lengths[b].max()), len(b)), np.int32)
    for k, (first, second) in enumerate(zip(table.tolist(), b.tolist())):
        known, other = letters[first], texts[second]
        found = np.minimum(np.searchsorted(known, other), len(known) - 1)
        words[: len(other), k] = start[first] + np.where(known[found] == other, found + 1, 0)
    one, top = np.uint64(1), np.uint64(63)
    left, distance, ends = np.arange(len(a)), lengths[a], lengths[b]
    end_block, end_bit = (lengths[a] - 1) // 64, ((lengths[a] - 1) % 64).astype(np.uint64)
    up, down = np.full((blocks, len(a)), ~np.uint64(0)), np.zeros((blocks, len(a)), np.uint64)
    for step in range(len(words) + 1):
        ended = ends == step
        near[left[ended]] = distance[ended] <= allowed[left[ended]]
        if step % 32 == 0 or ended.any():
            go_on = ~ended & (distance - (ends - step) <= allowed[left])
            if not go_on.all():
                left, distance, ends, end_block, end_bit = (x[go_on] for x in (left, distance, ends, end_block, end_bit))
                up, down, words = up[:, go_on], down[:, go_on], words[:, go_on]
        if not len(left):
            break
        rise, fall = np.ones(len(left), np.uint64), np.zeros(len(left), np.uint64)
        for block in range(blocks):
            same, u, d = lines[block][words[step]], up[block], down[block]
            vertical = same | d
            same = same | fall
            diagonal = (((same & u) + u) ^ u) | same
            rises, falls = d | ~(diagonal | u), u & diagonal
            change = (rises >> end_bit & one).astype(np.int64) - (falls >> end_bit & one).astype(np.int64)
            distance = distance + np.where(end_block == block, change, 0)
            next_rise, next_fall = rises >> top, falls >> top
            rises, falls = rises << one | rise, falls << one | fall
            up[block], down[block] = falls | ~(vertical | rises), rises & vertical
            rise, fall = next_rise, next_fall
    return near
