"""Runs: stretches of a text in which the same words come again and again.

A run is a stretch of words with a smallest period that no neighbouring word extends. Each
run holds a Lyndon word of the length of its period: a word smaller than everything that
follows in it. For one of the two orders of the alphabet, the usual or the reverse, that
word is the longest Lyndon word that starts where it stands. So the longest Lyndon words
at all places, under both orders, include a root of every run, and comparing the text with
itself one period further on extends a root to its run.

These lengths are what the first phase of Baier's suffix sorting yields: it groups suffixes
by exactly those words, from the largest down, in linear time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes start in one group per letter. Groups are taken from the largest down. Each
    member of a group continues the nearest place before it that is in a lower group:
    that place's word grows by the group's, as often as members follow it, and it moves
    to a new group right above its old one, the higher the more members there were.
    """
    n = len(letters)
    group = np.unique(letters, return_inverse=True)[1].tolist()
    groups = max(group, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, g in enumerate(group):
        members[g].append(place)
    below = list(range(-1, groups - 1))  # the next lower group; -1 ends the list
    above = list(range(1, groups + 1))
    lengths = [1] * n
    lower = list(range(n))  # leads to the nearest place at or before this in a lower group
    current = groups - 1
    while current >= 0:
        followers: dict[int, int] = defaultdict(int)
        here = [p for p in members[current] if group[p] == current]
        for place in here:
            lower[place] = place - 1
        for place in here:
            target = place
            while target >= 0 and lower[target] != target:
                target = lower[target]
            while place >= 0 and lower[place] != place:
                lower[place], place = target, lower[place]
            if target >= 0:
                followers[target] += 1
        if followers:
            length = lengths[here[0]]
            moved: dict[tuple[int, int], int] = {}
            for place, times in sorted(followers.items(), key=lambda f: -f[1]) if len(followers) > 1 else followers.items():
                old = group[place]
                new = moved.get((times, old))
                if new is None:
                    new = moved[times, old] = len(members)
                    members.append([])
                    upper = above[old]
                    below.append(old)
                    above.append(upper)
                    above[old] = below[upper] = new
                members[new].append(place)
                group[place] = new
                lengths[place] += times * length
        current = below[current]
    return np.array(lengths, np.int64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries are equal."""
    done, width, n = 0, 16, min(len(a), len(b))
    while done < n:
        differ = a[done : min(n, done + width)] != b[done : min(n, done + width)]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, width = done + len(differ), width * 2
    return done


def _repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches in which any three words in a row come again in the text. Every run with
    two more words than two periods lies inside one."""
    if len(words) < 4:
        return []
    factor = np.int64(0x100000001B3)
    triples = (words[:-2] * factor + words[1:-1]) * factor + words[2:]
    order = np.argsort(triples, kind="stable")
    same = triples[order[1:]] == triples[order[:-1]]
    again = np.zeros(len(words) + 2, bool)
    again[order[1:][same] + 2] = again[order[:-1][same] + 2] = True
    inside = again[:-2] | again[1:-1] | again[2:]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of the runs in a row of word numbers, in order,
    that have ``min_length`` (at least 4) words and ``min_repeats`` (at least 3) periods."""
    found = set()
    for begin, end in _repetitive_stretches(words):
        if end - begin < min_length:
            continue
        part = words[begin:end]
        for letters in (part, -part):
            period = lyndon_lengths(letters)
            place = np.arange(len(part))
            after = np.minimum(place + period, len(part) - 1)
            # A run of three periods has its root at least twice in a row.
            likely = (place + 2 * period <= len(part)) & (period[after] == period) & (part[after] == part)
            reached: dict[int, int] = {}
            for i in np.flatnonzero(likely).tolist():
                p = int(period[i])
                if i + 2 * p <= reached.get(p, 0):
                    continue  # inside the last run of this period
                right = i + p + _agreeing(part[i:], part[i + p :])
                left = i - _agreeing(part[:i][::-1], part[: i + p][::-1])
                if right - left >= 2 * p:
                    reached[p] = right
                if right - left >= max(min_length, min_repeats * p):
                    found.add((begin + left, right - left, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def split_words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words between ASCII white space, and a number for each different one."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    return words, np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def word_runs(text: Column, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct of ``runs`` (``start``, ``length`` and ``period`` in words, by start and
    period) and ``collapsed``: the text's words joined by single spaces, without those
    that a run only says again. Null texts have no words."""
    if min_length < 4 or min_repeats < 3:
        raise ValueError("runs must have at least 4 words and 3 periods")

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def runs(texts: pa.Array) -> pa.Array:
        rows, ends, collapsed = [], [0], []
        for text in texts:
            words, numbers = split_words(text.as_buffer().to_pybytes() if text.is_valid else b"")
            found = find_runs(numbers, min_length, min_repeats)
            if found:
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            rows += found
            ends.append(len(rows))
            collapsed.append(b" ".join(words))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        spans = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return runs(text)
