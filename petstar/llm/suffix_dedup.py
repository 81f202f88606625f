"""Exact removal of repeated passages with suffix arrays built block by block.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or before it in the same document.

Sorting every suffix of a corpus would take many times its size, so suffixes are first
divided into buckets by the smallest hash of the 32-byte strings inside their first
``length`` bytes. Equal strings fall into the same bucket, neighbouring suffixes mostly
too, and a bucket that only one place fills has no repeat and is dropped, unless that
place repeats itself. What is left travels as pieces of text. Each task then sorts its
suffixes one block of leading bytes at a time. Suffixes that agree for a whole period of
a difference cover are a long tie: some offset inside the period puts both on sampled
positions, whose ranks were worked out before, and these decide without reading on.
Memory is bounded by one block's keys and the ranks of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.storage import written

LENGTH = 100
GRAM = 32
# Difference cover: every difference modulo the period is that of two members.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
BLOCK_SUFFIXES = 1 << 19
# Runs that are handed to Spark together.
OUTPUT_ROWS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(127)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` (a power of two) bytes at each position."""
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, np.uint64(0x100000001B3)
    with np.errstate(over="ignore"):
        while width < GRAM:
            hashes = hashes[:-width] * factor + hashes[width:]
            factor = factor * factor
            width *= 2
    return _mixed(hashes)


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(31))) * _ODD


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def suffix_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes that share a bucket: ``start``, ``n``, ``bucket``,
    ``content``, a hash of the ``n + length - 1`` bytes that they reach, and ``loops``:
    0 if no string of the run comes again inside it, as a short phrase said over and over
    would. A string that does so holds its smallest hash twice."""
    hashes = gram_hashes(data)
    # The low bits tell apart places inside one string, so that a run of suffixes ends
    # where its smallest hash moves to another place.
    place = np.arange(len(hashes), dtype=np.uint64) & PLACE
    smallest = _sliding_minimum((hashes & ~PLACE) | place, length - GRAM + 1)
    furthest = _sliding_minimum((hashes & ~PLACE) | (PLACE - place), length - GRAM + 1)
    twice = (smallest & PLACE) + (furthest & PLACE) != PLACE
    start = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    n = np.diff(start, append=len(smallest))
    last = start + n + length - 1 - GRAM
    content = n.astype(np.uint64)
    for offset in range(0, 2 * length, GRAM):
        content = _mixed(content + hashes[np.minimum(start + offset, last)])
    loops = np.logical_or.reduceat(twice, start).astype(np.int64)
    return start, n, (smallest[start] >> np.uint64(7)).astype(np.int64), content.view(np.int64), loops


def bucket_runs(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``start``, ``n``, ``bucket``, ``content`` and ``loops`` of all runs of all
    texts."""
    names = ["id", "start", "n", "bucket", "content", "loops"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting = [], 0
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                if text.is_valid and len(text.as_buffer()) >= length:
                    start, *rest = suffix_runs(np.frombuffer(text.as_buffer(), np.uint8), length)
                    found.append([np.full(len(start), key, np.int64), start, *rest])
                    waiting += len(start)
                if waiting > OUTPUT_ROWS:
                    yield table(found)
                    found, waiting = [], 0
            if found:
                yield table(found)
            pa.default_memory_pool().release_unused()

    def table(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return docs.select("id", "text").mapInArrow(runs, ", ".join(f"{c} long" for c in names))


def _words(text: np.ndarray, positions: np.ndarray, upto: int) -> list[np.ndarray]:
    """The ``upto`` bytes after each position as big-endian numbers, the last first."""
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    offsets = [*range(0, upto - 8, 8), upto - 8]
    return [np.ascontiguousarray(eight[positions + o]).view(">u8").ravel().astype(np.uint64) for o in reversed(offsets)]


def _ranks(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by ``keys`` (last is first), and the rank of each sorted row."""
    order = np.lexsort(keys)
    changed = np.zeros(len(order), bool)
    for key in keys:
        sorted_key = key[order]
        changed[1:] |= sorted_key[1:] != sorted_key[:-1]
    return order, np.cumsum(changed)


def _common_offsets() -> np.ndarray:
    """For two positions modulo the period, an offset that puts both on the cover."""
    member = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            table[a, b] = np.argmax(member[a : a + PERIOD] & member[b : b + PERIOD])
    return table


def equal_strings(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix, equal where their first ``length`` bytes are equal.

    ``length`` is at least twice the period plus 8, and every suffix has that many bytes.
    """
    tail = length - PERIOD
    sampled = np.zeros(len(text), bool)
    sampled[suffixes] = True
    sample = np.flatnonzero(_reached(sampled) & np.isin(np.arange(len(text)) % PERIOD, COVER))
    sample = sample[sample <= len(text) - tail]
    order, rank = _ranks(_words(text, sample, tail))
    cover_rank = np.zeros(len(text), np.int64)
    cover_rank[sample[order]] = rank
    offsets = _common_offsets()

    names, used = np.zeros(len(suffixes), np.int64), 0
    leading = text[suffixes].astype(np.int64) << 8 | text[suffixes + 1]
    by_lead = np.argsort(leading, kind="stable")
    lead_ends = np.flatnonzero(np.diff(leading[by_lead], append=-1)) + 1
    start = 0
    while start < len(by_lead):
        stop = lead_ends[min(np.searchsorted(lead_ends, start + BLOCK_SUFFIXES), len(lead_ends) - 1)]
        block = by_lead[start:stop]
        order, group = _ranks(_words(text, suffixes[block], PERIOD))
        open_rows = block[order]
        while len(open_rows):
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            sizes = np.diff(first, append=len(group))
            a, b = suffixes[open_rows], np.repeat(suffixes[open_rows[first]], sizes)
            d = offsets[a % PERIOD, b % PERIOD]
            sign = np.sign(cover_rank[a + d] - cover_rank[b + d])
            tied = np.flatnonzero((sign == 0) & (a != b))
            for x, y in zip(reversed(_words(text, a[tied] + tail, PERIOD)), reversed(_words(text, b[tied] + tail, PERIOD))):
                sign[tied] = np.where(sign[tied] != 0, sign[tied], np.where(x == y, 0, np.where(x < y, -1, 1)))
            same = sign == 0
            names[open_rows[same]] = used + np.repeat(np.arange(len(first)), sizes)[same]
            used += len(first)
            keep = np.flatnonzero(~same)
            finer = group[keep] * 2 + (sign[keep] > 0)
            again = np.argsort(finer, kind="stable")
            open_rows, group = open_rows[keep][again], finer[again]
            group = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        start = stop
    return names


def _reached(suffixes: np.ndarray) -> np.ndarray:
    """Positions at most one period after a suffix."""
    last = np.maximum.accumulate(np.where(suffixes, np.arange(len(suffixes)), -PERIOD - 1))
    return np.arange(len(suffixes)) - last < PERIOD


def _repeats(pieces: pa.Table, length: int) -> pa.Table:
    """The parts of a task's pieces that repeat an earlier string: id, start, end."""
    ids, starts, n = (pieces[c].to_numpy() for c in ("id", "start", "n"))
    text = np.frombuffer(b"".join(pieces["piece"].to_pylist()), np.uint8)
    begins = np.cumsum(n + length - 1) - (n + length - 1)
    piece = np.repeat(np.arange(len(n)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    names = equal_strings(text, begins[piece] + inside, length)
    at = starts[piece] + inside
    order = np.lexsort((at, ids[piece], names))
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = names[order[1:]] == names[order[:-1]]
    edges = np.diff(np.concatenate([[0], np.where(repeated, piece + 1, 0), [0]]))
    first = np.flatnonzero(repeated & (edges[:-1] != 0))
    last = np.flatnonzero(repeated & (edges[1:] != 0))
    return pa.table({"id": pa.array(ids[piece[first]]), "start": pa.array(at[first]), "end": pa.array(at[last] + length)})


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``id`` and ``text`` (bytes) of rows with both; of rows that repeat an id, the one
    with the smallest text stays."""
    named = docs.where("id is not null and text is not null")
    repeated = named.groupBy("id").count().where("count > 1").limit(1).count()
    return named.groupBy("id").agg(F.min("text").alias("text")) if repeated else named


def _shared_runs(named: DataFrame, length: int) -> DataFrame:
    """The runs whose bucket has other places too, or that repeat themselves."""
    runs = bucket_runs(named, length)
    shared = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("places"), F.max("loops").alias("_l")).where("places > 1 or _l > 0").select("bucket")
    return written(runs.join(shared, "bucket"), "shared-runs")


def _affected_texts(named: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``id``, ``text``, ``copies`` and ``open``: the documents that share something.

    Of equal pieces all but the first repeat it from end to end: these are ``copies``. A
    first piece is ``open`` if its bucket has pieces with other content, or if it repeats
    itself."""
    earliest = runs.groupBy("bucket", "content").agg(F.min(F.struct("id", "start")).alias("first"))
    various = earliest.groupBy("bucket").agg(F.count(F.lit(1)).alias("contents"))
    placed = runs.join(earliest.join(various, "bucket"), ["bucket", "content"])
    is_first = (F.col("id") == F.col("first.id")) & (F.col("start") == F.col("first.start"))
    span = F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    by_doc = placed.where(~is_first | (F.col("contents") > 1) | (F.col("loops") > 0)).groupBy("id").agg(
        F.collect_list(F.when(~is_first, span)).alias("copies"), F.collect_list(F.when(is_first, F.struct("bucket", "start", "n"))).alias("open")
    )
    return written(named.join(by_doc, "id"), "affected-texts")


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", task_bytes: int = 2 << 20, as_text: bool = False
) -> DataFrame:
    """The documents that repeat something: ``id``, ``kept`` (the bytes that stay) and
    the removed spans as arrays ``starts`` (from 0) and ``ends``, in order. With
    ``as_text``, ``kept`` is a string, without characters of which a part is removed.

    Rows with a null id or a null text have nothing to remove; of rows that repeat an
    id, the one with the smallest text counts.
    """
    if length < 2 * PERIOD + GRAM or length - GRAM > int(PLACE):
        raise ValueError(f"length must lie between {2 * PERIOD + GRAM} and {GRAM + int(PLACE)}")
    named = one_row_per_id(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")))
    runs = _shared_runs(named, length)
    texts = _affected_texts(named, runs, length)

    volume = texts.select(F.explode("open.n").alias("n")).agg(F.sum(F.col("n") + length - 1)).first()[0] or 0
    task = F.pmod(F.xxhash64(F.lit("task"), "r.bucket"), F.lit(volume // task_bytes + 1)).alias("task")
    piece = F.expr(f"substring(text, cast(r.start as int) + 1, cast(r.n as int) + {length - 1})").alias("piece")
    pieces = texts.select("id", "text", F.explode("open").alias("r")).select(task, "id", "r.start", "r.n", piece)
    found = pieces.groupBy("task").applyInArrow(lambda part: _repeats(part, length), "id long, start long, end long")
    found = found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    spans = F.concat("copies", F.coalesce("found", F.array())).alias("spans")
    marked = texts.select("id", "text", "copies").join(found, "id", "left").select("id", "text", spans).where(F.size("spans") > 0)
    kind = "string" if as_text else "binary"
    return marked.mapInArrow(lambda batches: _cut(batches, as_text), f"id long, kept {kind}, starts array<long>, ends array<long>")


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    """Join each document's overlapping spans and take them out of its text."""
    for batch in batches:
        kept, starts, ends = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, spans.values.field("start").to_numpy(), 1)
            np.add.at(change, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            left = data[~gone].tobytes()
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
            starts.append(edges[::2])
            ends.append(edges[1::2])
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))], ["id", "kept", "starts", "ends"]
        )
