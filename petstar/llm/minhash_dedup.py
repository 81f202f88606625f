"""Near-duplicate texts by order min-hash, verified by banded alignment.

A text is a row of words, and its k-mers are runs of five words, each labelled with how
often it occurred before. Each of many hash functions picks the two smallest labelled
k-mers and keeps them in text order, so two texts share a sketch entry with a chance
that follows their edit similarity, not only their common vocabulary. Texts that share
an entry are aligned word by word inside the band that the least similarity allows.

Equal texts are one class from the start. In each sketch entry, texts are first aligned
with the entry's first text. Then all pairs of an entry that these links do not connect
are compared: counts of words rule out most of them, and the rest are aligned. So work
grows with the square of an entry only where many of its texts are not near copies.
Groups are what links connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.alignment import pairs_within, within
from petstar.operators.components import connected_components
from petstar.llm.storage import settled

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 32
# Each word becomes one character for the alignment, from a range without surrogates.
# Two different words share a character once in 53,248 pairs.
FIRST_CHARACTER, CHARACTERS = 0x800, 0xD800 - 0x800
# Longs that hold the bits of odd counts.
ODD_LONGS = 16
LONG_WORDS = 5000
# Words of the pairs that are aligned at once.
CELLS = 3_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_WEIGHTS = np.cumprod(np.full(256, 0x100000001B3, np.uint64))
_VISIBLE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words stand between ASCII white space."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    visible = _VISIBLE[data]
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    weighed = (data[visible].astype(np.uint64) + np.uint64(1)) * _BYTE_WEIGHTS[place & 255]
    return _mixed(np.add.reduceat(weighed, starts) + lengths.astype(np.uint64))


def labelled_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` words (one run of all, if fewer) and its occurrence."""
    runs = max(1, len(words) - k + 1)
    kmers = words[:runs]
    for j in range(1, min(k, len(words))):
        kmers = _mixed(kmers * _MIX + words[j : j + runs])
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    occurrence = np.arange(runs) - np.repeat(first, np.diff(first, append=runs))
    out = np.empty_like(kmers)
    out[order] = _mixed(ordered + occurrence.astype(np.uint64))
    return out


def order_sketch(text: str, k: int = WORDS, sketches: int = SKETCHES) -> np.ndarray:
    """For each hash function, the two smallest labelled k-mers in text order, as one
    number. A text without words has no sketch."""
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int64)
    kmers = labelled_kmers(words, k)
    factors = _mixed(np.arange(1, sketches + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    entries = []
    step = max(1, (1 << 20) // len(kmers))  # hash functions at a time, for very long texts
    for start in range(0, sketches, step):
        part = factors[start : start + step]
        hashes = kmers[None, :] * part[:, None]
        rows = np.arange(len(part))
        smallest = hashes.argmin(axis=1)
        if len(kmers) > 1:
            hashes[rows, smallest] = np.uint64(0xFFFFFFFFFFFFFFFF)
        second = hashes.argmin(axis=1)
        before, after = np.minimum(smallest, second), np.maximum(smallest, second)
        entries.append(_mixed(_mixed(kmers[before] + part) * _MIX + kmers[after]))
    return np.concatenate(entries).view(np.int64)


def sketch(text: Column, k: int = WORDS, sketches: int = SKETCHES) -> Column:
    @F.arrow_udf("array<long>")
    def entries(texts: pa.Array) -> pa.Array:
        found = [order_sketch(t.as_py() or "", k, sketches) for t in texts]
        pa.default_memory_pool().release_unused()
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return entries(text)


def aligned_form(text: Column) -> Column:
    """``words``, the text with one character for each word, and ``odd``, which has one
    bit for each remainder of these characters: whether it occurs an odd number of times."""

    @F.arrow_udf("struct<words: string, odd: array<long>>")
    def form(texts: pa.Array) -> pa.Array:
        words, odd = [], []
        for text in texts:
            characters = word_hashes(text.as_py() or "") % np.uint64(CHARACTERS) + np.uint64(FIRST_CHARACTER)
            words.append(characters.astype("<u4").tobytes().decode("utf-32-le"))
            counts = np.bincount(characters.astype(np.int64) % (64 * ODD_LONGS), minlength=64 * ODD_LONGS)
            odd.append(np.packbits((counts & 1).astype(bool)).view(np.int64))
        ends = pa.array(np.arange(len(odd) + 1) * ODD_LONGS, pa.int32())
        bits = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *odd])))
        return pa.StructArray.from_arrays([pa.array(words, pa.string()), bits], ["words", "odd"])

    return form(text)


def _longest(a: Column, b: Column) -> Column:
    return F.greatest(F.length(a), F.length(b))


def _allowed(a: Column, b: Column, similarity: float) -> Column:
    """How many words two texts may differ in."""
    return F.floor(_longest(a, b) * (1 - similarity) + 1e-9).cast("int")


def aligned(a: Column, b: Column, similarity: float) -> Column:
    """Whether two rows of words differ in at most ``1 - similarity`` of the longer one:
    inserted, dropped and changed words. Only the band of that width is aligned."""
    allowed = _allowed(a, b, similarity)
    return (F.abs(F.length(a) - F.length(b)) <= allowed) & (F.call_function("levenshtein", a, b, allowed) >= 0)


def long_aligned(a: Column, b: Column, similarity: float) -> Column:
    """The same for texts of more than ``LONG_WORDS``, which first look for anchors."""

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, allowed: pa.Array) -> pa.Array:
        return pa.array([within(x.as_py(), y.as_py(), n.as_py()) for x, y, n in zip(a, b, allowed)], pa.bool_())

    return near(a, b, _allowed(a, b, similarity))


def may_align(a: Column, b: Column, odd_a: Column, odd_b: Column, similarity: float) -> Column:
    """False for texts that cannot be similar: an edit changes at most two odd counts."""
    changed = F.aggregate(F.zip_with(odd_a, odd_b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return changed <= 2 * _allowed(a, b, similarity)


def _counted_words(texts: list[str]) -> list[np.ndarray]:
    """The words of each text as numbers, where a word's second occurrence has another
    number than its first: texts have as many numbers in common as words."""
    lengths = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    ordered = np.sort(np.repeat(np.arange(len(texts)) << 16, lengths) + codes)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    occurrence = np.arange(len(ordered)) - np.repeat(first, np.diff(first, append=len(ordered)))
    numbers = np.unique((occurrence << 16) + (ordered & 0xFFFF), return_inverse=True)[1]
    return np.split(numbers, np.cumsum(lengths)[:-1])


def _near(words: pa.ChunkedArray, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Which pairs of rows differ in no more than the allowed words."""
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    texts = [words[row].as_py() for row in used.tolist()]
    a, b = place[: len(a)], place[len(a) :]
    if max(map(len, texts)) > max(20 * len(a), 64) or max(map(len, texts)) > LONG_WORDS:  # one by one is faster
        return np.array([within(texts[x], texts[y], n) for x, y, n in zip(a.tolist(), b.tolist(), allowed.tolist())])
    return pairs_within([np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts], a, b, allowed)


def _links_in_cell(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) between similar texts that join the components of a cell: fewer than it
    has texts, since texts that are already connected are not compared.

    An edit changes the length by at most one word, at most two of the odd counts, and
    takes at most one word from those that both texts have. What is left is aligned, the
    texts with most common words first. A pair with several common entries is left to the
    first one."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        ids, component, block, entry, i, j = (rows[c].to_numpy() for c in ("id", "component", "block", "entry", "i", "j"))
        component = component.copy()
        odd, sketches = (rows[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("odd", "sketch"))
        odd = odd.view(np.uint64)  # of signed numbers, the bits of the absolute value are counted
        lengths = pc.utf8_length(rows["words"]).to_numpy()
        turn = (sketches[0] == entry[0]).argmax()
        counted: list[np.ndarray] = []
        waiting = [np.zeros((4, 0), np.int64)]
        second = np.flatnonzero(block == j[0])
        for row in np.flatnonzero(block == i[0]).tolist():
            others = second[second > row] if i[0] == j[0] else second
            others = others[component[others] != component[row]]
            longest = np.maximum(lengths[others], lengths[row])
            allowed = np.floor(longest * (1 - similarity) + 1e-9).astype(np.int64)
            changed = np.bitwise_count(odd[others] ^ odd[row]).sum(axis=1, dtype=np.int64)
            left = (np.abs(lengths[others] - lengths[row]) <= allowed) & (changed <= 2 * allowed)
            left[left] = (sketches[others[left]] == sketches[row]).argmax(axis=1) == turn
            others, longest, allowed = others[left], longest[left], allowed[left]
            if not len(others):
                continue
            if not counted:  # very long texts look for anchors instead
                counted = _counted_words([t.as_py() if n <= LONG_WORDS else "" for t, n in zip(rows["words"], lengths)])
                has = np.zeros(1 + max((int(c.max()) for c in counted if len(c)), default=0), bool)
            has[counted[row]] = True
            apart = longest - [np.count_nonzero(has[counted[o]]) for o in others.tolist()]
            has[counted[row]] = False
            apart[longest > LONG_WORDS] = 0
            left = apart <= allowed
            waiting.append(np.stack([np.full(left.sum(), row), others[left], allowed[left], apart[left]]))
        a, b, allowed, apart = np.concatenate(waiting, axis=1)
        order = np.argsort(apart, kind="stable")
        a, b, allowed = a[order], b[order], allowed[order]
        found: list[tuple[int, int]] = []
        at_once = 64
        while len(a):
            near = _near(rows["words"], a[:at_once], b[:at_once], allowed[:at_once])
            for x, y in zip(a[:at_once][near].tolist(), b[:at_once][near].tolist()):
                if component[x] != component[y]:
                    component[component == component[y]] = component[x]
                    found.append((x, y))
            a, b, allowed = a[at_once:], b[at_once:], allowed[at_once:]
            left = component[a] != component[b]
            a, b, allowed = a[left], b[left], allowed[left]
            at_once = min(8 * at_once, max(64, CELLS // int(lengths.max())))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return links


def _near_in_entries(members: DataFrame, forms: DataFrame, similarity: float, cell_rows: int) -> DataFrame:
    """Links (a, b) that connect all similar texts which share an entry and differ in
    ``component``.

    The members of a large entry fall into blocks, and each two blocks are compared in a
    cell of their own."""
    sizes = members.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("_c1"), F.max("component").alias("_c2"))
    rows = members.join(sizes.where("_c1 <> _c2").select("entry", F.floor(F.col("n") / cell_rows).alias("last")), "entry")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("last") + 1)).join(forms, "id")
    cells = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    cells = cells.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "last")
    return cells.groupBy("entry", "i", "j").applyInArrow(_links_in_cell(similarity), "a long, b long")


def _near_leaders(pairs: DataFrame, forms: DataFrame, similarity: float) -> DataFrame:
    """The similar ones (a, b) of the pairs ``id`` and ``leader``."""

    def side(rows: DataFrame, key: str, n: int) -> DataFrame:
        return rows.select(F.col("id").alias(key), F.col("words").alias(f"w{n}"), F.col("odd").alias(f"o{n}"))

    w1, w2 = F.col("w1"), F.col("w2")
    all_pairs = pairs.join(side(forms, "id", 1), "id").join(side(forms, "leader", 2), "leader")
    near = all_pairs.where((_longest(w1, w2) <= LONG_WORDS) & may_align(w1, w2, F.col("o1"), F.col("o2"), similarity) & aligned(w1, w2, similarity))
    # The few very long texts are aligned apart. Those near one are nearly as long.
    long = forms.where(F.length("words") >= LONG_WORDS * similarity)
    long_pairs = pairs.join(side(long, "id", 1), "id").join(side(long, "leader", 2), "leader").where(_longest(w1, w2) > LONG_WORDS)
    near = near.select("id", "leader").unionByName(long_pairs.where(long_aligned(w1, w2, similarity)).select("id", "leader"))
    return near.select(F.col("id").alias("a"), F.col("leader").alias("b"))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_rows: int = 500,
) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest id of its group) and ``kept`` for every id.

    Equal texts are one group, as are texts with an edit similarity in words of at least
    ``similarity``, over any chain of such links. A null text groups with nothing;
    white space does not count, but a text without words only equals its exact copies.
    Very long texts are compared whole: near copies in the time of a sort, others in time
    that grows with the square of their length, 64 words at a time.
    Rows that repeat an id count once, with their smallest text hash.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    digest = F.coalesce(F.sha2("text", 256), F.concat(F.lit("null "), F.col("id").cast("string")))
    narrow = named.select("id", digest.alias("class"), sketch(F.col("text")).alias("sketch"))
    narrow = settled(narrow.groupBy("id").agg(F.min(F.struct("class", "sketch")).alias("_r")).select("id", "_r.*"))
    classes = narrow.groupBy("class").agg(F.min("id").alias("first"))
    firsts = narrow.join(classes, (F.col("id") == F.col("first")) & (narrow["class"] == classes["class"])).select("id", "sketch")

    entries = firsts.select("id", F.explode("sketch").alias("entry"))
    crowded = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("entry")
    members = settled(entries.join(crowded, "entry"))
    met = members.select("id").distinct()
    forms = named.join(met, "id", "left_semi").select("id", aligned_form(F.col("text")).alias("_f")).groupBy("id").agg(F.min("_f").alias("_f"))
    forms = settled(forms.select("id", "_f.*").join(firsts, "id"))

    led = members.join(members.groupBy("entry").agg(F.min("id").alias("leader")), "entry").where("id <> leader")
    pairs = settled(led.select("id", "leader").distinct())
    links = settled(_near_leaders(pairs, forms, similarity))
    # A leader has met its whole entry; the others still have to meet each other.
    met = led.select("id", "entry").join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = links.unionByName(_near_in_entries(settled(met), forms, similarity, cell_rows))
    groups = connected_components(links)
    found = narrow.select("id", "class").join(classes, "class").join(groups.withColumnRenamed("id", "first"), "first", "left")
    group = F.coalesce("component", "first")
    return found.select(F.col("id").alias("doc_id"), group.alias("group_id"), (group == F.col("id")).alias("kept"))
