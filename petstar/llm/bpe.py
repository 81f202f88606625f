"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge can only join bytes that stand side by side inside some vocabulary token.
Two neighbouring bytes that no token contains therefore mark a certain cut, and the
fragments on either side can be encoded on their own. The cuts used here stand in
front of spaces: the tokenizer's word splitter never runs across them either. A batch
of texts is cut in one vectorised pass, each distinct fragment is encoded once, and
the ids are put together again in text order.

``encode`` gives the same ids as the ``tokenizers`` library for the same file with
``add_special_tokens=False``; ``decode`` gives the text of ids, special tokens
included. A null text encodes to no ids; null ids decode to the empty text.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = 0x20
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text bytes that are cut and encoded together; bounds a task's memory.
SLICE_BYTES = 16 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: Latin-1
    characters that print stand for themselves, the other bytes follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a string or binary array without nulls."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    o = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    d = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return o - o[0], d[o[0] : o[-1]]


class ForcedBoundaryBpe:
    """A byte-level BPE vocabulary with the byte pairs that mark certain cuts."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.path = path
        vocabulary, to_byte = spec["model"]["vocab"], byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        # Merges apply in file order, so a token's rank is its merge's place.
        ranked = list(dict.fromkeys([*to_byte, *merged]))
        as_bytes = [bytes(to_byte[c] for c in token) for token in ranked]
        self.id_of_rank = np.array([*(vocabulary[t] for t in ranked), *special.values()], np.int32)
        self.encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={b: rank for rank, b in enumerate(as_bytes)},
            special_tokens={text: len(ranked) + i for i, text in enumerate(special)},
        )
        by_rank = as_bytes + [text.encode() for text in special]
        self.length_of_rank = np.array([len(b) for b in by_rank], np.int64)
        by_id = dict(zip(self.id_of_rank.tolist(), by_rank, strict=True))
        self.token_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())

        inside = np.zeros(256, bool)  # bytes that some token has right before a space
        for token in as_bytes:
            for before, after in zip(token, token[1:]):
                inside[before] |= after == SPACE
        self.cut_before_space = ~inside
        self.cut_before_space[[*range(9, 14), SPACE]] = False  # white space runs stay whole

    def _visible(self, last: np.ndarray, second_last: np.ndarray) -> np.ndarray:
        """Whether text that ends in these two bytes may be cut there, before a space.

        White space outside ASCII ends in one of four second-last bytes; characters
        that share them are left uncut, which is always safe."""
        wide_space = (last >= 0x80) & np.isin(second_last, [0xC2, 0x9A, 0x80, 0x81])
        return self.cut_before_space[last] & ~wide_space

    def _encode_text(self, text: str) -> np.ndarray:
        """Ranks of one text."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a white space run too long for the splitter's backtracking
            from tokenizers import Tokenizer

            ids = Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
            rank_of_id = np.zeros(self.id_of_rank.max() + 1, np.uint32)
            rank_of_id[self.id_of_rank] = np.arange(len(self.id_of_rank))
            return rank_of_id[ids]

    def _encode_fragments(self, words: pa.Array) -> pa.Array:
        """The list of ids of each distinct fragment."""
        offsets, data = _buffers(words)
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        second_last = np.where(np.diff(offsets) > 1, data[np.maximum(offsets[1:] - 2, 0)], 0)
        # Fragments between two cuts can stand side by side in one call.
        between = (first == SPACE) & (np.diff(offsets) > 1) & self._visible(last, second_last)
        joined = words.filter(pa.array(between))
        ranks, counts = [], np.zeros(len(words), np.int64)
        if len(joined):
            ends, text = _buffers(joined)
            together = self._encode_text(text.tobytes().decode("utf-8"))
            reached = np.cumsum(self.length_of_rank[together])
            upto = np.searchsorted(reached, ends[1:]) + 1
            if not np.array_equal(reached[upto - 1], ends[1:]):
                raise AssertionError("a token runs across a certain cut")
            counts[between] = np.diff(upto, prepend=0)
            ranks.append(together)
        for k in np.flatnonzero(~between):
            alone = self._encode_text(data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8"))
            counts[k] = len(alone)
            ranks.append(alone)
        order = np.concatenate([np.flatnonzero(between), np.flatnonzero(~between)])
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        ends = pa.array(np.concatenate([[0], np.cumsum(counts[order])]))
        return pa.LargeListArray.from_arrays(ends, pa.array(self.id_of_rank[np.concatenate(ranks)])).take(pa.array(place))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first id."""
        offsets, data = _buffers(texts)
        ids, ends, start = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
            part, at = self._encode_slice(offsets[start : stop + 1] - offsets[start], data[offsets[start] : offsets[stop]])
            ids.append(part)
            ends.append(at[1:] + ends[-1][-1])
            start = stop
        return np.concatenate(ids), np.concatenate(ends)

    def _encode_slice(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros_like(offsets)
        spaces = np.flatnonzero(data[1:] == SPACE) + 1
        cuts = spaces[self._visible(data[spaces - 1], np.where(spaces > 1, data[spaces - 2], 0))]
        bounds = np.sort(np.concatenate([cuts, offsets]), kind="stable")  # merges two sorted runs
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
        distinct = pieces.dictionary_encode()
        lists = self._encode_fragments(distinct.dictionary).take(distinct.indices)
        reached = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        return lists.flatten().to_numpy(), reached[np.searchsorted(bounds, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        ends, data = _buffers(self.token_bytes.take(pa.array(ids)))
        at = ends[offsets]
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ForcedBoundaryBpe:
    """One vocabulary per Python worker."""
    return ForcedBoundaryBpe(path)


def _lists(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of an array of id lists; a null list is empty."""
    values = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return values, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids (``array<int>``) of a text column. The file must be readable under
    the same path on every executor."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer(tokenizer_file).encode(texts.fill_null(""))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    return ids_of(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of token ids, special tokens included."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return tokenizer(tokenizer_file).decode(*_lists(lists))

    return text_of(ids)


def encode_checked(text: Column, tokenizer_file: str, rows: int = 1000) -> Column:
    """A struct of ``ids`` and ``exact``, whether these decode to the very text.

    One pass does both, so a task needs one Python worker, and only ``rows`` decoded
    texts are held at a time."""

    @F.arrow_udf("ids array<int>, exact boolean")
    def checked(texts: pa.Array) -> pa.Array:
        vocabulary, texts = tokenizer(tokenizer_file), texts.fill_null("")
        ids, lengths, exact = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for start in range(0, len(texts), rows):
            part = texts.slice(start, rows)
            found, offsets = vocabulary.encode(part)
            exact.append(pc.equal(vocabulary.decode(found, offsets), part))
            ids.append(found)
            lengths.append(np.diff(offsets))
        offsets = pa.array(np.cumsum(np.concatenate(lengths)).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([lists, pa.concat_arrays(exact) if exact else pa.array([], pa.bool_())], ["ids", "exact"])

    return checked(text)


def ids_sha256(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        values, offsets = _lists(lists)
        raw = memoryview(values.astype("<u4")).cast("B")
        return pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])], pa.string())

    return digest(ids)


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def digest(lists: pa.Array) -> pa.Array:
        values, offsets = _lists(lists)
        raw = memoryview(values.astype("<u4")).cast("B")
        return pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return digest(ids)
