"""Language identification with string kernels.

Two texts are alike when they share many short byte sequences. The blended spectrum
kernel counts the n-grams of several lengths that occur in both texts, each once, over
the geometric mean of what occurs in either. Nystroem landmarks turn that kernel into
coordinates, and one ridge regression per language separates it from the rest.

The kernel is a product of presence vectors, so landmarks and regression fold into one
weight per n-gram and language: scoring is a matrix product per batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LENGTHS = (2, 3, 4)
SLOTS = 1 << 15  # n-grams are hashed into this many presence flags

# ASCII letters stay, other ASCII becomes a space; bytes of other characters stay.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams occur anywhere in the text, as booleans."""
    seen = np.zeros(SLOTS, bool)
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    gram = codes
    for n in range(2, max(LENGTHS) + 1):
        gram = (gram[:-1] << np.uint32(8)) | codes[n - 1 :] if n <= 4 else gram[:-1] * np.uint32(257) + codes[n - 1 :]
        if n in LENGTHS and len(gram):
            seen[((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 15)] = True
    return seen


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per n-gram (row) and language (column), and one offset per language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, flags: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(flags.sum(axis=1), 1))[:, None]
        return flags.astype(np.float32) @ self.weights / size + self.offsets


def fit(flags: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nystroem coordinates.

    Every ``len(rows) / landmarks``-th row, in label order, is a landmark."""
    languages = sorted(set(labels))
    order = np.argsort(labels, kind="stable")
    unit = flags.astype(np.float32)
    unit /= np.sqrt(np.maximum(flags.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    marks = unit[order[np.unique(np.linspace(0, len(order) - 1, min(landmarks, len(order))).astype(int))]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > values.max() * 1e-6
    to_coordinates = vectors[:, kept] / np.sqrt(values[kept])
    x = (unit @ marks.T) @ to_coordinates
    y = (np.array(labels)[:, None] == np.array(languages)[None, :]).astype(float)
    share = 1 / y.sum(axis=0)[y.argmax(axis=1)]  # every language weighs the same
    centre, base = share @ x / share.sum(), share @ y / share.sum()
    weighed = (x - centre) * share[:, None] * len(x) / share.sum()
    solved = np.linalg.solve(weighed.T @ (x - centre) + ridge * np.eye(x.shape[1]), weighed.T @ (y - base))
    return LanguageModel(languages, (marks.T @ (to_coordinates @ solved)).astype(np.float32), base - centre @ solved)


def train(docs: DataFrame, rows_per_language: int = 300, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on at most ``rows_per_language`` labelled rows of each language, taken in the
    order of a hash of the id. Executors reduce each text to packed presence flags, so
    the driver gets 4 kB a row. Rows that repeat an id and a label count once, with their
    smallest text. None if no row has a label and a text with letters."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        words = (t.as_py() for t in texts)
        return pa.array([np.packbits(presence(t)).tobytes() if has_letter(t) else None for t in words], pa.binary())

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    turn = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("sample"), "id"), "id")
    ids = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    ids = ids.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= rows_per_language).select("id", "lang").distinct()
    texts = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    one_each = texts.join(F.broadcast(ids), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text"))
    rows = one_each.select("id", "lang", packed("text").alias("flags")).where("flags is not null")
    rows = sorted(rows.collect(), key=lambda r: (r["lang"], r["id"], bytes(r["flags"])))
    if not rows:
        return None
    flags = np.unpackbits(np.frombuffer(b"".join(r["flags"] for r in rows), np.uint8)).reshape(len(rows), SLOTS)
    return fit(flags, [r["lang"] for r in rows])


def identify(text: Column, model: LanguageModel | None, rows: int = 64) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every text, read whole.

    Null texts, texts without any letter, and all texts where there is no model get
    ``und`` with score 0. Of languages with equal scores, the first by name is taken."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts) if model else 0, rows):
            batch = texts.slice(start, rows).to_pylist()
            spoken = [k for k, t in enumerate(batch) if t and has_letter(t)]
            if spoken:
                found = model.scores(np.stack([presence(batch[k]) for k in spoken]))
                for k, best, score in zip(spoken, found.argmax(axis=1), found.max(axis=1)):
                    languages[start + k] = model.languages[best]
                    scores[start + k] = min(1.0, max(0.0, float(score)))
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)
