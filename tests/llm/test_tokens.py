"""Token ids against the tokenizers library, and what token files give back."""

import os
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petstar.llm.bpe import decode, encode, ids_crc32, ids_sha256, tokenizer
from petstar.llm.token_files import read_token_files, with_starts, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [
    "", "a", " a", "a  b", "a \n b ", "  x", "\n\nx", "x  y à le été  ñ  z　 q",
    "<|endoftext|> a <|endoftext|>b  <|endoftext|>", "don't 's 're it 's\x1c x\x85 y", "日本 語 テスト 🎉 🎉x ‰ “ ”",
    "a" * 3000, " " * 50 + "a", "\t \t x", "  x   y",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_equal_the_library(library, monkeypatch):
    texts = TEXTS + [" ".join(TEXTS[i:]) for i in range(len(TEXTS))] + [" " * 300_000 + "ab cd"]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for slice_bytes in (16 << 20, 50):
        monkeypatch.setattr("petstar.llm.bpe.SLICE_BYTES", slice_bytes)
        ids, at = tokenizer(FILE).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want
        assert tokenizer(FILE).decode(ids, at).to_pylist() == texts


def test_columns_and_nulls(spark, library):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "doc_id long, text string")
    ids = rows.select("*", encode(F.col("text"), FILE).alias("ids"))
    got = ids.select("*", decode(F.col("ids"), FILE).alias("back"), ids_sha256(F.col("ids")).alias("sha"), ids_crc32(F.col("ids")).alias("crc")).orderBy("doc_id").collect()
    assert [r.back for r in got] == [*TEXTS, ""]
    assert got[-1].ids == [] and got[-1].crc == 0 and got[-1].sha.startswith("e3b0c44298fc1c14")


@pytest.mark.parametrize("partitions", [1, 4])
def test_token_files_give_back_every_id(spark, library, tmp_path, partitions):
    texts = [*TEXTS, None, *TEXTS]
    rows = [((7 * i) % 31, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        write_token_files(docs, str(tmp_path / "ids"), FILE)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    stored = read_token_files(spark, str(tmp_path / "ids"))
    found = with_starts(stored.select("doc_id", "file", F.size("ids").alias("n_tokens"), ids_crc32(F.col("ids")).alias("crc"))).orderBy("doc_id").collect()
    start = 0
    for r, (key, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        raw = b"".join(i.to_bytes(4, "little") for i in want)
        assert (r.doc_id, r.start, r.n_tokens, r.crc) == (key, start, len(want), zlib.crc32(raw))
        start += len(want)


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), FILE)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
