import zlib

import numpy as np
from tokenizers import Tokenizer

from eventide.llm import token_store as T

# Texts made up for the tests, odd ones among them.
TEXTS = [
    None, "", " ", "  ", "a  b   c", "a\n b", "a \n\n  b \t c", "don't we'll 'tis", "ä é  ö ß", " 　x  y",
    "naïve café  ¡hola! ", "x" * 5000 + " 12345 67 #$%^", "<|endoftext|> a <|endoftext|>", "日本 語 text", "tail ", " head",
    "١٢٣ ½ ² a\x85b a  b", "emoji 😀 😀  done",
    "end  ", "x.\ny,z;\n\nq 's a.b,c 'S!? .", "\nfirst\n", "a,'s it's,'t b.'ll", "é.\nü, ñ\n ñ", "tail\n", "1.5,6\n7", " .a\n.", "\r\na\r\nb",
]


def test_levels_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), rng.integers(0, 50257, 5000), rng.integers(0, 2**32, 999), np.arange(256), np.array([2**32 - 1])):
        ids = ids.astype(np.uint32)
        levels = T.encode_levels(ids)
        assert (T.decode_levels(levels) == ids).all()
        assert [T.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_store_holds_the_tokenizers_ids(spark, tmp_path):
    file = T.tokenizer_file()
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    rows = [(i * 3, TEXTS[i % len(TEXTS)]) for i in range(200)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").withColumn("start", T.F.lit("x"))
    T.write_tokens(docs, str(tmp_path / "store"), file)
    store = T.read_store(spark, str(tmp_path / "store"))
    got = T.per_document(store, "crc long", T.ids_crc32).orderBy("doc_id").collect()
    start, every = 0, {}
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        every[doc_id] = ids
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids)), repr(text)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    places = [(d, i) for d, ids in every.items() for i in (0, len(ids) // 2, len(ids) - 1, len(ids))]
    found = T.tokens_at(store, spark.createDataFrame(places, "doc_id long, index int")).collect()
    assert {(r["doc_id"], r["index"]): r["token"] for r in found} == {(d, i): every[d][i] for d, i in places if i < len(every[d])}


def test_repeated_null_and_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (None, None), (5, "b"), (5, "b")], "doc_id long, text string")
    T.write_tokens(docs, str(tmp_path / "odd"), T.tokenizer_file())
    got = T.per_document(T.read_store(spark, str(tmp_path / "odd")), "crc long", T.ids_crc32).collect()
    assert sorted(r["start"] for r in got)[:2] == [0, got[0]["n_tokens"]] and len(got) == 4
    T.write_tokens(docs.limit(0), str(tmp_path / "none"), T.tokenizer_file())
    assert T.per_document(T.read_store(spark, str(tmp_path / "none")), "crc long", T.ids_crc32).count() == 0


def test_long_documents_are_encoded_in_small_blocks(spark, tmp_path):
    """A worker holds the pieces and ids of one block at a time, so blocks stay small."""
    docs = spark.createDataFrame([(i, f"some words {i} " * 50_000) for i in range(6)], "doc_id long, text string").coalesce(1)
    T.write_tokens(docs, str(tmp_path / "store"), T.tokenizer_file())
    store = T.read_store(spark, str(tmp_path / "store"))
    assert max(len(r["doc_ids"]) for r in store.select("doc_ids").collect()) <= 3
    got = T.per_document(store, "crc long", T.ids_crc32).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == list(range(6))
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:i]) for i in range(6)]
