import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import token_alignment as A

# Texts made up for the tests: signs without an own piece, literal piece marks, special strings, long texts.
TEXTS = [
    None, "", " ", "a", "The quick brown fox; the lazy dog.", "  two  spaces ", "naïve café  ¡hola!\n\n¿qué?", "日本 語 text 😀",
    "▁a ▁", "<|endoftext|> </s> <s>", "<0x41>A", "unbelievably " * 700, "a\x00b", "x" * 3000, "The quick brown fox; the lazy dog.",
]


def brute_force(texts, files):
    """Alignment of each text token by token: groups, and links as pairs of ids."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    bytes_a = A.byte_level_tokens(a.get_vocab())
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelled = [
            [bytes_a[i] for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        ]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            yield [[], []], [], []
            continue
        spans = []
        for tokens in spelled:
            place, found = 0, []
            for token in tokens:
                found.append((place, place + len(token)))
                place += len(token)
            spans.append(found)
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, links, start = [], [], 0
        for end in shared:
            inside = [[(i, s) for i, s in zip(ids[k], spans[k]) if start <= s[0] and s[1] <= end] for k in (0, 1)]
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in inside))
            links += [(i, j) for i, s in inside[0] for j, t in inside[1] if max(s[0], t[0]) < min(s[1], t[1])]
            start = end
        yield ids, groups, links


@pytest.mark.parametrize("broadcast", [A.BROADCAST_PAIRS, 0])
def test_against_brute_force(spark, broadcast):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("pairs", A.F.lit(1))
    got = {r["doc_id"]: r for r in A.aligned_tokens(docs.repartition(3), *files, broadcast_pairs=broadcast).collect()}
    found = list(brute_force(TEXTS, files))
    count = Counter(link for _, _, links in found for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert len(got) == len(TEXTS)
    for i, (ids, groups, links) in enumerate(found):
        want = (len(ids[0]), len(ids[1]), len(groups), len(links), ";".join(groups),
                sum(count[link] == most[link[1]] for link in links), sum(count[link] for link in links))
        assert tuple(got[i])[1:] == want, repr(TEXTS[i])


def test_repeated_null_and_no_documents(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, "a b"), (None, None), (5, "a b"), (5, "a b")], "doc_id long, text string")
    got = A.aligned_tokens(docs, *files).collect()
    assert sorted(r["count_sum"] for r in got) == [0, 6, 6, 6]
    assert A.aligned_tokens(docs.limit(0), *files).count() == 0


def test_memory_of_a_large_batch(spark):
    """Many texts at once take little more memory than a few."""
    t = A.Tokenizers(*[os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    texts = pa.array(["The quick brown fox jumps over the lazy dog, again. " * 40] * 1500)
    tracemalloc.start()
    n = 0
    for start, end, *tokens in t.encode(texts):
        n += len(A.Aligned(t, *tokens).texts())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == len(texts)
    assert peak < 80e6, peak
