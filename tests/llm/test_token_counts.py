import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventide.llm import token_counts as T

# Texts made up for the tests: odd white space, special strings, signs newer than some Unicode tables.
TEXTS = [
    None, "", " ", "  ", "tail ", "  two  spaces ", "a\n b\n\n", "don't we'll 'tis", "naïve café  ¡hola!", "日本 語 text",
    "<|endoftext|> a <|endoftext|>", "<s> b </s>", "▁a ▁", "࢏ a\U0001e6c0b", "x" * 5000 + " 12345 #$%^", "word " * 3000,
    "a\x00b\x85c", "\r\na\tb", "emoji 😀😀", "ﬁ ligature",
]


def library_count(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_are_those_of_the_library(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    count = library_count(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "a b"), (None, "a b")], "doc_id long, text string")
    got = T.with_token_counts(docs.withColumn("n_tokens", T.F.lit("x")), path).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        assert row["n_tokens"] == (count(row["text"]) if row["text"] else 0), repr(row["text"])
    assert T.with_token_counts(docs.limit(0), path).count() == 0


def test_whole_tokens_are_proven():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, count = T.whole_tokens(path), library_count(path)
    assert len(whole) > 40_000 and all(count(text) == 1 for text in whole)
    assert " the" in whole and "  the" not in whole
