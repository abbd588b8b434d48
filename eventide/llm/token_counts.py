"""Token counts without tokenizing: most pieces of a text are one token as they stand.

A tokenizer first splits a text into pieces (a word with the space before it, a
number, white space) and then merges signs inside each piece. Before a job
starts, every string of the vocabulary is encoded alone once; those that give
one token are *whole*. Tasks split texts, count whole pieces as one each and
let the library merge only the rest, whose counts they remember.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers split texts, as their library documents it.
BYTE_LEVEL_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek and Cyrillic signs: every version of Unicode sorts them alike.
_NEWER_SIGNS = regex.compile(r"[^\x00-ԯ]")
_SPACED_PIECES = regex.compile("▁+[^▁]*|[^▁]+")
REMEMBERED = 200_000  # pieces per worker; longer ones than LONG are not kept
LONG = 64


class ByteLevel:
    """Pieces of a byte-level tokenizer file, found by the pattern itself."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.known_sign = lru_cache(None)(self._known_sign)

    def _known_sign(self, sign: str) -> bool:
        """Whether the pattern splits around ``sign`` as the library does; their Unicode tables may differ in age."""
        for text in ("a" + sign, "1" + sign, "!" + sign):
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if [end - start for _, (start, end) in pieces] != [len(p) for p in BYTE_LEVEL_PIECES.findall(text)]:
                return False
        return True

    def pieces(self, text: str) -> list[str] | None:
        if any(token in text for token in self.special):
            return None
        if _NEWER_SIGNS.search(text) and not all(map(self.known_sign, set(text))):
            return None
        return BYTE_LEVEL_PIECES.findall(text)

    def total(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    merged = total  # a piece alone splits no further

    def candidates(self) -> list[str]:
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        entries = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        return [entry for entry in entries if self.pieces(entry) == [entry]]


class Spaced:
    """Pieces of a sentence-piece model: a run of spaces and what follows it.

    That holds only if no vocabulary entry has a space behind another sign; with
    other models each text is one piece.
    """

    def __init__(self, model):
        self.model = model
        self.entries = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.splits = "▁" in self.entries and not any(regex.search("[^▁]▁", entry) for entry in self.entries)

    def pieces(self, text: str) -> list[str] | None:
        if not self.splits:
            return None
        pieces = _SPACED_PIECES.findall(self.model.normalize(text))
        # A piece encoded alone gets a space in front, so the first one must have it too.
        return pieces if pieces and pieces[0][0] == "▁" else None

    def merged(self, piece: str) -> int:
        if piece == "▁":
            return 1
        return self.total(piece[1:].replace("▁", " "))

    def total(self, text: str) -> int:
        return len(self.model.encode(text, num_threads=1))

    def candidates(self) -> list[str]:
        return [entry for entry in self.entries if entry[0] == "▁"]


class Whole:
    """Any other tokenizer file: each text is one piece, counted by the library."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def pieces(self, text: str) -> None:
        return None

    merged = total = ByteLevel.total

    def candidates(self) -> list[str]:
        return []


@lru_cache(4)
def load(path: str) -> ByteLevel | Spaced | Whole:
    """The tokenizer in ``path``: a sentence-piece ``.model`` or a tokenizers ``.json``."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return Spaced(SentencePieceProcessor(model_file=path))
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = pre_tokenizers.ByteLevel(add_prefix_space=False)
    byte_level = tokenizer.normalizer is None and repr(tokenizer.pre_tokenizer) == repr(plain)
    return ByteLevel(tokenizer) if byte_level else Whole(tokenizer)


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that are one piece and, encoded alone, one token."""
    tokenizer = load(path)
    return frozenset(piece for piece in tokenizer.candidates() if tokenizer.merged(piece) == 1)


@lru_cache(4)
def _remembered(path: str) -> Callable[[str], int]:
    """Tokens of a piece; a Python worker keeps the counts between tasks."""
    return lru_cache(REMEMBERED)(load(path).merged)


def counter(path: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function that counts the tokens of one text."""
    tokenizer, remembered = load(path), _remembered(path)

    def count(text: str) -> int:
        if not text:
            return 0
        pieces = tokenizer.pieces(text)
        if pieces is None:
            return tokenizer.total(text)
        rest = [p for p in pieces if p not in whole]
        return len(pieces) - len(rest) + sum(remembered(p) if len(p) <= LONG else tokenizer.merged(p) for p in rest)

    return count


def with_token_counts(docs: DataFrame, path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``name``, which replaces one of that name.

    ``path`` is a tokenizer file that every executor can open. Counts are those
    of the library with its defaults, without begin, end or padding tokens. A
    null or empty text has none; texts of any length are counted whole. Rows
    are independent: repeated ones and null ids stay as they are.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))  # at most one string per vocabulary entry

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(path, whole.value)
        for texts in batches:
            yield pd.Series([count(t or "") for t in texts], dtype="int64")

    return docs.withColumn(name, counts(F.col(text)))
