"""Exact token counts of byte-pair vocabularies.

Short pieces of text are counted by the tokenizer library.  Longer ones are
merged here, without building token ids: a word starts as one symbol per character.  Adjacent pairs wait in a heap
ordered by merge rank; each merge joins two neighbours of a linked list, so a
word's token count is its number of symbols minus its number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.common import MEMO_WORD, Memo, text_or_empty


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair can be merged any more."""
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= size or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        after[i] = after[j]
        if after[j] < size:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and (rank := ranks.get((symbols[a], symbols[b]))) is not None:
                heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
    return size - merges


# Working out a rare word takes far longer than looking it up, so more words are kept here than elsewhere.
SEEN = 400_000


class TokenCounter:
    """Token counts under one vocabulary file; repeated pieces of text are looked up."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.library = spec["model"], Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        pairs = (tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        # Where white space never becomes part of a token, a text splits at its spaces.
        words = [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str("a b")]
        self.separate = words == ["a", "b"]
        self.words, self.pieces = Memo(self._word, SEEN), Memo(self._piece, SEEN)

    def _word(self, word: str) -> int:
        return merged_length([*word[:-1], word[-1] + self.word_end], self.ranks)

    def _plain(self, text: str) -> int:
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return sum(self.words[w] for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text) if w)

    def _piece(self, piece: str) -> int:
        if not piece:
            return 0
        if len(piece) <= MEMO_WORD:  # the library is faster on short pieces, and slow on very long words
            return len(self.library.encode(piece, add_special_tokens=False))
        if not self.special:
            return self._plain(piece)
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(self._plain(p) for p in parts if p)

    def count(self, text: str) -> int:
        if self.separate:
            return sum(map(self.pieces.__getitem__, text.split(" ")))
        return self._piece(text)


@lru_cache(maxsize=4)
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of a text column under the vocabulary file (the same path on every machine)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(vocabulary)
        for batch in batches:
            yield batch.map(tokens.count).astype("int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every document.

    A null text counts as empty: no bytes and no tokens.  Existing columns of
    these names are replaced; repeated rows are counted each.
    """
    return (docs.withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long"))
            .withColumn("n_tokens", token_count(text_or_empty(), vocabulary))
            .withColumn("over_limit", F.col("n_tokens") > limit))
