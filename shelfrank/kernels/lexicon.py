"""In-memory word vector lookup and bag-of-words encoding for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import sparse_dense_matmul


class BagsOfWords(NamedTuple):
    """In-vocabulary word counts of a batch's distinct texts, as (text, word, count) entries sorted by text and word."""

    text_of_row: np.ndarray
    texts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Each entry's count divided by the number of in-vocabulary words in its text."""
        return self.counts / self.totals[self.texts]


class Lexicon(NamedTuple):
    """A vocabulary and its embedding matrix, with one row per word."""

    words: pa.Array
    vectors: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and vocabulary index of every in-vocabulary word, in order of occurrence."""
        token_lists = pc.split_pattern(texts, " ")
        tokens = token_lists.flatten()
        word_ids = pc.index_in(tokens, value_set=self.words)
        in_vocab = pc.and_(word_ids.is_valid(), pc.not_equal(tokens, ""))
        return (
            pc.list_parent_indices(token_lists).filter(in_vocab).to_numpy(),
            word_ids.filter(in_vocab).to_numpy(),
        )

    def bags(self, texts: pa.Array) -> BagsOfWords:
        encoded = texts.dictionary_encode()
        text_ids, word_ids = self.find(encoded.dictionary)
        stride = len(self.words) + 1
        composite_keys, counts = np.unique(
            text_ids * stride + word_ids, return_counts=True
        )
        totals = np.bincount(text_ids, minlength=len(encoded.dictionary))
        return BagsOfWords(
            encoded.indices.to_numpy(),
            *np.divmod(composite_keys, stride),
            counts,
            totals,
        )

    def means(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's in-vocabulary word count and mean word vector (zeros if the count is 0)."""
        bags = self.bags(texts)
        means = sparse_dense_matmul(
            bags.texts, bags.words, bags.shares, self.vectors, len(bags.totals)
        )
        return bags.totals[bags.text_of_row], means[bags.text_of_row]
