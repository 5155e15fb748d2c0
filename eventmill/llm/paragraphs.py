"""Vectorized paragraph splitting and sparse word n-gram features for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventmill.llm.texts import from_layout, layout, cumulative_offsets

_MAX_NGRAM_SIZE = 3
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.isin(np.arange(256), list((ascii_letters + digits).encode()))
_IS_PARAGRAPH_END = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class Paragraphs:
    """A batch of texts split into paragraphs and tokenized into words.

    A line break ends a paragraph only after a sentence or a blank line; others are soft wraps.
    Paragraph ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Words are lowercased runs of ASCII
    letters and digits, and ``paragraph_of_word`` maps each word to its paragraph index.
    """

    data: np.ndarray
    bounds: np.ndarray
    words: pa.BinaryArray
    paragraph_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Paragraphs":
        """Split the texts into paragraphs, preserving order."""
        data, offsets = layout(texts)
        newlines = np.flatnonzero(data == ord("\n"))
        prev_indices = (
            newlines - 1 - (data.take(newlines - 1, mode="clip") == ord("\r"))
        )
        ends = newlines[_IS_PARAGRAPH_END[data.take(prev_indices, mode="clip")]] + 1
        return cls._at(data, np.union1d(offsets, ends))

    @classmethod
    def each(cls, paragraphs: Sequence[str]) -> "Paragraphs":
        """Build a batch that treats each string as one paragraph."""
        return cls._at(
            *layout(pa.array([f"{text}\n" for text in paragraphs], pa.string()))
        )

    @classmethod
    def _at(cls, data: np.ndarray, bounds: np.ndarray) -> "Paragraphs":
        in_word = _IS_WORD_BYTE[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = from_layout(
            _LOWERCASE_TABLE[data[in_word]], cumulative_offsets(ends - starts)
        )
        n_words = np.diff(np.searchsorted(starts, bounds))
        return cls(data, bounds, words, np.repeat(np.arange(len(n_words)), n_words))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> str:
        """Return the text of paragraph ``i``, including its line break."""
        return (
            self.data[self.bounds[i] : self.bounds[i + 1]]
            .tobytes()
            .decode(errors="replace")
        )


@dataclass(frozen=True)
class Incidence:
    """A binary CSR matrix, where row ``i`` is nonzero at ``columns[firsts[i]:firsts[i + 1]]``."""

    firsts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> "Incidence":
        """Build a matrix from the coordinates of its ones, which may be unsorted or duplicated."""
        flat_indices = np.sort(rows * shape[1] + columns)
        rows, columns = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], shape[1]
        )
        return cls(np.searchsorted(rows, np.arange(shape[0] + 1)), columns)

    def row(self, i: int) -> np.ndarray:
        """Return the column indices of the nonzero entries in row ``i``."""
        return self.columns[self.firsts[i] : self.firsts[i + 1]]

    def transposed(self, n_columns: int) -> "Incidence":
        """Return the transpose of this matrix."""
        n_rows = len(self.firsts) - 1
        rows = np.repeat(np.arange(n_rows), np.diff(self.firsts))
        return Incidence.of(self.columns, rows, (n_columns, n_rows))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.zeros((len(self.firsts) - 1, dense.shape[1]), dense.dtype)
        nonempty = np.flatnonzero(np.diff(self.firsts))
        product[nonempty] = np.add.reduceat(
            dense.take(self.columns, axis=0), self.firsts[nonempty]
        )
        return product


class NGramVocabulary:
    """Maps the word n-grams (up to trigrams) of a reference corpus to feature indices."""

    def __init__(self, corpus: Paragraphs):
        self._words = corpus.words.unique()
        self._codes = np.unique(self._grams(corpus)[1])
        self.is_phrase = self._codes > len(self._words)

    def __len__(self) -> int:
        return len(self._codes)

    def features(self, paragraphs: Paragraphs) -> Incidence:
        """Return a binary matrix of the vocabulary n-grams present in each paragraph."""
        rows, codes = self._grams(paragraphs)
        indices = np.searchsorted(self._codes, codes)
        in_vocab = self._codes.take(indices, mode="clip") == codes
        return Incidence.of(
            rows[in_vocab], indices[in_vocab], (len(paragraphs), len(self))
        )

    def _grams(self, paragraphs: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and integer code of each n-gram of in-vocabulary words."""
        word_ids = pc.index_in(paragraphs.words, self._words).fill_null(-1).to_numpy()
        word_ids = np.append(word_ids + 1, 0).astype(np.int64)
        paragraph_ids = np.append(paragraphs.paragraph_of_word, -1)
        ends = np.flatnonzero(word_ids)
        rows = [paragraph_ids[ends]]
        codes = [word_ids[ends]]
        for _ in range(1, _MAX_NGRAM_SIZE):
            can_extend = (word_ids[ends + 1] > 0) & (
                paragraph_ids[ends + 1] == paragraph_ids[ends]
            )
            ends = ends[can_extend] + 1
            rows.append(paragraph_ids[ends])
            codes.append(
                codes[-1][can_extend] * (len(self._words) + 1) + word_ids[ends]
            )
        return np.concatenate(rows), np.concatenate(codes)
