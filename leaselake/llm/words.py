"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from leaselake.llm.batches import encode_utf8

# Word separator sets. Both are ASCII, so they never split a multi-byte UTF-8 sequence.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chain_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each sequence with the hash of its next element."""
    mixed = prefix_hashes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of `size` positions, true where any half-open range covers the position."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


class TokenizedTexts:
    """A batch of texts tokenized into one flat, dictionary-encoded array of words.

    Word `i` is `vocabulary[ids[i]]` and belongs to text `owners[i]`. Text `t` has `counts[t]`
    words starting at index `bounds[t]`. `fold_case` lowercases ASCII letters only.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes, fold_case: bool):
        data = b" ".join([b"", *texts, b""])
        data = data.lower() if fold_case else data
        is_word_byte = bytearray(b"\x01" * 256)
        for byte in separators:
            is_word_byte[byte] = 0
        word_mask = np.frombuffer(data.translate(is_word_byte), np.bool_)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        buffers = [
            lengths_to_offsets(self._ends - self._starts),
            data.translate(None, separators),
        ]
        encoded_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        self.ids = encoded_words.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.ids)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        hashes = map(xxhash.xxh3_64_intdigest, encode_utf8(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def growing_windows(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length from 1 to `max_length` with the n-gram hash at every start position.

        N-grams can cross text boundaries; use `fits` to filter those out.
        """
        word_hashes = hashes = self.vocabulary_hashes()[self.ids]
        yield 1, hashes
        for length in range(2, max_length + 1):
            hashes = chain_hashes(hashes[:-1], word_hashes[length - 1 :])
            yield length, hashes

    def fits(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return whether the n-gram of `length` words at each start lies within a single text."""
        return starts + length <= self.bounds[self.owners[starts] + 1]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle starts and hashes. A shorter, non-empty text yields one shingle."""
        shingle_hashes = np.zeros(len(self), np.uint64)
        is_start = self.fits(np.arange(len(self)), length)
        for size, hashes in self.growing_windows(length):
            starts = (
                self.bounds[:-1][self.counts == size]
                if size < length
                else is_start.nonzero()
            )
            shingle_hashes[starts] = hashes[starts]
        is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), shingle_hashes[is_start]

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word numeric or boolean values for each text."""
        sums = np.bincount(self.owners, values, len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def byte_ranges(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return text-relative (start, end) byte offsets for words `first` through `last`."""
        text_starts = self._text_starts[self.owners[first]]
        return np.column_stack(
            [self._starts[first] - text_starts, self._ends[last] - text_starts]
        )
