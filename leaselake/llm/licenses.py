"""Detect license notices using a positional inverted index of each template's rarest words."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from leaselake.llm.batches import (
    encode_utf8,
    broadcast_model,
    apply_chunked_udf,
    iter_text_chunks,
)
from leaselake.llm.columns import text_or_empty, with_struct_fields
from leaselake.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from leaselake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, concat_ranges

_OOV_WORD_ID = -1
_MATCH_TYPE = "struct<first_word: long, n_words: long, label: string, score: double, is_base: boolean>"


class LicenseMatch(NamedTuple):
    """A notice's position in a document, scored by the fraction of template weight matched."""

    first_word: int
    n_words: int
    label: str
    score: float
    is_base: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
    min_score: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, the license `matches`, their distinct sorted `labels`, and the best `score`.

    Words are runs of ASCII letters, digits and characters from other scripts, with only A-Z
    lowercased. A first pass computes document frequencies to weight each template word by IDF. A
    template matches if at least `min_score` of its weight occurs at or near the expected positions
    and all its key phrases are present. When matches mostly overlap, the one with the higher weight
    is reported. Base phrases are always reported, regardless of overlap. Text is never shuffled.

    Null or empty text has no words, no matches and a score of 0. Duplicate rows each count toward
    the IDF and get identical results. Long texts are not truncated, output columns overwrite
    existing columns of the same name, and empty input produces empty output.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    all_templates = [*base_phrases, *templates]
    vocabulary = _tokenize(
        [template.text.encode() for template in all_templates]
    ).vocabulary
    weights = _compute_idf(
        docs.select(text_or_empty(text_col).alias("text")), vocabulary
    )
    encoded_templates = [
        _EncodedTemplate(
            template, i < len(base_phrases), vocabulary, weights, min_score
        )
        for i, template in enumerate(all_templates)
    ]
    broadcast_index = broadcast_model(
        docs.sparkSession, _RareWordIndex(vocabulary, encoded_templates)
    )

    def scan_chunk(texts: pa.Array) -> dict:
        words = _tokenize(encode_utf8(texts))
        return {
            "n_words": words.counts,
            "matches": broadcast_index.value.matches(words),
        }

    scanned_df = with_struct_fields(
        docs,
        apply_chunked_udf(
            scan_chunk,
            f"n_words long, matches array<{_MATCH_TYPE}>",
            text_or_empty(text_col),
        ),
    )
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_ALPHANUMERIC, fold_case=True)


def _lookup_word_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its index in the template vocabulary, or `_OOV_WORD_ID` if absent."""
    return (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(_OOV_WORD_ID)
        .to_numpy()[words.ids]
    )


def _compute_idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute a positive IDF per word. Each task emits only document frequencies and a row count."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            words = _tokenize(chunk)
            word_ids = _lookup_word_ids(words, vocabulary)
            doc_word_pairs = np.unique(
                (words.owners * vocab_size + word_ids)[word_ids != _OOV_WORD_ID]
            )
            counts += np.append(
                np.bincount(doc_word_pairs % max(vocab_size, 1), minlength=vocab_size),
                len(chunk),
            )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    totals = dict(
        texts_df.mapInArrow(count_doc_freqs, "word long, n long")
        .groupBy("word")
        .sum("n")
        .collect()
    )
    doc_freqs = np.array([totals.get(word_id, 0) for word_id in range(vocab_size)])
    return 1 + np.log((totals.get(vocab_size, 0) + 1) / (doc_freqs + 1))


class _EncodedTemplate:
    """A license template encoded as word IDs with IDF weights.

    `anchors` holds the offsets of its rarest words, whose total weight exceeds twice the weight a
    match may be missing. Every match therefore has at least `needed_weight` in anchors, so
    filtering on anchors produces no false negatives.
    """

    def __init__(
        self,
        template: LicenseTemplate,
        is_base: bool,
        vocabulary: pa.Array,
        weights: np.ndarray,
        min_score: float,
    ):
        self.label = template.label
        self.is_base = is_base
        self._min_score = min_score
        self.words, *self._key_phrases = (
            _lookup_word_ids(_tokenize([text.encode()]), vocabulary)
            for text in (template.text, *template.key_phrases)
        )
        if not len(self.words) or not self._has_key_phrases(self.words):
            raise ValueError(
                f"a template of {template.label} lacks words or one of its key phrases"
            )
        is_exact = any(len(phrase) == len(self.words) for phrase in self._key_phrases)
        self.slack = 0 if is_exact else max(2, len(self.words) // 8)

        self.weights = weights[self.words]
        self.weight = self.weights.sum()
        max_missing_weight = (1 - min_score) * self.weight
        rarest_first = np.argsort(-self.weights, kind="stable")
        n_anchors = (
            np.searchsorted(
                np.cumsum(self.weights[rarest_first]), 2 * max_missing_weight, "right"
            )
            + 1
        )
        self.anchors = rarest_first[:n_anchors]
        self.needed_weight = self.weights[self.anchors].sum() - max_missing_weight

    def verify(self, word_ids: np.ndarray, start: int) -> LicenseMatch | None:
        """Return the match at `start`, if any, allowing each word to shift by up to `slack`."""
        region_start = start - self.slack
        region_size = len(self.words) + 2 * self.slack
        positions = np.arange(region_start, region_start + region_size)
        in_bounds = (positions >= 0) & (positions < len(word_ids))
        region = np.where(
            in_bounds, word_ids.take(positions, mode="clip"), _OOV_WORD_ID
        )
        match_mask = sliding_window_view(region, len(self.words)) == self.words
        score = self.weights[match_mask.any(axis=0)].sum() / self.weight
        if score < self._min_score or not self._has_key_phrases(region):
            return None
        begin = max(start, 0)
        end = min(start + len(self.words), len(word_ids))
        return LicenseMatch(
            begin, end - begin, self.label, min(float(score), 1.0), self.is_base
        )

    def _has_key_phrases(self, word_ids: np.ndarray) -> bool:
        return all(_has_phrase(word_ids, phrase) for phrase in self._key_phrases)


def _has_phrase(word_ids: np.ndarray, phrase: np.ndarray) -> bool:
    fits = 0 < len(phrase) <= len(word_ids)
    return fits and bool(
        (sliding_window_view(word_ids, len(phrase)) == phrase).all(axis=1).any()
    )


class _RareWordIndex:
    """Inverted index from each anchor word to its (template, offset) postings."""

    def __init__(self, vocabulary: pa.Array, templates: Sequence[_EncodedTemplate]):
        self._vocabulary = vocabulary
        self._notices = templates
        postings = sorted(
            (template.words[offset], template_id, offset)
            for template_id, template in enumerate(templates)
            for offset in template.anchors
        )
        word_ids, self._notice_nos, self._offsets = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._firsts = np.searchsorted(word_ids, np.arange(len(vocabulary)))
        # The extra trailing entry is for out-of-vocabulary words, whose ID is -1.
        self._lengths = np.bincount(word_ids, minlength=len(vocabulary) + 1)

    def matches(self, words: TokenizedTexts) -> list[list[LicenseMatch]]:
        """Return the matches in each document, sorted by position."""
        word_ids = _lookup_word_ids(words, self._vocabulary)
        positions = np.flatnonzero(self._lengths[word_ids])
        lengths = self._lengths[word_ids[positions]]
        postings = concat_ranges(self._firsts[word_ids[positions]], lengths)
        positions = np.repeat(positions, lengths)
        template_ids = self._notice_nos[postings]

        candidates_by_doc: list[list[tuple[float, LicenseMatch]]] = [
            [] for _ in words.counts
        ]
        for template_id in np.unique(template_ids):
            template = self._notices[template_id]
            mask = template_ids == template_id
            offsets = self._offsets[postings[mask]]
            for doc_idx, start in _find_candidate_starts(
                template, words, positions[mask], offsets
            ):
                doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2].tolist()
                if match := template.verify(
                    word_ids[doc_start:doc_end], start - doc_start
                ):
                    candidates_by_doc[doc_idx].append(
                        (match.score * template.weight, match)
                    )
        return [
            _remove_overlapping_matches(candidates) for candidates in candidates_by_doc
        ]


def _find_candidate_starts(
    template: _EncodedTemplate,
    words: TokenizedTexts,
    positions: np.ndarray,
    offsets: np.ndarray,
) -> list[tuple[int, int]]:
    """Return (document index, start) pairs with enough weighted anchor votes, strongest first."""
    order = np.argsort(positions - offsets, kind="stable")
    starts = (positions - offsets)[order]
    doc_indices = words.owners[positions[order]]
    cumulative_votes = np.concatenate(
        [[0], np.cumsum(template.weights[offsets[order]])]
    )

    def sum_votes_within(radius: int) -> np.ndarray:
        upper_bounds = np.searchsorted(starts, starts + radius, "right")
        return (
            cumulative_votes[upper_bounds]
            - cumulative_votes[np.searchsorted(starts, starts - radius)]
        )

    candidates = np.flatnonzero(
        sum_votes_within(template.slack) >= template.needed_weight - 1e-6
    )
    candidates = candidates[
        np.argsort(-sum_votes_within(0)[candidates].round(6), kind="stable")
    ]
    return list(
        dict.fromkeys(
            zip(doc_indices[candidates].tolist(), starts[candidates].tolist())
        )
    )


def _remove_overlapping_matches(
    candidates: list[tuple[float, LicenseMatch]],
) -> list[LicenseMatch]:
    """Drop matches more than half covered by higher-weight ones. Base phrases are exempt."""
    selected, covered_positions = [], set()
    for _, match in sorted(candidates, key=lambda candidate: -candidate[0]):
        positions = range(match.first_word, match.first_word + match.n_words)
        if match.is_base:
            selected.append(match)
        elif 2 * len(covered_positions.intersection(positions)) <= len(positions):
            selected.append(match)
            covered_positions.update(positions)
    return sorted(selected)
