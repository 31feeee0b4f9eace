"""Detect and remove benchmark contamination using a broadcast hash index of word n-grams."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from leaselake.llm.batches import encode_utf8, broadcast_model, apply_chunked_udf
from leaselake.llm.columns import rewrite_text, text_or_empty, with_struct_fields
from leaselake.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
)
from leaselake.workspace import materialize

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"


class BenchmarkNgramIndex:
    """Index from each distinct word n-gram to the benchmark items that contain it.

    A bitmap keyed on the leading hash bits filters out most of a text's n-grams. The rest are
    looked up by binary search over the sorted hashes, and each hit is verified word by word.
    """

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], ngram_size: int
    ):
        self.item_ids = list(item_ids)
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, fold_case=True)
        self._vocabulary = words.vocabulary
        self._ids = words.ids

        starts, hashes = words.shingles(ngram_size)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        self._items = words.owners[starts].astype(np.int32)
        lengths = np.minimum(words.counts[self._items], ngram_size)

        is_new = np.ones(len(starts), np.bool_)
        is_new[1:] = lengths[1:] != lengths[:-1]
        for offset in range(ngram_size):
            is_new[1:] |= (
                np.diff(words.ids[starts + np.minimum(offset, lengths - 1)]) != 0
            )
        self._item_bounds = np.append(np.flatnonzero(is_new), len(starts)).astype(
            np.int32
        )
        self._hashes = hashes[is_new]
        self._starts = starts[is_new].astype(np.int32)
        self.lengths = lengths[is_new].astype(np.int32)
        self._used_lengths = set(np.unique(lengths).tolist())

        prefix_bits = max(20, (8 * len(self._hashes)).bit_length())
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, np.bool_)
        self._flags[self._hashes >> self._shift] = True

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram ID of every indexed n-gram found in `words`."""
        hits = [np.empty((2, 0), np.int64)]
        for length, hashes in words.growing_windows(max(self._used_lengths, default=1)):
            if length in self._used_lengths:
                hits.append(
                    self._verified(words, *self._look_up(words, hashes, length), length)
                )
        return tuple(np.hstack(hits))

    def items_with(self, ngram_ids: np.ndarray) -> set[str]:
        """Return the IDs of the benchmark items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        offsets = self._item_bounds[ngram_ids]
        items = np.unique(
            self._items[
                concat_ranges(offsets, self._item_bounds[ngram_ids + 1] - offsets)
            ]
        )
        return {self.item_ids[item] for item in items} - {None}

    def _look_up(self, words: TokenizedTexts, hashes: np.ndarray, length: int):
        starts = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        starts = starts[words.fits(starts, length)]
        lower_bounds = np.searchsorted(self._hashes, hashes[starts])
        n_equal = np.searchsorted(self._hashes, hashes[starts], "right") - lower_bounds
        return np.repeat(starts, n_equal), concat_ranges(lower_bounds, n_equal)

    def _verified(
        self,
        words: TokenizedTexts,
        starts: np.ndarray,
        ngram_ids: np.ndarray,
        length: int,
    ):
        hits = np.stack([starts, ngram_ids])[:, self.lengths[ngram_ids] == length]
        for offset in range(length):
            actual = words.vocabulary.take(words.ids[hits[0] + offset])
            expected = self._vocabulary.take(self._ids[self._starts[hits[1]] + offset])
            hits = hits[:, pc.equal(actual, expected).to_numpy(zero_copy_only=False)]
        return hits


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    text_col: str = "text",
    max_batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a `benchmark` of (`item_id`, `text`).

    Words are runs of ASCII letters, digits and characters from other scripts, with only A-Z
    lowercased. An n-gram is `ngram_size` consecutive words of an item, or the whole item if it is
    shorter. Every word covered by a matching n-gram counts as a hit. Adds `n_words`, `n_hit`,
    `contaminated`, `item_ids` (sorted strings), `spans` (runs of hits: `start` and `end` in code
    points, `first_word`, `n_words`) and `clean_text` (the text with those spans removed).

    Null or empty text has no words. Items without words match nothing, items with a null ID match
    but are not listed, and duplicate IDs are listed once. Duplicate rows get identical results.
    Long texts are not truncated, output columns overwrite existing columns of the same name, and
    empty input produces empty output.

    The documents are never shuffled. Items are collected and broadcast in batches of at most
    `max_batch_bytes` (or one item); a larger benchmark takes several scans, with the same result.
    """
    empty_array = array()
    docs = docs.withColumns(
        {
            "item_ids": empty_array.cast("array<string>"),
            "spans": empty_array.cast(_SPANS_TYPE),
        }
    )
    broadcast_index = None
    for items in _split_benchmark_by_size(benchmark, max_batch_bytes):
        if broadcast_index is not None:
            docs = materialize(docs.drop("clean_text"), "partly-scanned")
            broadcast_index.destroy()
        index = BenchmarkNgramIndex(
            items["item_id"].to_pylist(), encode_utf8(items["text"]), ngram_size
        )
        broadcast_index = broadcast_model(docs.sparkSession, index)
        docs = _scan_for_overlap(docs, broadcast_index, text_col)
    return docs.withColumns(
        {
            "clean_text": coalesce("clean_text", text_or_empty(text_col)),
            "contaminated": col("n_hit") > 0,
        }
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated documents, or remove only the matching spans from their text.

    Clean rows, including those with null text, are unchanged. See `find_contamination` for details.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")

    def remove_contamination(df: DataFrame) -> DataFrame:
        scanned_df = find_contamination(df, benchmark, ngram_size)
        return (
            scanned_df.filter(~col("contaminated"))
            if remove == "documents"
            else scanned_df
        )

    return rewrite_text(docs, remove_contamination, text=text_col)


def _split_benchmark_by_size(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in hash buckets, checking bucket sizes before collecting any."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items_df = items_df.distinct()
    size = F.sum(octet_length(concat_ws(" ", "item_id", "text"))).alias("size")
    n_buckets = math.ceil((items_df.agg(size).first()[0] or 1) / max_bytes)

    def assign_bucket(n: int):
        return pmod(xxhash64("item_id", "text"), lit(n))

    def has_oversized_bucket(n: int) -> bool:
        buckets_df = items_df.groupBy(assign_bucket(n)).agg(
            size, count("*").alias("n_items")
        )
        return not buckets_df.filter(
            (col("size") > max_bytes) & (col("n_items") > 1)
        ).isEmpty()

    while n_buckets > 1 and has_oversized_bucket(n_buckets):
        n_buckets += math.ceil(n_buckets / 4)
    bucket_ids = (
        [(0,)]
        if n_buckets == 1
        else items_df.select(assign_bucket(n_buckets)).distinct().collect()
    )
    for (bucket_id,) in bucket_ids:
        yield items_df.filter(assign_bucket(n_buckets) == bucket_id).toArrow()


def _scan_for_overlap(
    docs: DataFrame, broadcast_index: Broadcast, text_col: str
) -> DataFrame:
    """Merge the hits from one n-gram index into the `item_ids` and `spans` from previous scans."""

    def scan_chunk(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> dict:
        return _compute_contamination(
            broadcast_index.value, encode_utf8(texts), item_ids.to_pylist(), spans
        )

    return with_struct_fields(
        docs,
        apply_chunked_udf(
            scan_chunk,
            _CONTAMINATION_SCHEMA,
            text_or_empty(text_col),
            docs.item_ids,
            docs.spans,
        ),
    )


def _compute_contamination(
    index: BenchmarkNgramIndex,
    texts: list[bytes],
    item_ids: list,
    prior_spans: pa.Array,
) -> dict:
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC, fold_case=True)
    starts, ngram_ids = index.occurrences(words)
    is_hit = coverage_mask(starts, starts + index.lengths[ngram_ids], len(words))
    flat_spans = prior_spans.flatten()
    doc_starts = words.bounds[prior_spans.value_parent_indices().to_numpy()]
    span_starts = doc_starts + flat_spans.field("first_word").to_numpy()
    is_hit[concat_ranges(span_starts, flat_spans.field("n_words").to_numpy())] = True

    order = np.argsort(starts)
    ngram_ids = ngram_ids[order]
    hit_bounds = np.searchsorted(starts[order], words.bounds)
    n_hit = words.sum_per_text(is_hit)
    spans = [[] for _ in texts]
    clean_texts = [None] * len(texts)
    for doc_idx in np.flatnonzero(n_hit):
        new_item_ids = index.items_with(
            ngram_ids[hit_bounds[doc_idx] : hit_bounds[doc_idx + 1]]
        )
        item_ids[doc_idx] = sorted(new_item_ids.union(item_ids[doc_idx]))
        spans[doc_idx], clean_texts[doc_idx] = _remove_hit_spans(
            texts[doc_idx], words, is_hit, doc_idx
        )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": item_ids,
        "spans": spans,
        "clean_text": clean_texts,
    }


def _remove_hit_spans(
    text: bytes, words: TokenizedTexts, is_hit: np.ndarray, doc_idx: int
) -> tuple[list[tuple], str]:
    """Return the hit spans of the document at `doc_idx`, and its text with those spans removed."""
    doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2]
    edges = np.flatnonzero(
        np.diff(is_hit[doc_start:doc_end], prepend=False, append=False)
    )
    starts, ends = edges[::2], edges[1::2]
    byte_offsets = (
        words.byte_ranges(doc_start + starts, doc_start + ends - 1).ravel().tolist()
    )
    segments = [
        text[a:b].decode(errors="replace")
        for a, b in pairwise([0, *byte_offsets, len(text)])
    ]
    char_offsets = lengths_to_offsets([len(segment) for segment in segments])
    spans = np.column_stack(
        [char_offsets[1:-1:2], char_offsets[2:-1:2], starts, ends - starts]
    )
    return list(map(tuple, spans.tolist())), "".join(segments[::2])
