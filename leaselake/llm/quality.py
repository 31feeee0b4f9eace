"""Document quality filtering based on text statistics and per-host boilerplate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    lit,
    lower,
    regexp_extract_all,
    size,
)

from leaselake.llm.batches import encode_utf8, apply_chunked_udf
from leaselake.llm.columns import (
    row_identity,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from leaselake.llm.lines import (
    LINE_HASH_COLUMNS,
    line_hash,
    find_lines_to_drop,
    explode_lines,
    remove_lines,
)
from leaselake.llm.words import WHITESPACE, TokenizedTexts, chain_hashes, coverage_mask
from leaselake.operators.keyed import null_safe_join
from leaselake.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated n-grams. A line is boilerplate for a host if it
    appears in more than `max_documents` of that host's documents, or in more than both
    `tolerated_documents` and `max_host_percent` of them. A document is `depleted` if removing
    boilerplate leaves fewer than `min_words` words or less than `min_left_percent` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 20
    tolerated_documents: int = 4
    max_host_percent: int = 50
    min_left_percent: int = 20


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add text statistics, boilerplate-free text and quality flags to each document.

    Words are split on ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`),
      `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
      5-grams that occur more than once in the text);
    - `dropped_lines` (zero-based boilerplate line numbers), `n_dropped_words` and `clean_text`;
    - `base_failed`, `depleted`, and `kept`, which is true when both are false.

    Lines are compared by their lowercased words, and blank lines are never removed. Documents are
    counted by distinct id: duplicate rows count once, and rows with a null id are evaluated but not
    counted. Null hosts form their own group. A null or empty text has no words and fails. Long
    texts are not truncated, output columns overwrite existing columns of the same name, and empty
    input returns an empty result.

    Only line hashes are shuffled, partitioned by host and hash to avoid skew from large hosts.
    """
    key_columns = row_identity(doc_id, host, text)
    lines = explode_lines(docs, text, key_columns | {"host": col(host).cast("string")})
    words = regexp_extract_all(lower("line"), lit(_WORD_PATTERN), 0)
    lines = materialize(
        lines.filter(col("line").rlike(_WORD_PATTERN))
        .withColumn("words", words)
        .select("*", *line_hash(col("words")), size("words").alias("n_words"))
        .drop("line", "words"),
        "host-lines",
    )
    dropped_words_agg = F.sum("n_words").alias("n_dropped_words")
    lines_to_drop = find_lines_to_drop(
        lines,
        _find_boilerplate_lines(lines, rules),
        list(key_columns),
        dropped_words_agg,
    )

    with_stats = with_struct_fields(
        docs,
        apply_chunked_udf(_compute_text_stats, _TEXT_STATS_SCHEMA, text_or_empty(text)),
    )
    n_words = col("n_words")
    n_dropped = coalesce("n_dropped_words", lit(0))
    n_remaining = n_words - n_dropped
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_remaining = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * n_words
    )
    evaluated = join_lookup(with_stats, key_columns, lines_to_drop).withColumns(
        {
            "dropped_lines": coalesce("dropped_lines", array()),
            "n_dropped_words": n_dropped,
            "clean_text": remove_lines(text_or_empty(text), col("dropped_lines")),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "depleted": (n_dropped > 0) & too_few_remaining,
        }
    )
    return evaluated.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the host and hash of each line that exceeds a document frequency threshold."""
    host_sizes = lines.groupBy("host").agg(count_distinct("doc_id").alias("host_size"))
    line_counts = lines.groupBy("host", *LINE_HASH_COLUMNS).agg(
        count_distinct("doc_id").alias("n")
    )
    n_docs = col("n")
    candidates = line_counts.filter(
        n_docs > min(rules.tolerated_documents, rules.max_documents)
    )
    is_boilerplate = (n_docs > rules.max_documents) | (
        100 * n_docs > rules.max_host_percent * col("host_size")
    )
    return (
        null_safe_join(candidates, host_sizes, ["host"])
        .filter(is_boilerplate)
        .select("host", *LINE_HASH_COLUMNS)
    )


def _compute_text_stats(column: pa.Array) -> dict:
    texts = encode_utf8(column)
    words = TokenizedTexts(texts, WHITESPACE, fold_case=False)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(word_lengths[words.ids]),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in texts],
        "n_repeat_words": words.sum_per_text(_repeated_window_mask(words)),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts, hashes = words.shingles(_REPEAT_WINDOW)
    hashes = chain_hashes(hashes, words.owners[starts].astype(np.uint64))
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return coverage_mask(repeated_starts, repeated_starts + _REPEAT_WINDOW, len(words))
