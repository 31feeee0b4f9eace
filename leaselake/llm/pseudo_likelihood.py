"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each word is predicted from its left and right context, and the log-probabilities are summed. Text
is split on ASCII whitespace, preserving case and punctuation. The most frequent words get dedicated
tokens; all others share a token based on their word shape. The probability factorizes as

    P(word | context) = P(token | context) * count(word) / (count(token) + 1)

where the first factor comes from a `WindowNetwork` and the second from exact corpus counts. Unseen
words are given a count of 1.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from leaselake.llm.batches import (
    encode_utf8,
    broadcast_model,
    apply_chunked_udf,
    iter_text_chunks,
)
from leaselake.llm.columns import text_or_empty
from leaselake.llm.window_network import Architecture, Trainer, WindowNetwork
from leaselake.llm.words import WHITESPACE, TokenizedTexts
from leaselake.operators.keyed import null_safe_join
from leaselake.workspace import materialize

_N_WORD_SHAPES = 256
_WORD_BATCH_SIZE = 4096


class Lexicon:
    """Token ids and counts of frequent words, keyed by word hash, plus the count of every token."""

    def __init__(self, frequent_words: pa.Table, shape_counts: pa.Table, n_tokens: int):
        word_hashes, shapes, counts = (
            column.to_numpy() for column in frequent_words.sort_by("word").columns
        )
        top_indices = np.argsort(-counts, kind="stable")[: n_tokens - _N_WORD_SHAPES]
        tokens = shapes.astype(np.int64)
        tokens[top_indices] = _N_WORD_SHAPES + np.arange(len(top_indices))
        self._words = word_hashes
        self._tokens = tokens
        self._counts = counts

        self.token_counts = np.zeros(n_tokens, np.int64)
        self.token_counts[shape_counts["shape"].to_numpy()] = shape_counts[
            "count"
        ].to_numpy()
        self.token_counts[tokens[top_indices]] = counts[top_indices]
        np.subtract.at(self.token_counts, shapes[top_indices], counts[top_indices])

    def look_up(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, token id and count (0 if not in the lexicon) of each distinct word."""
        hashes = words.vocabulary_hashes().view(np.int64)
        indices = np.searchsorted(self._words, hashes)
        in_lexicon = indices < len(self._words)
        in_lexicon[in_lexicon] = self._words[indices[in_lexicon]] == hashes[in_lexicon]
        tokens, counts = np.zeros((2, len(hashes)), np.int64)
        tokens[in_lexicon] = self._tokens[indices[in_lexicon]]
        counts[in_lexicon] = self._counts[indices[in_lexicon]]
        tokens[~in_lexicon] = _compute_word_shapes(words.vocabulary.filter(~in_lexicon))
        return hashes, tokens, counts


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model.

    `word_counts` has a row for every distinct word in the corpus and remains distributed.
    """

    network: WindowNetwork
    lexicon: Lexicon
    word_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    n_parts: int = 4,
    learning_rate: float = 0.01,
    max_lexicon_size: int = 1_000_000,
    seed: int = 0,
    text: str = "text",
) -> MaskedModel:
    """Compute word counts and train the network for one epoch over all rows.

    Rows are split into `n_parts` shards, processed in sequence. For each shard, every task trains a
    replica starting from the current weights, and the replicas are averaged, weighted by the number
    of words they saw (McDonald et al., 2010). The resulting weights therefore depend slightly on
    the input partitioning.

    At most `max_lexicon_size` word counts are collected and broadcast. The rest are joined at
    scoring time, so this limit does not affect scores as long as it exceeds the network's
    vocabulary size.

    Null and empty texts are ignored, and duplicate rows count each time they occur. A corpus with
    no words yields a model with a uniform distribution over tokens.
    """
    if architecture.n_tokens <= _N_WORD_SHAPES:
        raise ValueError(f"the network needs more than {_N_WORD_SHAPES} tokens")
    texts = docs.select(text_or_empty(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word long, shape int, count long")
    total_count = F.sum("count").alias("count")
    word_counts = materialize(
        partial_counts.groupBy("word", "shape").agg(total_count), "word-counts"
    )
    lexicon = Lexicon(
        _select_frequent_words(word_counts, max_lexicon_size).toArrow(),
        word_counts.groupBy("shape").agg(total_count).toArrow(),
        architecture.n_tokens,
    )

    lexicon_broadcast = broadcast_model(docs.sparkSession, lexicon)
    network = WindowNetwork.untrained(architecture, lexicon.token_counts, seed)
    for shard_id in range(n_parts):
        shard = texts.filter(pmod(xxhash64("text"), lit(n_parts)) == shard_id)
        network = _train_and_average(
            shard, network, lexicon_broadcast, learning_rate, seed
        )
    return MaskedModel(network, lexicon, word_counts)


def score_documents(
    docs: DataFrame, model: MaskedModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id, `n_words`, total `log_likelihood` (in nats) and per-word `perplexity`.

    Null or blank text gets a log-likelihood of 0 and a null perplexity. Duplicate rows and rows
    with a null id are scored individually. Long texts are not truncated, other columns are dropped,
    and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, (model.network, model.lexicon))

    def score_chunk(texts: pa.Array) -> dict:
        return _score_with_lexicon(
            *model_broadcast.value,
            TokenizedTexts(encode_utf8(texts), WHITESPACE, False),
        )

    score_schema = "n_words long, partial_sum double, unlisted array<long>"
    scored = docs.select(
        col(doc_id).alias("id"),
        apply_chunked_udf(score_chunk, score_schema, text_or_empty(text)).alias("s"),
    )
    row_no = monotonically_increasing_id().alias("row_no")
    scored = materialize(scored.select("id", "s.*", row_no), "partial-scores")

    oov_words = scored.select("row_no", explode("unlisted").alias("word"))
    oov_counts = null_safe_join(
        oov_words, model.word_counts.filter(col("count") > 1), ["word"]
    )
    corrections = oov_counts.groupBy("row_no").agg(F.sum(log("count")).alias("rest"))
    log_likelihood = col("partial_sum") + coalesce("rest", lit(0.0))
    return scored.join(corrections, "row_no", "left").select(
        col("id").alias(doc_id),
        "n_words",
        log_likelihood.alias("log_likelihood"),
        exp(-try_divide(log_likelihood, col("n_words"))).alias("perplexity"),
    )


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's initial capitalization and last two bytes into a shape id."""
    hashes = [
        zlib.crc32(word[-2:], word[:1].isupper()) for word in encode_utf8(vocabulary)
    ]
    return (np.array(hashes, np.int64) % _N_WORD_SHAPES).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches):
        words = TokenizedTexts(texts, WHITESPACE, fold_case=False)
        yield pa.record_batch(
            {
                "word": words.vocabulary_hashes().view(np.int64),
                "shape": _compute_word_shapes(words.vocabulary),
                "count": np.bincount(words.ids, minlength=len(words.vocabulary)),
            }
        )


def _select_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return up to `max_words` frequent words, using the lowest power-of-two count cutoff that fits.

    The cutoff comes from a histogram of the counts, which avoids a global sort.
    """
    log_count = floor(log2("count"))
    n_words = 0
    for exponent, bin_size in sorted(
        word_counts.groupBy(log_count).count().collect(), reverse=True
    ):
        n_words += bin_size
        if n_words > max_words:
            return word_counts.filter(log_count > exponent)
    return word_counts


def _build_context_windows(
    words: TokenizedTexts, tokens: np.ndarray, architecture: Architecture
) -> np.ndarray:
    """Return one row per word with its left and right context tokens, padded at text boundaries."""
    radius = architecture.reach
    positions = np.arange(len(words)) + radius * (words.owners + 1)
    padded = np.full(len(words) + radius * len(words.bounds), architecture.n_tokens)
    padded[positions] = tokens
    return np.column_stack(
        [padded[positions + offset] for offset in range(-radius, radius + 1) if offset]
    )


def _train_and_average(
    texts: DataFrame,
    initial_network: WindowNetwork,
    lexicon: Broadcast,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(initial_network, learning_rate, seed)
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts(chunk, WHITESPACE, fold_case=False)
            tokens = lexicon.value.look_up(words)[1][words.ids]
            trainer.learn(
                _build_context_windows(words, tokens, initial_network.architecture),
                tokens,
            )
        if trainer.n_seen:
            weights = trainer.network.weights
            yield pa.record_batch(
                {
                    "position": np.arange(len(weights), dtype=np.int32),
                    "weight": weights,
                    "n_seen": np.full(len(weights), float(trainer.n_seen)),
                }
            )

    replica_weights = texts.mapInArrow(
        train_partition, "position int, weight float, n_seen double"
    )
    weighted_mean = F.sum(col("weight") * col("n_seen")) / F.sum("n_seen")
    averaged = (
        replica_weights.groupBy("position").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = initial_network.weights.copy()
    weights[averaged["position"].to_numpy()] = averaged["weight"].to_numpy()
    return WindowNetwork(initial_network.architecture, weights)


def _score_with_lexicon(
    network: WindowNetwork, lexicon: Lexicon, words: TokenizedTexts
) -> dict:
    """Compute partial log-likelihoods, assuming a count of 1 for out-of-vocabulary (OOV) words.

    Also returns the hashes of those words, which are missing from the lexicon, so the caller can
    correct the scores with their corpus counts.
    """
    hashes, tokens, counts = (values[words.ids] for values in lexicon.look_up(words))
    contexts = _build_context_windows(words, tokens, network.architecture)
    log_probs = np.log(np.maximum(counts, 1) / (lexicon.token_counts[tokens] + 1))
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        batch = slice(start, start + _WORD_BATCH_SIZE)
        log_probs[batch] += network.log_probabilities(contexts[batch], tokens[batch])
    oov_indices = np.flatnonzero(counts == 0)
    return {
        "n_words": words.counts,
        "partial_sum": words.sum_per_text(log_probs),
        "unlisted": np.split(
            hashes[oov_indices], np.searchsorted(oov_indices, words.bounds[1:-1])
        ),
    }
