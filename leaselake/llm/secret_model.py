"""Classify strings as random or identifier-like with two character Markov chains, in native SQL."""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from leaselake.llm.columns import bind_once, text_or_empty

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
# State 0 represents both the start of a string and any character outside the alphabet.
_CLASS_OF_STATE = [None, *(members for members in _CHAR_CLASSES for _ in members)]
_N_STATES = len(_CLASS_OF_STATE)
# Interpolation weight of the character-class model in each transition probability. It prevents a
# single bigram that is missing from the training samples from dominating a string's score.
_CLASS_SHARE = 0.25

# Common source code words, so that training on a prose corpus still yields realistic identifiers.
_CODE_WORDS = """
abstract account add address application array async attribute balance buffer build by cache
callback check child class client close column config connection context controller convert count
create current data database default delete description document element enable error event
exception execute factory field file filter find first format from function get group handler
header helper http id image index info initialize input instance interface item json key last
length level link list listener load local lock manager map max message method min model module
name network new node number object offset open option order output package page parameter parse
password path position process property provider proxy public query queue read record register
remove request resource response result retry row schema search server service session set size
source start state status storage stream string system table target task test text thread timeout
to token total transaction type update url user util validate value version view window worker write
""".split()
_PHRASE_WORDS = 4
_PHRASES_PER_TEXT = 12
_CODE_PHRASES = 4000


@dataclass(frozen=True)
class SecretModel:
    """Per-transition log ratios: log P(next | prev, random) - log P(next | prev, identifier)."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats; positive means more likely random."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on all (`sample`, `is_random`) rows.

    Rows with a null in either column are ignored, and duplicates count each time. Empty input gives
    log ratios of 0. Only the transition counts (under 10,000 rows) are collected to the driver.
    """
    transitions = samples.select(
        "is_random", explode(_encode_transitions(col("sample"))).alias("step")
    )
    counts = transitions.groupBy("is_random", "step").count().collect()
    identifier_probs, random_probs = (
        _estimate_transition_probs(
            {transition: n for is_random, transition, n in counts if is_random == label}
        )
        for label in (False, True)
    )
    return SecretModel(
        tuple(round(math.log(p / q), 4) for p, q in zip(random_probs, identifier_probs))
    )


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, text: str = "text"
) -> DataFrame:
    """Generate synthetic (`sample`, `is_random`) training rows for a corpus without labelled secrets.

    Phrases come from up to `max_documents` distinct texts, sampled by hash, and from common code
    words. Each phrase yields one identifier in a common naming style and one random string, derived
    from the phrase's SHA-512 in an encoding commonly used for secret keys.
    """
    texts = docs.select(text_or_empty(text).alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    lowest_hashes = texts.select("seed").distinct().orderBy("seed").limit(max_documents)
    hash_threshold = lit(lowest_hashes.agg(F.max("seed")).first()[0])
    sampled_texts = texts.filter(col("seed") <= hash_threshold).dropDuplicates(["seed"])
    words = regexp_extract_all(lower("text"), lit("[a-z]+"), 0)

    def extract_phrases(words: Column) -> Column:
        phrase_indices = sequence(lit(0), lit(_PHRASES_PER_TEXT - 1))
        stride = greatest(size(words) / _PHRASES_PER_TEXT, lit(_PHRASE_WORDS)).cast(
            "int"
        )
        return transform(
            phrase_indices, lambda i: F.slice(words, i * stride + 1, _PHRASE_WORDS)
        )

    text_phrases = sampled_texts.select(
        explode(bind_once(words, extract_phrases)).alias("words")
    )
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = [
        _pick_by_hash(code_words, col("id"), lit(i)) for i in range(_PHRASE_WORDS)
    ]
    code_phrases = docs.sparkSession.range(_CODE_PHRASES).select(array(*sampled_words))
    phrases = text_phrases.union(code_phrases).filter(size("words") > 0)
    sample_pair = array(
        _generate_identifier(col("words")),
        _generate_random_string(array_join("words", " ")),
    )
    labelled = phrases.select(posexplode(sample_pair).alias("kind", "sample"))
    return labelled.select("sample", (col("kind") == 1).alias("is_random"))


def _encode_transitions(token: Column) -> Column:
    """Encode each (previous, next) state transition in a string as an integer index."""
    characters = regexp_extract_all(token, lit("(?s)."), 0)
    states = transform(characters, lambda character: instr(lit(_ALPHABET), character))

    def encode_states(states: Column) -> Column:
        def encode_transition(state: Column, index: Column) -> Column:
            return coalesce(get(states, index - 1), lit(0)) * _N_STATES + state

        return transform(states, encode_transition)

    return bind_once(states, encode_states)


def _estimate_transition_probs(counts: Mapping[int, int]) -> list[float]:
    """Estimate P(next | prev) for every transition, smoothed with character-class counts."""
    state_counts = Counter()
    class_counts = Counter()
    class_pair_counts = Counter()
    for transition, n in counts.items():
        prev_state, next_state = divmod(transition, _N_STATES)
        state_counts[prev_state] += n
        class_counts[_CLASS_OF_STATE[prev_state]] += n
        class_pair_counts[_CLASS_OF_STATE[prev_state], _CLASS_OF_STATE[next_state]] += n

    def estimate_prob(transition: int) -> float:
        prev_state, next_state = divmod(transition, _N_STATES)
        prev_class = _CLASS_OF_STATE[prev_state]
        next_class = _CLASS_OF_STATE[next_state]
        count_per_char = class_pair_counts[prev_class, next_class] / len(
            next_class or " "
        )
        class_prob = (count_per_char + 1) / (class_counts[prev_class] + _N_STATES)
        state_prob = (counts.get(transition, 0) + _N_STATES * class_prob) / (
            state_counts[prev_state] + _N_STATES
        )
        return _CLASS_SHARE * class_prob + (1 - _CLASS_SHARE) * state_prob

    return [estimate_prob(transition) for transition in range(_N_STATES**2)]


def _pick_by_hash(options: Column, *seeds: Column) -> Column:
    return get(options, pmod(xxhash64(*seeds), size(options)).cast("int"))


def _generate_identifier(words: Column) -> Column:
    """Join the words in a naming style chosen by hash, inserting a number about 25% of the time."""
    digits = substring(F.abs(F.hash(words).cast("long")).cast("string"), 2, 8)
    number = left(digits, pmod(F.hash(lit("length"), words), lit(8)) + 1)
    position = pmod(F.hash(lit("place"), words), size(words)) + 2
    has_number = pmod(F.hash(lit("number"), words), lit(4)) == 0

    def apply_naming_style(parts: Column) -> Column:
        pascal_case = replace(initcap(array_join(parts, " ")), lit(" "))
        joined = [array_join(parts, separator) for separator in ("", "_", "-", "/")]
        styles = array(
            *joined, *map(upper, joined[:2]), pascal_case, concat(parts[0], pascal_case)
        )
        return _pick_by_hash(styles, lit("style"), parts)

    return bind_once(
        when(has_number, array_insert(words, position, number)).otherwise(words),
        apply_naming_style,
    )


def _generate_random_string(seed: Column) -> Column:
    def encode_digest(digest: Column) -> Column:
        base64 = F.base64(unhex(left(digest, lit(96))))
        base62 = translate(base64, "+/", "")
        base36 = lower(base62)
        url_safe = translate(base64, "+/", "-_")
        encodings = array(
            digest, upper(digest), base64, url_safe, base62, base36, upper(base36)
        )
        return left(_pick_by_hash(encodings, digest), lit(32))

    return bind_once(sha2(seed, 512), encode_digest)
