"""All keys, tokens and passwords in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from leaselake.llm import queries
from leaselake.llm.secret_model import build_labelled_samples, train_secret_model
from tests.support import records, get_sample_dir, table, values

SECRET_KEY_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_KEY_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
DETECTION_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def find_base_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), priority, f"{rule_name}:{match.start()}:{match.end()}")
        for priority, (rule_name, pattern, group, min_length) in enumerate(
            DETECTION_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        build_labelled_samples(
            queries.read_corpus_table(spark, get_sample_dir("sf0.01"))
        )
    )


def test_markov_chain_scores_reflect_training_labels(spark):
    rows = [
        {"sample": "abababab", "is_random": True},
        {"sample": "aaaabbbb", "is_random": False},
    ]
    rows = 40 * rows + [
        {"sample": "aaaa"},
        {"is_random": True},
        {"sample": "", "is_random": False},
    ]
    samples_df = table(spark, rows, {"sample": "string"}).select("sample")
    labelled_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    score_col = train_secret_model(labelled_df).score(col("sample")).alias("score")
    scores = dict(values(samples_df.select("sample", score_col), "sample", "score"))
    assert scores["abababab"] > 0 == scores[""] > scores["aaaabbbb"]
    assert set(train_secret_model(labelled_df.limit(0)).log_ratios) == {0}
