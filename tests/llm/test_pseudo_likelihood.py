import math
import random

import numpy as np
import pytest

from leaselake.llm import queries
from leaselake.llm.pseudo_likelihood import score_documents, train_masked_model
from leaselake.llm.window_network import Architecture, WindowNetwork
from leaselake.llm.words import TokenizedTexts
from tests.support import get_sample_dir, values

TINY_ARCHITECTURE = Architecture(reach=2, embedding=3, hidden=5, groups=3, members=4)


@pytest.fixture
def network():
    n_weights = sum(map(math.prod, TINY_ARCHITECTURE.shapes))
    return WindowNetwork(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.5, n_weights)
    )


def test_token_probabilities_sum_to_one(network):
    tokens = np.arange(TINY_ARCHITECTURE.n_tokens)
    contexts = np.tile([0, 12, 5, 7], (len(tokens), 1))
    assert np.exp(network.log_probabilities(contexts, tokens)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    contexts = rng.integers(13, size=(30, 4))
    tokens = rng.integers(12, size=30)

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = WindowNetwork(TINY_ARCHITECTURE, network.weights + delta)
        return -perturbed.log_probabilities(contexts, tokens).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(contexts, tokens) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_junk_has_higher_perplexity_than_held_out_prose(spark):
    docs_df = queries.read_corpus_table(spark, get_sample_dir("sf0.01"))
    is_junk = docs_df.text.contains("$$$")
    is_held_out = docs_df.doc_id % 5 == 0
    model = train_masked_model(docs_df.filter(~is_junk & ~is_held_out), n_parts=1)
    junk_perplexity, prose_perplexity = (
        np.array(
            values(score_documents(docs_df.filter(condition), model), "perplexity")
        )
        for condition in (is_junk, is_held_out & ~is_junk)
    )
    assert (junk_perplexity > prose_perplexity.T).mean() > 0.9
