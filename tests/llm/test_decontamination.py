import numpy as np

from leaselake.llm import queries, words
from leaselake.llm.decontamination import BenchmarkNgramIndex
from tests.support import records, table, values


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        words, "chain_hashes", lambda prefix_hashes, _: np.zeros_like(prefix_hashes)
    )
    index = BenchmarkNgramIndex(["1", "2"], [b"red green blue", b"one two three"], 3)
    tokenized = words.TokenizedTexts(
        [b"one green three red green blue"], words.NOT_ALPHANUMERIC, True
    )
    starts, ngram_ids = index.occurrences(tokenized)
    assert starts.tolist() == [3]
    assert index.items_with(ngram_ids) == {"1"}
