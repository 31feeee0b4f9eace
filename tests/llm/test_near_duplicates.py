import random

import numpy as np
import pytest

from leaselake.llm import queries
from leaselake.llm.minhash import MinHashConfig
from tests.support import values

FOUR_WORD_MINHASH = MinHashConfig(shingle_words=4)


def test_rejects_signature_too_short_for_miss_rate():
    with pytest.raises(ValueError, match="miss rate"):
        MinHashConfig(min_percent=30, coordinates=16)
