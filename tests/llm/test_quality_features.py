"""Features of a text depend on that text only."""

import numpy as np

from tickspark.llm.quality import hashed_ngrams


def test_a_text_has_the_same_features_alone_and_after_another():
    for text in (b"One", b"two words", b"Now three words"):
        alone, _ = hashed_ngrams([text], 18)
        for other in (b"x", b"ends in CAPITALS", b"ends in 12", b"ends!", b""):
            features, counts = hashed_ngrams([other, text], 18)
            assert np.array_equal(features[counts[0] :], alone)
