"""Tests for duplicate hash detection, checked against exact counts."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetlake.llm.arrays import find_duplicate_indices


@given(
    st.lists(st.integers(-8, 8) | st.integers(-(2**63), 2**63 - 1)), st.integers(0, 3)
)
def test_duplicate_indices_are_exact_when_hashes_differ_only_in_low_bits(
    values, n_duplicates
):
    values = values + values[:n_duplicates]
    counts = Counter(values)
    actual = find_duplicate_indices(np.array(values, dtype=np.int64))
    assert sorted(actual) == [
        index for index, value in enumerate(values) if counts[value] > 1
    ]
