"""Tests that seeded random values are consistent across Spark, task-side code and ``hashlib``."""

import numpy as np
import pytest

from latentrec.functions.hashing import seeded_matrix
from latentrec.schema import USER
from tests import brute_force as naive


def test_seeded_matrix_preserves_id_order_and_is_uniformly_distributed():
    vectors = seeded_matrix(np.arange(5000), USER, 15, 42)
    assert vectors[4321, 14] == naive.uniform(42, "user", 4321, 14)
    assert np.histogram(vectors, 10, (0, 1))[0] == pytest.approx([7500] * 10, rel=0.05)
