"""Tests that a task stores the vectors it receives without redundant copies."""

import tracemalloc

import numpy as np

from latentrec.operators.exchange import pack_messages
from latentrec.operators.histories import VectorSource, _resolve_vectors
from latentrec.schema import ITEM


def test_resolves_received_vectors_without_extra_copy():
    ids = np.arange(20_000)
    vectors = np.random.default_rng(0).random((20_000, 64))
    messages = pack_messages(ITEM.name, ids % 7, ids, vectors)

    tracemalloc.start()
    try:
        resolved, is_known = _resolve_vectors(ids, ITEM, messages, VectorSource(), 64)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert is_known.all() and np.array_equal(resolved, vectors)
    assert peak_bytes < 1.5 * vectors.nbytes
