"""Exemplar clusters: the full method against a plain version, and laws that hold for every run."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from grocerlens.workspace import discard


def plain_exemplars(points: np.ndarray, damping: float) -> set[int]:
    """Affinity propagation over all pairs at once."""
    n = len(points)
    s = -((points[:, None] - points[None]) ** 2).sum(axis=2)
    s[np.diag_indices(n)] = np.median(s[~np.eye(n, dtype=bool)])
    r, a = np.zeros((n, n)), np.zeros((n, n))
    for _ in range(200):
        offers = a + s
        best = offers.argmax(axis=1)
        first = offers[np.arange(n), best]
        offers[np.arange(n), best] = -np.inf
        rival = np.repeat(first[:, None], n, axis=1)
        rival[np.arange(n), best] = offers.max(axis=1)
        r = damping * r + (1 - damping) * (s - rival)
        backing = np.maximum(r, 0)
        backing[np.diag_indices(n)] = r.diagonal()
        new = backing.sum(axis=0)[None] - backing
        own = new.diagonal().copy()
        new = np.minimum(new, 0)
        new[np.diag_indices(n)] = own
        a = damping * a + (1 - damping) * new
    return set(np.flatnonzero((a + r).diagonal() > 0).tolist())


def test_only_own_folders_are_removed(spark, scratch):
    with pytest.raises(ValueError, match="not a folder of this run"):
        discard(spark, scratch)
    assert Path(scratch).exists()
