"""IDs of any range sort correctly and are mapped to dense indices only when necessary."""

from __future__ import annotations

import numpy as np
import pytest

from shelfrank.functions import runs


def keys(bits: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    ids = [-(2**bits), 2**bits - 1, *rng.integers(-(2**bits), 2**bits - 1, 50)]
    return rng.integers(0, 64, 1000), rng.choice(np.array(ids, np.int64), 1000)


@pytest.mark.parametrize("bits", [3, 45, 46, 47, 63])
def test_sort_is_stable_for_any_id_bit_width(bits):
    first_key, ids = keys(bits)
    assert (runs.order_by_id(first_key, ids) == np.lexsort((ids, first_key))).all()
    assert not len(runs.order_by_id(first_key[:0], ids[:0]))


def test_ids_that_fit_in_composite_sort_key_are_not_reindexed(monkeypatch):
    order_by, captured = runs.order_by, []
    monkeypatch.setattr(
        runs, "order_by", lambda *args: captured.append(args[1]) or order_by(*args)
    )
    first_key, ids = keys(33)
    runs.order_by_id(first_key, ids)
    assert (captured[0] == ids - ids.min()).all()
