"""Tests that explanation work is deduplicated across rows with identical split outcomes in a tree."""

from __future__ import annotations

import numpy as np
import pytest

from tenurekit.models.explanations import _failed_test_masks
from tenurekit.models.profiles import Profiles
from tenurekit.models.shallow_trees import ShallowTree


@pytest.mark.parametrize("n_splits", [0, 3, 150])
def test_masks_are_deduplicated_for_rows_with_identical_split_outcomes(n_splits):
    ages = np.arange(5_000) % 200
    skewed_tree = ShallowTree(
        [(leaf, (0, float(leaf))) for leaf in range(n_splits)], [0.0] * (n_splits + 1)
    )
    [(group_ids, leaf_masks)] = _failed_test_masks(
        [skewed_tree], Profiles(np.float64([ages]), np.empty((0, len(ages)), np.uint8))
    )
    assert len(leaf_masks) == n_splits + 1
    for leaf, masks in enumerate(leaf_masks):
        assert len(masks) == n_splits + 1
        assert (masks[group_ids] == (np.minimum(ages, n_splits) != leaf)).all()
