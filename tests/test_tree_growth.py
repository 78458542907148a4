"""Tests that the cost of growing deep trees scales with distinct category combinations, not individual cells."""

from __future__ import annotations

import math

import numpy as np

from tenurekit.models.deep_trees import (
    Cells,
    FeatureOrder,
    TreeBuilder,
    NodeSamples,
    leaf_values,
)
from tenurekit.models.features import CategoricalFeature, FeatureSpace, NumericFeature
from tenurekit.models.histograms import HistogramLayout
from tenurekit.models.profiles import Profiles
from tenurekit.models.trunks import TRUNK_NODE_DTYPE


def test_indicators_are_evaluated_once_per_category_combination(monkeypatch):
    team, pay = np.divmod(np.arange(20_000), 500)
    target = np.uint8((team % 3 == 0) & (pay > 99))
    row_indices = np.arange(len(pay))
    pay_feature = NumericFeature("pay", 0.0, 1.0, list(range(500)))
    team_feature = CategoricalFeature("team", ["t"] * 40)
    layout = HistogramLayout(FeatureSpace([pay_feature], [team_feature], {}))
    profiles = Profiles(np.float64([pay]), np.uint8([team + 1]))
    root = np.zeros(1, TRUNK_NODE_DTYPE)
    lookup_sizes = []
    original_turns = FeatureOrder.turns
    root["sizes"] = np.bincount(target)

    def spy_turns(feature_order, positions, entries):
        lookup_sizes.append(positions.size)
        return original_turns(feature_order, positions, entries)

    monkeypatch.setattr(FeatureOrder, "turns", spy_turns)
    samples = NodeSamples(
        row_indices, np.ones(len(pay), np.uint8), np.array([len(pay)])
    )
    builder = TreeBuilder(layout, 6, True, math.inf, 2, seed=0)
    nodes, _ = builder.grow(
        Cells(layout, profiles, target),
        samples,
        root,
        np.ones(2),
        np.random.default_rng(0),
    )
    assert (
        leaf_values(nodes, profiles, row_indices, np.zeros_like(row_indices)) == target
    ).all()
    assert max(lookup_sizes) < len(pay) / 20
