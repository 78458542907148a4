"""Tests for comparing, tuning, saving and loading models."""

from __future__ import annotations

import os
import statistics
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from tenurekit.models import selection
from tenurekit.models.training_set import TrainingSet
from tenurekit.sources.tables import read_table
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def records(spark, awkward):
    return selection.split_records(read_table(spark, awkward, "employee_years"))


@pytest.fixture(scope="module")
def training(records):
    with TrainingSet(selection.side(records, "train"), n_folds=3) as training_set:
        yield training_set


def test_preprocessing_is_fitted_on_train_split_only(records, training):
    ages = [age for (age,) in collect_sorted(selection.side(records, "train"), "age")]
    age_feature = training.features.numeric[0]
    assert (age_feature.center, age_feature.spread) == pytest.approx(
        (statistics.mean(ages), statistics.pstdev(ages))
    )
