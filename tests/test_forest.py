"""Forests whose trees grow in parts: every row lies in one part of each tree, and leaves keep their least size."""

from __future__ import annotations

import numpy as np
import pytest
from riskspark.plans import preprocessing

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up measurements with a noisy outcome, and one row without an id."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 4)).round(2)
    y = x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=6000) * 0.3 > 0.8
    split = np.where(np.arange(6000) % 3 == 0, "test", "train")
    return spark.createDataFrame([(k or None, s, int(v), *map(float, r)) for k, (s, v, r) in enumerate(zip(split.tolist(), y, x))],
                                 "encounter_id long, split string, poor_outcome int, a double, b double, c double, d double").cache()


def test_training_steps_read_the_stored_encounters(spark, sf_small, tmp_path):
    split, specs = preprocessing.fit(spark, sf_small, str(tmp_path))
    files = split.inputFiles()
    assert len(specs) == 26 and files and all(str(tmp_path) in file for file in files)
