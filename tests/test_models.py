"""Feature preparation and models: brute-force and property checks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from salesmetrics.operators import features, projections
from salesmetrics.sources.tables import read_sales


@pytest.fixture(scope="module")
def complete(spark, small_dir):
    return projections.complete_cases(read_sales(spark, small_dir)).cache()


@pytest.fixture(scope="module")
def standardized(complete):
    split = features.train_test_split(features.notebook_feature_matrix(complete))
    return features.standardize(split).cache()


def _r2(rows):
    y = np.array([r.actual for r in rows])
    p = np.array([r.predicted for r in rows])
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_split_is_stable_under_repartitioning(complete):
    matrix = features.notebook_feature_matrix(complete)
    a = features.train_test_split(matrix)
    b = features.train_test_split(matrix.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    test = a.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= max(10, 0.01 * n)


def test_standardized_train_slots_have_mean_zero_and_unit_std(standardized):
    train = np.array([r.scaled for r in standardized.where("split = 'train'").collect()])
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9)
    std = train.std(axis=0)
    assert np.all(np.isclose(std, 1) | np.isclose(std, 0))


def test_one_hot_layout_and_indicators(complete):
    slots = features.one_hot_slots(complete).collect()
    assert [r.slot for r in slots] == list(range(len(slots)))
    matrix, names, sources = features.app_feature_matrix(complete)
    assert len(names) == 11 + len(slots) and len(sources) == len(names)
    rows = matrix.limit(50).collect()
    for r in rows:
        assert len(r.features) == len(names)
        ones = [sum(r.features[11 + i] for i, s in enumerate(slots) if s.column_name == c) for c in features.CATEGORICAL_COLUMNS]
        assert ones == [1.0] * 8


def test_label_codes_follow_code_point_order(spark):
    df = spark.createDataFrame(
        [("Veltrix ",), ("Veltrix",), ("veltrix",), ("Zeta",)], "product_name string"
    ).select("product_name", *[F.lit("x").alias(c) for c in features.CATEGORICAL_COLUMNS if c != "product_name"])
    codes = {r.value: r.code for r in features.label_encode(df).where("column_name = 'product_name'").collect()}
    assert codes == {"Veltrix": 0, "Veltrix ": 1, "Zeta": 2, "veltrix": 3}
