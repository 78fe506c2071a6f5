"""Exact quantiles against NumPy, with and without narrowing, on any partitioning."""

import numpy as np
import pytest

from marketlens.functions.quantiles import exact_quantiles


@pytest.mark.parametrize("most", [100_000, 50])
@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_to_numpy(spark, most, partitions):
    values = np.round(np.random.default_rng(1).lognormal(3, 1, 3000), 1)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(partitions)
    shares = [0.0, 0.125, 0.5, 0.99, 1.0]
    assert exact_quantiles(df, "x", shares, most) == pytest.approx(np.quantile(values, shares))


def test_no_value(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) is None
