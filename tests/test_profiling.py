"""Profiles against NumPy and pandas on rows built here, odd rows included."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import profiling


def test_exact_quantiles_match_numpy_across_bucket_sizes(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(-50, 50, 3000), rng.normal(0, 1, 500).round(4), [7.0] * 800])
    rows = [(float(v),) for v in values] + [(None,)] * 5
    counts = profiling.distinct_counts(spark.createDataFrame(rows, "x double"), ["x"])
    probs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    want = np.quantile(values, probs)
    for bucket_values in (10**6, 400, 37):
        got = profiling.exact_quantiles(counts, probs, bucket_values)
        assert np.allclose(got, want, rtol=1e-12, atol=1e-12), bucket_values


def test_exact_quantiles_small_inputs(spark):
    counted = lambda value: profiling.distinct_counts(spark.createDataFrame([(value,)], "x double"), ["x"])
    assert profiling.exact_quantiles(counted(None), (0.5,)) == [None]
    assert profiling.exact_quantiles(counted(4.0), (0.25, 0.75)) == [4.0, 4.0]


def test_numeric_summary_matches_pandas(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, None, 4.0, 4.0], "b": [10.0, None, None, None, None]})
    got = {r.column_name: r for r in profiling.numeric_summary(spark.createDataFrame(pdf), ["a", "b"]).collect()}
    d = pdf.describe()
    assert got["a"]["count"] == 4 and got["a"]["p50"] == pytest.approx(d.loc["50%", "a"])
    assert got["a"]["std"] == pytest.approx(d.loc["std", "a"])
    assert got["b"]["std"] is None and got["b"]["p25"] == 10.0


def test_correlation_pairwise_nulls_and_constants(spark):
    pdf = pd.DataFrame(
        {"x": [1.0, 2.0, 3.0, 4.0, None], "y": [2.0, 4.1, 5.9, None, 1.0], "c": [5.0, 5.0, 5.0, 5.0, 5.0]}
    )
    got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(spark.createDataFrame(pdf), ["x", "y", "c", "zz"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == pytest.approx(pdf[["x", "y"]].dropna().corr().iloc[0, 1])
    assert got[("x", "y")] == got[("y", "x")]
    assert got[("x", "x")] == 1.0
    assert got[("c", "x")] is None and got[("c", "c")] is None


def test_column_profile_and_value_counts(spark):
    pdf = pd.DataFrame({"k": ["a", "b", "a", None, "a "], "v": [1, None, 3, 4, 5]})
    df = spark.createDataFrame(pdf)
    prof = {(r.stage, r.column_name): r for r in profiling.column_profile(df).collect()}
    assert prof[("all", "k")].non_null == 4 and prof[("all", "k")].rows == 5
    counts = [(r.k, r["count"]) for r in profiling.value_counts(df, "k").collect()]
    assert counts == [("a", 2), ("a ", 1), ("b", 1)]


def test_approx_quartiles_within_one_percent_rank(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.exponential(50, 20000), rng.integers(0, 10, 5000)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 7, "x double")
    row = profiling.approx_numeric_summary(df, ["x"]).first()
    s = np.sort(values)
    n = len(s)
    for q, name in zip((0.25, 0.5, 0.75), ("p25", "p50", "p75")):
        lo, hi = np.searchsorted(s, row[name], "left"), np.searchsorted(s, row[name], "right")
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, lo, hi, target)
    assert row["count"] == n and row["min"] == s[0] and row["max"] == s[-1]
    assert row["mean"] == pytest.approx(values.mean(), rel=1e-9)
