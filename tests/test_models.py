"""Analyses without reference SQL, checked against brute-force computations on small inputs."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.jobs import episodes as jobs
from tally.operators import stats
from tally.operators.graph import comembership_pagerank
from tally.operators.sketches import heavy_hitters
from tally.plans import readings as rd
from tally.plans import words as wd


def brute_pagerank(pairs, damping=0.85):
    members = sorted({m for _, m in pairs})
    index = {m: i for i, m in enumerate(members)}
    groups = {}
    for g, m in set(pairs):
        groups.setdefault(g, []).append(index[m])
    n = len(members)
    weights = np.zeros((n, n))
    for group in groups.values():
        for a in group:
            for b in group:
                if a != b:
                    weights[a, b] += 1
    out = weights.sum(axis=1)
    step = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    rank = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = (1 - damping) / n + damping * (rank @ step + rank[out == 0].sum() / n)
        if np.abs(new - rank).sum() < 1e-15:
            break
        rank = new
    return {m: rank[index[m]] for m in members}


def test_pagerank_matches_dense_solution(spark):
    rng = random.Random(3)
    pairs = [(g, rng.randint(1, 12)) for g in range(15) for _ in range(rng.randint(1, 5))]
    pairs += [(100, 50), (101, 50), (102, 51), (1, 51)]  # a member alone in its groups, and repeats
    df = spark.createDataFrame(pairs + pairs[:5], "g bigint, m bigint")
    got = {r.m: r.rank for r in comembership_pagerank(df, "g", "m").collect()}
    want = brute_pagerank(pairs)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for m, value in want.items():
        assert got[m] == pytest.approx(value, abs=1e-10)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 3)) * [1.0, 1000.0, 0.01]
    y = 2.0 + x @ [0.5, -0.002, 30.0] + rng.normal(scale=0.1, size=60)
    pdf = pd.DataFrame({"y": y, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2]})
    pdf.loc[3, "b"] = None
    df = spark.createDataFrame(pdf)
    moments = stats.least_squares_moments(df, "y", ["a", "b", "c"])
    got = stats.solve_least_squares(moments, 3)
    complete = pdf.dropna()
    design = np.column_stack([np.ones(len(complete)), complete[["a", "b", "c"]].to_numpy()])
    want = np.linalg.lstsq(design, complete["y"].to_numpy(), rcond=None)[0]
    assert moments["n"] == 59
    assert np.allclose(got, want, rtol=1e-8, atol=1e-10)


def test_least_squares_rank_deficient(spark):
    pdf = pd.DataFrame({"y": [1.0, 2.0, 3.0, 5.0, 4.0], "a": [1.0, 2.0, 3.0, 4.0, 5.0]})
    pdf["b"] = pdf["a"] * 2
    moments = stats.least_squares_moments(spark.createDataFrame(pdf), "y", ["a", "b"])
    assert stats.solve_least_squares(moments, 2) is None
    constant = pd.DataFrame({"y": [1.0, 2.0, 3.0], "a": [1.0, 1.0, 1.0]})
    assert stats.solve_least_squares(stats.least_squares_moments(spark.createDataFrame(constant), "y", ["a"]), 1) is None


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"y": rng.integers(0, 6, 200).astype(float), "x": rng.integers(0, 30, 200).astype(float)})
    pdf.loc[[4, 9], "x"] = None
    got = stats.spearman(spark.createDataFrame(pdf), "y", "x").first()
    complete = pdf.dropna()
    want = complete["y"].rank().corr(complete["x"].rank())
    assert got.n == len(complete)
    assert got.spearman_r == pytest.approx(want, abs=1e-12)


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(v,) for v in [3.0, 1.0, 3.0, 2.0, 3.0, 5.0]], "v double")
    got = sorted((r.v, r.r) for r in stats.average_rank(df, "v", "r").collect())
    assert got == [(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (3.0, 4.0), (3.0, 4.0), (5.0, 6.0)]


def test_heavy_hitters_exact_counts(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = [(r["rank"], r.word, r.n) for r in heavy_hitters(df, "word", k=20, counters=200).collect()]
    truth = Counter(words)
    expected = sorted(truth.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(w, n) for _, w, n in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 21))


def test_heavy_hitters_of_equally_frequent_values(spark):
    df = spark.range(5000).select(F.format_string("w%05d", "id").alias("word")).repartition(3)
    assert [(r["rank"], r.word, r.n) for r in heavy_hitters(df, "word", k=100).collect()] == [(i + 1, f"w{i:05d}", 1) for i in range(100)]


def test_pagerank_that_does_not_converge_is_an_error(spark):
    pairs = spark.createDataFrame([(g, m) for g in range(4) for m in range(g, g + 3)], "g long, m long")
    with pytest.raises(RuntimeError, match="not converged"):
        comembership_pagerank(pairs, "g", "m", max_iter=2)


def test_small_distinct_counts_are_exact(spark, tables_small):
    pairs = [(jobs.approx_character_episode_counts, jobs.character_episode_counts, "character_id", "num_episodes"), (jobs.approx_episode_locations, jobs.episode_locations, "episode_id", "num_locations")]
    for approximate, exact, key, value in pairs:
        got, want = ({r[key]: r[value] for r in query(spark, tables_small).collect()} for query in (approximate, exact))
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_approx_distinct_within_tolerance(spark):
    rows = [("f1", f"w{i}") for i in range(3000)] + [("f2", "a"), ("f2", "b"), ("f2", "a")]
    df = spark.createDataFrame(rows, "file string, word string")
    got = {r.file: r.num_words for r in wd.approx_distinct_words_per_file(df).collect()}
    assert abs(got["f1"] - 3000) <= 0.05 * 3000 and got["f2"] == 2


def test_quantiles_within_rank_tolerance(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(50, 20, 5000)
    readings = spark.createDataFrame(
        [("f", i, "2018-01-01", float(v)) for i, v in enumerate(values)] + [("f", 9999, "2018-01-02", float("nan"))],
        "file_name string, line_no bigint, date_text string, value double",
    )
    row = rd.monthly_quantiles(readings).first()
    ordered = np.sort(values)
    n = len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90)):
        exact_rank = math.ceil(q * n)
        positions = np.nonzero(ordered == got)[0] + 1
        assert positions.size and min(abs(positions - exact_rank)) <= max(1, math.ceil(0.01 * n))


def test_linear_model_equals_numpy(spark, tables_medium):
    features = jobs.episode_features(spark, tables_medium).toPandas().dropna(subset=jobs.plan.ALL_FEATURES).set_index("episode_id")
    rated = features.dropna()
    design = lambda rows: np.column_stack([np.ones(len(rows)), rows[jobs.plan.ALL_FEATURES].to_numpy(float)])
    beta = np.linalg.lstsq(design(rated), rated["imdb_rating"].to_numpy(float), rcond=None)[0]
    rows = {r.term: r for r in jobs.rating_linear_model(spark, tables_medium).collect()}
    assert list(rows) == jobs.MODEL_TERMS and {r.n for r in rows.values()} == {len(rated)}
    if len(rated) > len(beta) and rows["intercept"].coefficient is not None:
        assert [r.coefficient for r in rows.values()] == pytest.approx(beta, rel=1e-6, abs=1e-9)
        predicted = {r.episode_id: r.predicted_rating for r in jobs.rating_predictions(spark, tables_medium).collect()}
        assert predicted == pytest.approx(dict(zip(features.index.tolist(), design(features) @ beta)), rel=1e-6)


def test_predictions_cover_unrated_episodes(spark, tables_small):
    features = jobs.episode_features(spark, tables_small).dropna(subset=jobs.plan.ALL_FEATURES)
    predictions = jobs.rating_predictions(spark, tables_small)
    assert predictions.count() == features.count()
    assert predictions.filter(F.col("predicted_rating").isNull()).count() in (0, predictions.count())
