"""Season statistics, cross-validation and language prediction against plain Python."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.jobs import episodes, words
from tally.plans import episodes as plan
from tally.plans import words as word_plan


def test_features_by_season_of_a_small_table(spark):
    seasons = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, None), (6, 2)], "episode_id long, season long")
    table = spark.createDataFrame([(1, 8.0, 2), (2, 7.0, 1), (3, None, 9), (4, 6.0, 4), (5, 5.0, None)], "episode_id long, imdb_rating double, num_locations long")
    got = {r.season: tuple(r)[1:] for r in plan.features_by_season(seasons, [(table, ["num_locations"])]).collect()}
    assert got == {1: ("num_locations", 7.5, 1.5, pytest.approx(1.0), 2), 2: ("num_locations", 6.0, 4.0, None, 1), None: ("num_locations", None, None, None, 0)}


def test_seasons_add_up_to_the_whole(spark, tables_small, workdir):
    out = os.path.join(workdir, "features")
    pairs = Counter()
    for row in episodes.episode_features_by_season(spark, tables_small, out).collect():
        pairs[row.feature] += row.n
    assert pairs == {r.feature: r.n for r in episodes.rating_correlations(spark, tables_small).collect()}
    assert spark.read.parquet(out).count() == episodes.episode_features(spark, tables_small).count()


def test_cross_validation_equals_numpy(spark, tables_medium):
    rows = episodes.episode_features(spark, tables_medium).toPandas().dropna()
    target, fold = rows["imdb_rating"].to_numpy(float), rows["episode_id"].to_numpy() % 5
    design = np.column_stack([np.ones(len(rows)), rows[plan.ALL_FEATURES].to_numpy(float)])
    got = {r.fold: r for r in episodes.rating_model_validation(spark, tables_medium).collect()}
    assert {f: r.n for f, r in got.items()} == Counter(fold.tolist())
    for f, row in got.items():
        own = fold == f
        assert row.mean_rmse == pytest.approx(np.sqrt(np.mean((target[~own].mean() - target[own]) ** 2)))
        if (~own).sum() >= 8 and np.linalg.matrix_rank(design[~own]) == 8:
            beta = np.linalg.lstsq(design[~own], target[own == 0], rcond=None)[0]
            assert row.model_rmse == pytest.approx(np.sqrt(np.mean((design[own] @ beta - target[own]) ** 2)), rel=1e-6)
        else:
            assert row.model_rmse is None


def plain_languages(counts, listed):
    """Naive Bayes with add-one smoothing, file by file."""
    files, known, totals = defaultdict(Counter), defaultdict(Counter), Counter()
    for word, file, n in counts:
        files[file][word] += n
        if file in listed:
            known[listed[file]][word] += n
    vocabulary = set().union(*known.values())
    trained = Counter(listed[f] for f in files if f in listed)
    out = {}
    for file, own in files.items():
        score = lambda code: math.log(trained[code] / sum(trained.values())) + sum(
            n * math.log((known[code][w] + 1) / (sum(known[code].values()) + len(vocabulary))) for w, n in own.items() if w in vocabulary
        )
        out[file] = min(known, key=lambda code: (-score(code), code)) if known else None
    return out


def test_predicted_languages_equal_plain_bayes(spark, tables_medium):
    counts = [tuple(r) for r in words.word_file_counts(spark, tables_medium).select("word", "file", "n").collect()]
    catalogue = spark.read.parquet(os.path.join(tables_medium, "corpus_files.parquet"))
    listed = {r.file: r.language for r in word_plan.file_languages(catalogue).collect()}
    got = {r.file: (r.listed_language, r.predicted_language) for r in words.corpus_file_languages(spark, tables_medium).collect()}
    assert got == {file: (listed.get(file), code) for file, code in plain_languages(counts, listed).items()}


def test_languages_without_a_catalogue(spark):
    counts = spark.createDataFrame([("moon", "a", 2)], "word string, file string, n long")
    nothing = spark.createDataFrame([], "file string, language string")
    assert [tuple(r) for r in word_plan.predict_languages(counts, nothing).collect()] == [("a", None, None)]


def test_one_index_per_language(spark, tables_small, workdir):
    out = os.path.join(workdir, "indexes")
    top = words.word_index_by_language(spark, tables_small, out)
    written = spark.read.text(out).groupBy("language").count().collect()
    assert {r.language: r["count"] for r in written} == {r.language: r["count"] for r in top.groupBy("language").count().collect()}
