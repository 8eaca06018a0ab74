"""Episode, character, location and lexicon analyses over the show tables, and the whole episode job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import checkpoint_root, materialize, scratch_path
from tally.operators import stats
from tally.operators.graph import comembership_circles, comembership_pagerank
from tally.operators.relational import first_rows
from tally.operators.sketches import approx_distinct
from tally.plans import casts
from tally.plans import characters as chars
from tally.plans import episodes as plan
from tally.plans import lexicon as lex
from tally.sources.tables import read_table

LINE_COLUMNS = ["line_id", "episode_id", "character_id", "location_id", "text", "word_count"]


def _episodes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "show_episodes").select("episode_id", "imdb_rating")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "script_lines").select(*LINE_COLUMNS)


def _characters(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "show_characters").select("character_id", "gender")


def _raw_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "happiness_lexicon").select("word", "happiness_average", "line_no")


def lexicon_entries(spark: SparkSession, tables: str) -> DataFrame:
    """One score per lexicon word, the last listing winning: ``word, score``."""
    return lex.lexicon_entries(_raw_lexicon(spark, tables))


def lexicon_duplicate_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words listed more than once in the lexicon, with the winning score."""
    return lex.lexicon_duplicate_words(_raw_lexicon(spark, tables))


def line_happiness(spark: SparkSession, tables: str) -> DataFrame:
    """Lexicon score of every distinct script line: ``line_id, episode_id, happiness``."""
    return chars.line_happiness(_lines(spark, tables), lexicon_entries(spark, tables))


def episode_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct locations used in each listed episode, next to its rating: ``episode_id, imdb_rating, num_locations``.

    An episode whose lines carry no location is absent rather than 0.
    """
    return plan.episode_locations(_episodes(spark, tables), _lines(spark, tables))


def episode_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct known characters per episode, in total and by gender, for episodes with both genders.

    ``episode_id, imdb_rating, count, male_characters, female_characters``; genders must be exactly
    ``m`` or ``f``, and a character listed twice counts twice.
    """
    return plan.episode_cast(_episodes(spark, tables), _lines(spark, tables), _characters(spark, tables))


def episode_dialogue(spark: SparkSession, tables: str) -> DataFrame:
    """Spoken words (the numeric ``word_count`` values) and script lines per listed episode.

    ``episode_id, imdb_rating, Total_spoken_words, Total_lines``; each line counts once.
    """
    return plan.episode_dialogue(_episodes(spark, tables), _lines(spark, tables))


def episode_happiness(spark: SparkSession, tables: str) -> DataFrame:
    """Total lexicon happiness of each listed episode's dialogue: ``episode_id, imdb_rating, Happiness``."""
    return plan.episode_happiness(_episodes(spark, tables), _lines(spark, tables), lexicon_entries(spark, tables))


def episode_happiness_per_word(spark: SparkSession, tables: str) -> DataFrame:
    """Episode happiness divided by its spoken words, a score that does not grow with length."""
    return plan.happiness_per_word(episode_dialogue(spark, tables), episode_happiness(spark, tables))


def episode_appearances(spark: SparkSession, tables: str) -> DataFrame:
    """Known characters in known episodes with their gender: ``episode_id, character_id, gender``."""
    return plan.episode_appearances(_episodes(spark, tables), _lines(spark, tables), _characters(spark, tables))


def episode_gender_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cast size by gender for every episode with known characters, including one-gender casts."""
    return plan.episode_gender_counts(episode_appearances(spark, tables))


def rating_vs_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of rating and number of locations: ``feature, pearson_r, n``."""
    return plan.rating_vs(episode_locations(spark, tables), ["num_locations"])


def rating_vs_cast(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of rating with cast size, female cast and male cast."""
    return plan.rating_vs(episode_cast(spark, tables), plan.CAST_FEATURES)


def rating_vs_dialogue(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of rating with spoken words and with script lines."""
    return plan.rating_vs(episode_dialogue(spark, tables), plan.DIALOGUE_FEATURES)


def rating_vs_happiness(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of rating and episode happiness."""
    return plan.rating_vs(episode_happiness(spark, tables), ["Happiness"])


def _feature_tables(spark: SparkSession, tables: str) -> list[tuple[DataFrame, list[str]]]:
    return plan.feature_tables(_episodes(spark, tables), _lines(spark, tables), _characters(spark, tables), lexicon_entries(spark, tables))


def rating_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """The seven rating correlations: ``feature, pearson_r, n``."""
    return plan.rating_correlations(_feature_tables(spark, tables))


def episode_features(spark: SparkSession, tables: str) -> DataFrame:
    """All seven features of each episode present in every feature table, in one row."""
    return plan.episode_features(_feature_tables(spark, tables))


def feature_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every pair of rating and the seven features (28 rows)."""
    return stats.correlation_matrix(episode_features(spark, tables), ["imdb_rating", *plan.ALL_FEATURES])


def rating_spearman_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Spearman rank correlation of rating with each feature, each over its own table."""
    return plan.rating_spearman(_feature_tables(spark, tables))


def happiest_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 happiest episodes: ``rank, episode_id, imdb_rating, Happiness``."""
    top = first_rows(episode_happiness(spark, tables), [F.col("Happiness").desc(), F.col("episode_id").asc()], 20)
    return top.select(F.col("rank").cast("bigint"), "episode_id", "imdb_rating", "Happiness")


def character_lines_per_episode(spark: SparkSession, tables: str) -> DataFrame:
    """Script lines per (episode, speaker); NULL episodes and stage directions form their own groups."""
    return chars.character_lines_per_episode(plan.distinct_lines(_lines(spark, tables), ("episode_id", "character_id")))


def character_dialogue(spark: SparkSession, tables: str) -> DataFrame:
    """Script lines and spoken words of every speaking character across all episodes."""
    return chars.character_dialogue(plan.distinct_lines(_lines(spark, tables), ("character_id", "word_count")))


def character_episode_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of listed episodes in which each character speaks."""
    return chars.episodes_per(_lines(spark, tables), _episodes(spark, tables), "character_id")


def location_episode_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of listed episodes in which each location is used."""
    return chars.episodes_per(_lines(spark, tables), _episodes(spark, tables), "location_id")


def approx_character_episode_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated episodes per character with a fixed-size distinct-count sketch per character."""
    return chars.approx_episodes_per(_lines(spark, tables), _episodes(spark, tables), "character_id")


def approx_episode_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Like episode_locations with a fixed-size distinct-count sketch per episode."""
    located = _lines(spark, tables).filter(F.col("episode_id").isNotNull() & F.col("location_id").isNotNull())
    counts = located.groupBy("episode_id").agg(approx_distinct("location_id").alias("num_locations"))
    return plan.attach_rating(_episodes(spark, tables), counts)


def character_happiness(spark: SparkSession, tables: str) -> DataFrame:
    """Total lexicon happiness of everything each character says: ``character_id, Happiness``."""
    return chars.happiness_per(_lines(spark, tables), lexicon_entries(spark, tables), "character_id")


def location_happiness(spark: SparkSession, tables: str) -> DataFrame:
    """Total lexicon happiness of the dialogue spoken at each location: ``location_id, Happiness``."""
    return chars.happiness_per(_lines(spark, tables), lexicon_entries(spark, tables), "location_id")


def script_line_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of script lines the episode joins lose (unknown episode or speaker), with the reason."""
    return chars.script_line_orphans(_lines(spark, tables), _episodes(spark, tables), _characters(spark, tables))


def character_cooccurrence_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted PageRank of characters linked by the episodes they share: ``character_id, rank``."""
    return comembership_pagerank(episode_appearances(spark, tables), "episode_id", "character_id")


MODEL_TERMS = ["intercept", *plan.ALL_FEATURES]


def _fit(features: DataFrame) -> tuple[list[float] | None, int]:
    moments = stats.least_squares_moments(features, "imdb_rating", plan.ALL_FEATURES)
    return stats.solve_least_squares(moments, len(plan.ALL_FEATURES)), int(moments["n"] or 0)


def rating_linear_model(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares coefficients of the rating on the seven features: ``term, coefficient, n``."""
    coefficients, n = _fit(episode_features(spark, tables))
    values = coefficients or [None] * len(MODEL_TERMS)
    rows = [(term, value, n) for term, value in zip(MODEL_TERMS, values)]
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def rating_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted rating of every aligned episode with complete features, rated or not."""
    # One row per episode: checkpointed so the fit and the predictions share one computation.
    checkpoint_root(spark)
    features = episode_features(spark, tables).checkpoint()
    coefficients, _ = _fit(features)
    complete = features.dropna(subset=plan.ALL_FEATURES)
    if coefficients is None:
        predicted = F.lit(None).cast("double")
    else:
        predicted = _predicted(coefficients)
    return complete.select("episode_id", "imdb_rating", predicted.alias("predicted_rating"))


SCRIPT_POSITIONS = [1, 6, 7, 11, 12]
SCRIPT_NAMES = ["episode_id", "character_id", "location_id", "text", "word_count"]


def read_script_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a script-lines CSV export (13 columns) by position, all strings, header dropped by value.

    Quoted fields may hold commas, doubled quotes and newlines; empty fields read as NULL.
    
    """
    from tally.sources.csv import scan_csv_columns

    return scan_csv_columns(
        spark, path, SCRIPT_POSITIONS, SCRIPT_NAMES, header_value="episode_id", width=13,
        escape='"', multiLine="true",
    )


def _load_inputs(spark: SparkSession, episodes: str, lines: str, characters: str, lexicon: str, input_format: str):
    from tally.sources.csv import scan_csv_columns, scan_lexicon

    if input_format == "parquet":
        return (
            spark.read.parquet(episodes).select("episode_id", "imdb_rating"),
            spark.read.parquet(lines).select(*LINE_COLUMNS),
            spark.read.parquet(characters).select("character_id", "gender"),
            lex.lexicon_entries(spark.read.parquet(lexicon).select("word", "happiness_average", "line_no")),
        )
    if input_format == "csv":
        script = scan_csv_columns(
            spark, lines, [0, 1, 6, 7, 11, 12], LINE_COLUMNS, header_value=None, width=13, escape='"', multiLine="true"
        ).filter(F.col("episode_id") != "episode_id")
        return (
            scan_csv_columns(spark, episodes, [0, 9], ["episode_id", "imdb_rating"], header_value="id"),
            script,
            scan_csv_columns(spark, characters, [0, 3], ["character_id", "gender"], header_value="id"),
            lex.lexicon_entries(scan_lexicon(spark, lexicon)),
        )
    raise ValueError(f"unknown input format {input_format!r}")


def run_rating_correlations_job(
    spark: SparkSession,
    episodes_path: str,
    lines_path: str,
    characters_path: str,
    lexicon_path: str,
    output_path: str,
    input_format: str = "parquet",
) -> DataFrame:
    """The whole episode job: write the four feature tables, then the seven rating correlations.

    Inputs are the four tables (Parquet shaped like the show tables, or the positional CSV and
    tab-separated exports with ``input_format='csv'``). Writes ``episode_locations``,
    ``episode_cast``, ``episode_dialogue``, ``episode_happiness`` and ``rating_correlations``
    under ``output_path`` as Parquet, replacing earlier output. The coefficients are computed
    from the written tables, which also cuts the lineage. Returns the coefficient table.
    
    """
    episodes, lines, characters, lexicon = _load_inputs(
        spark, episodes_path, lines_path, characters_path, lexicon_path, input_format
    )
    features = {
        "episode_locations": plan.episode_locations(episodes, lines),
        "episode_cast": plan.episode_cast(episodes, lines, characters),
        "episode_dialogue": plan.episode_dialogue(episodes, lines),
        "episode_happiness": plan.episode_happiness(episodes, lines, lexicon),
    }
    for name, table in features.items():
        table.write.mode("overwrite").parquet(f"{output_path}/{name}")
    names = (["num_locations"], plan.CAST_FEATURES, plan.DIALOGUE_FEATURES, ["Happiness"])
    written = [(spark.read.parquet(f"{output_path}/{table}"), own) for table, own in zip(features, names)]
    plan.rating_correlations(written).write.mode("overwrite").parquet(f"{output_path}/rating_correlations")
    return spark.read.parquet(f"{output_path}/rating_correlations")


def _season_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "show_episodes").select("episode_id", "season")


def episode_features_by_season(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Correlation of each feature with the rating within every season; also writes the features with their season.

    Shows whether a relation holds within seasons or only across eras. The table of :func:`episode_features` with
    ``season`` goes to ``output_path``, by default a new folder below the session's checkpoint folder.
    """
    seasons = _season_episodes(spark, tables)
    features = [(materialize(table, "season-features"), names) for table, names in _feature_tables(spark, tables)]
    plan.episode_features(features).join(seasons, "episode_id").write.mode("overwrite").parquet(output_path or scratch_path(spark, "episode-features"))
    return plan.features_by_season(seasons, features)


def episode_mood_arc(spark: SparkSession, tables: str) -> DataFrame:
    """Mean word happiness in ten successive parts of each episode: ``episode_id, part, mean_happiness, scored_words``."""
    lines = read_table(spark, tables, "script_lines").select("line_id", "episode_id", "line_number", "text")
    return plan.mood_arc(_episodes(spark, tables), lines, lexicon_entries(spark, tables))


def lexicon_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Words of the dialogue without a happiness score, how often they occur and what plainer spelling would score."""
    return lex.lexicon_gaps(_lines(spark, tables), lexicon_entries(spark, tables))


def rating_model_validation(spark: SparkSession, tables: str, folds: int = 5) -> DataFrame:
    """Errors of the linear model and of the plain mean on episodes not used to fit them: ``fold, n, model_rmse, mean_rmse``."""
    features = materialize(episode_features(spark, tables).dropna(subset=["imdb_rating", *plan.ALL_FEATURES]), "rated-features")
    features = features.withColumn("fold", F.pmod("episode_id", F.lit(folds)))
    off_model, off_mean = F.lit(None).cast("double"), F.lit(None).cast("double")
    for fold in range(folds):
        moments = stats.least_squares_moments(features.filter(F.col("fold") != fold), "imdb_rating", plan.ALL_FEATURES)
        coefficients = stats.solve_least_squares(moments, len(plan.ALL_FEATURES))
        own = F.col("fold") == fold
        if coefficients is not None:
            off_model = F.when(own, _predicted(coefficients) - F.col("imdb_rating")).otherwise(off_model)
        if moments["n"]:
            off_mean = F.when(own, F.lit(moments["mean_0"]) - F.col("imdb_rating")).otherwise(off_mean)
    root = lambda off: F.sqrt(F.avg(off * off))
    return features.groupBy("fold").agg(F.count("*").alias("n"), root(off_model).alias("model_rmse"), root(off_mean).alias("mean_rmse"))


def _predicted(coefficients: list[float]) -> Column:
    terms = (F.lit(beta) * F.col(name).cast("double") for name, beta in zip(plan.ALL_FEATURES, coefficients[1:]))
    return sum(terms, F.lit(coefficients[0]))


def season_cast_changes(spark: SparkSession, tables: str, share: float = 0.5) -> DataFrame:
    """Characters who joined or left the regular cast from one season to the next."""
    return casts.season_cast_changes(episode_appearances(spark, tables), _season_episodes(spark, tables), share)


def rating_correlation_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """The seven rating correlations with their 95% bootstrap intervals: ``feature, pearson_r, low, high, n``."""
    pairs = materialize(plan.rating_pairs(_feature_tables(spark, tables)), "rating-pairs")
    return stats.bootstrap_correlations(pairs, "feature", "episode_id", "y", "x")


def character_catchphrases(spark: SparkSession, tables: str) -> DataFrame:
    """Phrases of two to four words that one character says far more often than the others do."""
    return casts.catchphrases(_lines(spark, tables).select("line_id", "character_id", "text"))


def cast_combinations(spark: SparkSession, tables: str, share: float = 0.5) -> DataFrame:
    """The largest groups of characters who appear together in at least half of all episodes."""
    return casts.cast_combinations(episode_appearances(spark, tables), share)


def character_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Circles of characters who mostly appear with each other: ``character_id, community``."""
    return comembership_circles(episode_appearances(spark, tables), "episode_id", "character_id")


def character_rating_effects(spark: SparkSession, tables: str, weight: float = 1.0) -> DataFrame:
    """Rating points that go with each character, the rest of the cast being equal: ``character_id, num_episodes, effect``."""
    return casts.rating_effects(episode_appearances(spark, tables), _episodes(spark, tables), weight)
