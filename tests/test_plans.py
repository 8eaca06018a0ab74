"""Physical plan properties the analyses rely on for scale."""

import contextlib
import io
import re

from tally.jobs import episodes, readings, words


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def no_python(text):
    return "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_monthly_stats_reads_three_columns_and_shuffles_twice(spark, tables_small):
    text = plan_text(readings.monthly_battery_stats(spark, tables_small))
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in text and no_python(text)
    assert "partial_max" in text


def test_top_file_per_word_limits_before_shuffle(spark, tables_small):
    text = plan_text(words.top_file_per_word(spark, tables_small))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "partial_count" in text and no_python(text)
    assert "ReadSchema: struct<path:string,line:string>" in text


def test_lexicon_is_broadcast_to_the_tokens(spark, tables_small):
    text = plan_text(episodes.episode_happiness(spark, tables_small))
    assert "BroadcastHashJoin" in text and no_python(text)
    assert "ReadSchema: struct<line_id:bigint,episode_id:bigint,text:string>" in text


def test_feature_tables_stay_in_the_jvm(spark, tables_small):
    for df in (
        episodes.episode_features(spark, tables_small),
        episodes.rating_correlations(spark, tables_small),
        episodes.script_line_orphans(spark, tables_small),
    ):
        assert no_python(plan_text(df))


def test_no_text_is_shuffled_for_happiness(spark, tables_small):
    for query in (episodes.episode_happiness, episodes.character_happiness, episodes.location_happiness, episodes.line_happiness):
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plan_text(query(spark, tables_small)))
        assert keys and not any("text#" in key for key in keys)


def test_episode_features_scan_the_script_three_times(spark, tables_small):
    text = plan_text(episodes.episode_features(spark, tables_small))
    assert text.count("script_lines.parquet") <= 3
