"""Monthly battery statistics over the ``sensor_lines`` table, and the whole monthly job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.config import scratch_path
from tally.operators import store as store_ops
from tally.plans import readings as plan
from tally.sinks.text import write_keyed_json, write_lines
from tally.sources.tables import read_table
from tally.sources.text import scan_numbered_lines, scan_text_lines


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    """Raw log lines as delivered (repeated deliveries included)."""
    return read_table(spark, tables, "sensor_lines").select("file_name", "line_no", "line")


def _digit_lines(spark: SparkSession, tables: str) -> DataFrame:
    # The filter runs before de-duplication: copies are identical, so this is safe and keeps
    # header and comment lines out of the shuffle.
    return plan.distinct_deliveries(plan.digit_lines(_lines(spark, tables)))


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    # Parsing before de-duplication shrinks the shuffled rows to key, date text and value.
    parsed = plan.parse_readings(plan.digit_lines(_lines(spark, tables)))
    return plan.distinct_deliveries(parsed)


def _month_readings(spark: SparkSession, tables: str) -> DataFrame:
    # The month label replaces the longer time text before the de-duplication shuffle.
    parsed = plan.add_month(plan.parse_readings(plan.digit_lines(_lines(spark, tables))))
    return plan.distinct_deliveries(parsed.select("file_name", "line_no", "month", "value"))


def digit_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct log lines that start with a digit."""
    return _digit_lines(spark, tables)


def non_header_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct log lines that are not empty and do not start with ``d``."""
    return plan.distinct_deliveries(plan.non_header_lines(_lines(spark, tables)))


def parsed_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings: ``file_name, line_no, date_text, value``."""
    return _readings(spark, tables)


def reading_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines that cannot be parsed, with the reason.

    Lines are judged before de-duplication, so only the (rare) rejects are shuffled.
    """
    return plan.distinct_deliveries(plan.reading_rejects(plan.digit_lines(_lines(spark, tables))))


def monthly_battery_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly max, mean and min battery level."""
    return plan.monthly_stats(_month_readings(spark, tables))


def device_monthly_battery_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly max, mean and min battery level of every device (field 1 of a line).

    The fleet-wide monthly figures hide individual failing batteries; this splits them by device.
    """
    parsed = plan.parse_device_readings(plan.digit_lines(_lines(spark, tables)))
    return plan.monthly_stats(plan.distinct_deliveries(parsed), keys=("device",))


def monthly_battery_json_lines(spark: SparkSession, tables: str, output_path: str | None = None) -> DataFrame:
    """Write the monthly statistics as keyed JSON text lines into one folder; return ``month, line``.

    ``output_path`` defaults to a new folder below the session's checkpoint folder. The returned
    rows are read back from the written files, ``month`` being the decoded key of each line.
    """
    output_path = output_path or scratch_path(spark, "monthly-json")
    write_lines(plan.keyed_json_lines(monthly_battery_stats(spark, tables)), output_path)
    return read_keyed_json_lines(spark, output_path)


def read_keyed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by the monthly job with their decoded key: ``month, line``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    key = F.substring_index(F.col("line"), "\t", 1)
    month = F.from_json(F.concat(F.lit("["), key, F.lit("]")), "array<string>")[0]
    return lines.select(month.alias("month"), "line")


def monthly_partial_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Mergeable per-file, per-month summaries."""
    return plan.partial_stats(_month_readings(spark, tables))


def monthly_stats_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Final monthly statistics merged from the per-file summaries."""
    return plan.merge_stats(monthly_partial_stats(spark, tables))


def approx_monthly_battery_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile per month."""
    return plan.monthly_quantiles(_month_readings(spark, tables))


def monthly_summary(lines: DataFrame) -> DataFrame:
    """Per-month mergeable summary of raw log lines: ``month, max, min, total, n``."""
    data = plan.distinct_deliveries(plan.parse_readings(plan.digit_lines(lines)))
    return plan.partial_stats(data, keys=("month",))


def upsert_monthly_summary(spark: SparkSession, store: str, batch_lines: DataFrame, batch_id: str) -> int:
    """Merge a batch of raw log lines into the stored monthly summary, by month.

    Existing months are updated, new months inserted and months absent from the batch kept.
    A batch id already applied is skipped, so re-running a batch changes nothing. Returns the
    store version holding the result.
    """
    batch = monthly_summary(batch_lines)

    def build(current):
        merged = batch if current is None else plan.merge_summaries(current["summary"].unionByName(batch))
        return {"summary": merged}

    return store_ops.apply_batch(spark, store, batch_id, build, ("summary",))


def read_monthly_summary(spark: SparkSession, store: str) -> DataFrame:
    """The stored monthly summary with its mean: ``month, max, avg, min, total, n``."""
    summary = store_ops.read_dataset(spark, store, "summary")
    return summary.select("month", "max", (F.col("total") / F.col("n")).alias("avg"), "min", "total", "n")


HEADER_RULES = {"digit": plan.digit_lines, "letter": plan.non_header_lines}


def run_monthly_battery_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "text",
    header_rule: str = "digit",
) -> None:
    """The whole monthly job: read raw log lines, write keyed JSON stats and the reject list.

    ``input_format='text'`` reads a folder of raw log files (one row per line, each file holding
    its lines once); ``'parquet'`` reads a table shaped like ``sensor_lines``, whose repeated
    deliveries are removed. ``header_rule`` says which lines hold data: ``'digit'`` takes those that start with a
    digit, ``'letter'`` all that are not empty and do not start with ``d``. Writes ``{output_path}/stats`` (JSON
    lines) and ``{output_path}/rejects`` (Parquet, with file name and line number), replacing earlier output.
    """
    is_data = HEADER_RULES[header_rule]
    if input_format == "text":
        accepted = plan.parse_readings(is_data(scan_text_lines(spark, input_path).withColumn("line_no", F.lit(None).cast("bigint"))))
        rejects = plan.reading_rejects(is_data(scan_numbered_lines(spark, input_path)))
    elif input_format == "parquet":
        data = is_data(spark.read.parquet(input_path).select("file_name", "line_no", "line"))
        accepted, rejects = (plan.distinct_deliveries(part) for part in (plan.parse_readings(data), plan.reading_rejects(data)))
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    write_keyed_json(plan.monthly_stats(accepted), "month", f"{output_path}/stats", mode="overwrite")
    rejects.write.mode("overwrite").parquet(f"{output_path}/rejects")


def low_battery_periods(spark: SparkSession, tables: str, level: float = 20.0) -> DataFrame:
    """When each device ran low on battery, for how many readings and how far down."""
    parsed = plan.parse_device_readings(plan.digit_lines(_lines(spark, tables)))
    return plan.low_battery_periods(plan.distinct_deliveries(parsed), level)


def device_reading_gaps(spark: SparkSession, tables: str, factor: float = 2.0) -> DataFrame:
    """Stretches in which a device sent no lines, with its usual interval and the battery level before each."""
    return plan.reading_gaps(plan.device_times(plan.digit_lines(_lines(spark, tables))), factor)


def battery_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """When the level of each device's battery changed for good, and from which mean to which."""
    parsed = plan.parse_device_readings(plan.digit_lines(_lines(spark, tables)))
    return plan.level_shifts(plan.distinct_deliveries(parsed))
