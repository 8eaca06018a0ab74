"""Monthly battery statistics and low battery alerts, kept current while device log lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.config import materialize, path_exists
from tally.plans import readings as plan
from tally.streaming.changelog import BATCH, read_result, write_changes

SENSOR_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"
DEVICE_SCHEMA = "device string, latest timestamp_ntz, low boolean"
ALERT_SCHEMA = "device string, read_at timestamp_ntz, received_at timestamp, level double"
SUMMARY_SCHEMA = "month string, max double, min double, total double, n long"


def monthly_summary_stream(lines: DataFrame) -> DataFrame:
    """Streaming per-month ``max, min, total, n`` over arriving raw log lines.

    A line counts once by (file_name, line_no), however late it or its copies arrive. The keys of all lines seen stay in
    the state store, which grows with the log: give the session the RocksDB state store, which keeps them on disk.
    """
    once = lines.dropDuplicates(["file_name", "line_no"])
    readings = plan.parse_readings(plan.digit_lines(once.select("file_name", "line_no", "line")))
    return plan.partial_stats(readings, keys=("month",))


def start_monthly_stats(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source``; changes go to ``output``."""
    reader = spark.readStream.schema(SENSOR_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    summary = monthly_summary_stream(reader.parquet(source))
    writer = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: write_changes(changes, output, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_stats(spark: SparkSession, output: str) -> DataFrame:
    """The running result: ``month, max, avg, min``."""
    latest = read_result(spark, output, SUMMARY_SCHEMA)
    return latest.select("month", "max", (F.col("total") / F.col("n")).alias("avg"), "min")


def judge_readings(readings: DataFrame, devices: DataFrame, level: float) -> DataFrame:
    """Readings that are not late, in order of arrival: ``device, time, received_at, value, low, was_low``.

    ``devices`` says what was known before: the latest reading time of each device, and whether its battery was low. A reading from before
    the latest time already read from its device is late. Readings are put in order within each day of arrival; the days of a
    device are then joined by their summaries, so no task orders all readings of a busy device.
    """
    readings = readings.withColumn("day", F.to_date("received_at"))
    arrival = Window.partitionBy("device", "day").orderBy("received_at", "file_name", "line_no")
    earlier_days = Window.partitionBy("device").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    days = readings.groupBy("device", "day").agg(F.max("time").alias("latest")).withColumn("before", F.max("latest").over(earlier_days))
    known = readings.join(days.select("device", "day", "before"), ["device", "day"]).join(devices.select("device", F.col("latest").alias("stored")), "device", "left")
    seen = F.greatest("before", "stored", F.max("time").over(arrival.rowsBetween(Window.unboundedPreceding, -1)))
    timely = known.withColumn("seen", seen).filter("seen IS NULL OR time >= seen").withColumn("low", F.col("value") < level).drop("before", "stored", "seen")
    timely = materialize(timely, "timely-readings")

    place = F.struct("received_at", "file_name", "line_no")
    days = timely.groupBy("device", "day").agg(F.max_by("low", place).alias("low")).withColumn("day_before", F.last("low").over(earlier_days))
    joined = timely.join(days.select("device", "day", "day_before"), ["device", "day"]).join(devices.select("device", F.col("low").alias("stored")), "device", "left")
    was_low = F.coalesce(F.lag("low").over(arrival), "day_before", "stored", F.lit(False))
    return joined.select("device", "time", "file_name", "line_no", "received_at", "value", "low", was_low.alias("was_low"))


def start_low_battery_alerts(spark: SparkSession, source: str, output: str, checkpoint: str, level: float = 20.0, available_now: bool = True) -> StreamingQuery:
    """Raise an alert when a device's battery falls below ``level``, over Parquet files landing in ``source`` in order of arrival.

    Each batch adds its alerts to ``output/alerts`` and the new state of its devices to ``output/devices``. A batch that is
    repeated after a failure starts from the state before it and replaces its own rows, so no alert is lost or doubled.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = plan.parse_device_readings(plan.digit_lines(batch), keep=("received_at",)).withColumn("time", plan.reading_time(F.col("date_text")))
        devices = read_result(batch.sparkSession, f"{output}/devices", DEVICE_SCHEMA, before=batch_id)
        judged = materialize(judge_readings(parsed.filter("time IS NOT NULL AND NOT isnan(value)"), devices, level), "judged-readings")
        alerts = judged.filter("low AND NOT was_low").select("device", F.col("time").alias("read_at"), "received_at", F.col("value").alias("level"))
        write_changes(alerts, f"{output}/alerts", batch_id)
        state = judged.groupBy("device").agg(F.max("time").alias("latest"), F.max_by("low", F.struct("received_at", "file_name", "line_no")).alias("low"))
        write_changes(state, f"{output}/devices", batch_id)

    writer = spark.readStream.schema(SENSOR_SCHEMA).parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far: ``device, read_at, received_at, level``."""
    if not path_exists(spark, f"{output}/alerts/{BATCH}=*"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{output}/alerts").select("device", "read_at", "received_at", "level")
