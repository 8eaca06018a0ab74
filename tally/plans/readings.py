"""Monthly battery statistics over raw device log lines.

Input is a DataFrame of log lines with ``file_name``, ``line_no`` and ``line`` (as the
``sensor_lines`` table holds them, or as a text scan yields them). A line is a reading when it
starts with a digit and splits on bare commas into at least nine fields; field 0 is the reading
time as text and field 8 the battery level.

The statistics are a single grouped aggregate: Spark computes partial max/min/sum/count inside
each input partition and shuffles one small row per month and partition, so a month holding
a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.config import materialize
from tally.functions.dates import month_label
from tally.functions.numbers import parse_reading
from tally.operators.relational import distinct_copies, pack_record

LINE_KEY = ["file_name", "line_no"]
DATE_FIELD = 0
VALUE_FIELD = 8


def distinct_deliveries(lines: DataFrame) -> DataFrame:
    """Lines delivered more than once (same file and line number, identical rows) kept once.

    Keeps the columns of ``lines``; project before calling so that only needed columns shuffle.
    """
    return distinct_copies(lines, LINE_KEY, lines.columns)


def digit_lines(lines: DataFrame) -> DataFrame:
    """Lines whose first character is an ASCII digit: drops headers, comments and empty lines."""
    return lines.filter(F.col("line").rlike("^[0-9]"))


def non_header_lines(lines: DataFrame, prefix: str = "d") -> DataFrame:
    """The alternative header rule: drop empty lines and lines starting with ``prefix`` (case-sensitive)."""
    return lines.filter((F.col("line") != "") & ~F.col("line").startswith(prefix))


def _fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    return (
        lines.withColumn("_nfields", F.size(fields))
        .withColumn("date_text", F.get(fields, DATE_FIELD))
        .withColumn("_raw_value", F.get(fields, VALUE_FIELD))
        .withColumn("value", parse_reading(F.col("_raw_value")))
    )


def parse_readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted readings of data lines: ``file_name, line_no, date_text, value`` (NaN kept).

    A line with fewer than nine fields or a field 8 that is neither a decimal number nor NaN is
    dropped here and reported by :func:`reading_rejects`. With ``strict=True`` such a line
    instead fails the whole job, naming the line.
    """
    parsed = _fields(lines)
    if strict:
        failure = F.raise_error(F.concat(F.lit("unparseable reading line: "), F.col("line")))
        value = F.when(F.col("value").isNull(), failure.cast("double")).otherwise(F.col("value"))
        return parsed.select("file_name", "line_no", "date_text", value.alias("value"))
    return parsed.filter(F.col("value").isNotNull()).select("file_name", "line_no", "date_text", "value")


def parse_device_readings(lines: DataFrame, device_field: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted readings with the device name of field ``device_field``: ``file_name, line_no, device, date_text, value, keep``."""
    parsed = _fields(lines).withColumn("device", F.get(F.split(F.col("line"), ",", -1), device_field))
    return parsed.filter(F.col("value").isNotNull()).select("file_name", "line_no", "device", "date_text", "value", *keep)


def reading_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that :func:`parse_readings` drops, with the reason ``short_row`` or ``bad_value``."""
    parsed = _fields(lines)
    reason = F.when(F.col("_nfields") < VALUE_FIELD + 1, F.lit("short_row")).otherwise(F.lit("bad_value"))
    return parsed.filter(F.col("value").isNull()).select("file_name", "line_no", "line", reason.alias("reason"))


def add_month(readings: DataFrame) -> DataFrame:
    """Adds ``month`` (``MM/YYYY``) sliced from ``date_text``; a frame that has ``month`` already is kept."""
    if "month" in readings.columns:
        return readings
    return readings.withColumn("month", month_label(F.col("date_text")))


def _extremes(value: F.Column) -> tuple[F.Column, F.Column]:
    """Max and min that skip NaN (a NaN reading fails every comparison); NULL when all are NaN."""
    finite = F.nanvl(value, F.lit(None).cast("double"))
    return F.max(finite), F.min(finite)


def monthly_stats(readings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., month, max, avg, min`` from accepted readings. The mean is NaN if any reading is NaN."""
    vmax, vmin = _extremes(F.col("value"))
    return (
        add_month(readings)
        .groupBy(*keys, "month")
        .agg(vmax.alias("max"), F.avg("value").alias("avg"), vmin.alias("min"))
    )


def partial_stats(readings: DataFrame, keys: tuple[str, ...] = ("file_name", "month")) -> DataFrame:
    """Mergeable summaries ``keys, max, min, total, n``; ``total`` is NaN if any reading is."""
    vmax, vmin = _extremes(F.col("value"))
    return (
        add_month(readings)
        .groupBy(*keys)
        .agg(vmax.alias("max"), vmin.alias("min"), F.sum("value").alias("total"), F.count("value").alias("n"))
    )


def merge_stats(partials: DataFrame, keys: tuple[str, ...] = ("month",)) -> DataFrame:
    """Merge summaries into ``keys, max, avg, min`` with the weighted mean ``sum(total) / sum(n)``."""
    return partials.groupBy(*keys).agg(
        F.max("max").alias("max"),
        (F.sum("total") / F.sum("n")).alias("avg"),
        F.min("min").alias("min"),
    )


def merge_summaries(partials: DataFrame, keys: tuple[str, ...] = ("month",)) -> DataFrame:
    """Merge summaries into summaries: ``keys, max, min, total, n`` (associative and commutative)."""
    return partials.groupBy(*keys).agg(
        F.max("max").alias("max"),
        F.min("min").alias("min"),
        F.sum("total").alias("total"),
        F.sum("n").cast("bigint").alias("n"),
    )


def monthly_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``p50`` and ``p90`` per month over non-NaN readings.

    Each month keeps a Greenwald-Khanna summary whose size depends on ``accuracy`` only, and the
    summaries merge across partitions; each answer is a reading whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    finite = add_month(readings).filter(~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return finite.groupBy("month").agg(q.alias("_q")).select(
        "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def _json_number(value: F.Column) -> F.Column:
    """A double as a JSON number token; NaN stays the bare token NaN and NULL becomes null."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def keyed_json_lines(stats: DataFrame, key: str = "month") -> DataFrame:
    """``key, line`` where line is ``"KEY"<TAB>{"max": .., "avg": .., "min": ..}``."""
    quoted_key = F.regexp_extract(F.to_json(F.array(F.col(key))), r"^\[(.*)\]$", 1)
    text = F.concat(
        F.lit('{"max": '), _json_number(F.col("record.max")),
        F.lit(', "avg": '), _json_number(F.col("record.avg")),
        F.lit(', "min": '), _json_number(F.col("record.min")),
        F.lit("}"),
    )
    return pack_record(stats, key, ["max", "avg", "min"]).select(F.col(key), F.concat(quoted_key, F.lit("\t"), text).alias("line"))


def reading_time(date_text: F.Column) -> F.Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD``, a blank or ``T``, and ``hh:mm`` or ``hh:mm:ss`` as a time without zone; else NULL."""
    known = date_text.rlike(r"\A\d{4}([-/])\d{2}\1\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z")
    return F.when(known, F.translate(date_text, "/T", "- ").try_cast("timestamp_ntz"))


def low_battery_periods(readings: DataFrame, level: float = 20.0) -> DataFrame:
    """``device, started_at, ended_at, readings, lowest``: unbroken runs of readings below ``level`` of each device.

    ``readings`` has ``file_name, line_no, device, date_text, value``, each line once; readings without a readable time or
    number are left out. Runs are found within each day of a device, and those that go on over days are joined from
    their summaries, so that no task has to order the whole log of a busy device.
    """
    timed = readings.withColumn("time", reading_time(F.col("date_text"))).filter(F.col("time").isNotNull() & ~F.isnan("value"))
    order = ["time", "file_name", "line_no"]
    timed = timed.withColumns({"day": F.to_date("time"), "low": F.col("value") < level})
    in_day = Window.partitionBy("device", "day")
    breaks = F.count_if(~F.col("low"))
    timed = timed.withColumns({"run": breaks.over(in_day.orderBy(*order)), "breaks": breaks.over(in_day)})
    runs = timed.groupBy("device", "day", "run").agg(
        F.min(F.when(F.col("low"), F.col("time"))).alias("started_at"), F.max(F.when(F.col("low"), F.col("time"))).alias("ended_at"),
        F.count_if("low").alias("readings"), F.min("value").alias("lowest"), F.max("breaks").alias("breaks"),
    )
    # The last run of a day goes on in the first of the device's next day with readings, if neither is cut off by a break.
    whole = Window.partitionBy("device").orderBy("day", "run")
    goes_on = (F.col("run") == 0) & (F.lag("run").over(whole) == F.lag("breaks").over(whole)) & (F.lag("readings").over(whole) > 0)
    runs = runs.withColumn("new", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("period", F.sum("new").over(whole)).filter("readings > 0")
    return runs.groupBy("device", "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"), F.min("lowest").alias("lowest")
    ).drop("period")


def device_times(lines: DataFrame, device_field: int = 1) -> DataFrame:
    """``device, time, last``: each time at which a device sent a data line, and the level of its last good reading at that time.

    Every line with a device and a readable time counts, even if its battery level is bad; ``last`` is NULL then.
    """
    fields = _fields(lines).filter(F.col("_nfields") > device_field)
    timed = fields.select(F.get(F.split("line", ",", -1), device_field).alias("device"), reading_time(F.col("date_text")).alias("time"), "file_name", "line_no", "value")
    good = F.when(F.col("value").isNotNull() & ~F.isnan("value"), F.struct("file_name", "line_no", "value"))
    return timed.filter("time IS NOT NULL").groupBy("device", "time").agg(F.max(good)["value"].alias("last"))


def reading_gaps(times: DataFrame, factor: float = 2.0) -> DataFrame:
    """``device, silent_from, silent_until, usual_seconds, last_level``: silent stretches of each device.

    ``times`` is the result of :func:`device_times`. A stretch between two times of a device is silent if it is longer than
    ``factor`` times the device's median interval; so is the time from its last line to the latest of any device,
    whose ``silent_until`` is NULL. ``last_level`` is the last good level up to ``silent_from``. Times are put in order within
    each day of a device, and days are then joined by their summaries, so no task orders the whole log of a busy device.
    """
    times = times.withColumn("day", F.to_date("time"))
    in_day = Window.partitionBy("device", "day").orderBy("time")
    level = F.last("last", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    steps = materialize(times.select("device", "day", F.lag("time").over(in_day).alias("before"), "time", level.alias("level")), "reading-steps")
    days = times.groupBy("device", "day").agg(F.min("time").alias("first"), F.max("time").alias("end"), F.max(F.when(F.col("last").isNotNull(), F.struct("time", "last")))["last"].alias("last"))
    of_device = Window.partitionBy("device").orderBy("day")
    earlier = F.last("last", ignorenulls=True).over(of_device.rowsBetween(Window.unboundedPreceding, -1))
    final = F.last("last", ignorenulls=True).over(of_device)
    days = materialize(days.select("device", "day", "end", F.lag("end").over(of_device).alias("before"), earlier.alias("earlier"), final.alias("final"), F.lead("day").over(of_device).isNull().alias("latest")), "reading-days")

    seconds = F.timestamp_diff("SECOND", F.col("silent_from"), F.col("until"))
    inner = steps.join(days.select("device", "day", F.col("before").alias("day_before"), "earlier"), ["device", "day"]).select(
        "device", F.coalesce("before", "day_before").alias("silent_from"), F.col("time").alias("until"), F.coalesce("level", "earlier").alias("last_level")
    )
    inner = inner.filter("silent_from IS NOT NULL").withColumn("seconds", seconds)
    usual = inner.groupBy("device").agg(F.percentile("seconds", F.lit(0.5)).alias("usual_seconds"))
    now = days.agg(F.max("end").alias("until"))  # one row
    open_ended = days.filter("latest").crossJoin(F.broadcast(now)).select("device", F.col("end").alias("silent_from"), "until", F.col("final").alias("last_level")).withColumn("seconds", seconds)
    stretches = inner.withColumn("silent_until", F.col("until")).unionByName(open_ended.withColumn("silent_until", F.lit(None).cast("timestamp_ntz")))
    return stretches.join(usual, "device").filter(F.col("seconds") > factor * F.col("usual_seconds")).select("device", "silent_from", "silent_until", "usual_seconds", "last_level")


def level_shifts(readings: DataFrame) -> DataFrame:
    """``device, changed_at, mean_before, mean_after, explained``: the one cut that best parts each device's readings in two levels.

    The cut leaves the smallest squared differences between the readings and the means of their parts; the earliest one counts if
    several do. ``explained`` is the share of all squared differences that the two levels explain: near 1 for a lasting change, near 0
    for ordinary ups and downs. ``readings`` are as in :func:`low_battery_periods`; devices with one value only are left out.
    Running sums are kept within each day of a device and then moved by the sums of its earlier days.
    """
    timed = readings.withColumn("time", reading_time(F.col("date_text"))).filter(F.col("time").isNotNull() & ~F.isnan("value"))
    timed = timed.withColumn("day", F.to_date("time"))
    whole = timed.groupBy("device").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"), F.min("value").alias("low"), F.max("value").alias("high"))
    apart = timed.join(whole.filter("low < high"), "device").withColumn("off", F.col("value") - F.col("mean"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = apart.groupBy("device", "day").agg(F.count("*").alias("rows"), F.sum("off").alias("total"))
    before = earlier("device").orderBy("day")
    days = days.select("device", "day", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("days_rows"), F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("days_total"))
    in_day = earlier("device", "day").orderBy("time", "file_name", "line_no")
    cuts = apart.select("*", F.count("off").over(in_day).alias("rows"), F.coalesce(F.sum("off").over(in_day), F.lit(0.0)).alias("total")).join(days, ["device", "day"])
    k, total = F.col("rows") + F.col("days_rows"), F.col("total") + F.col("days_total")
    rest = F.col("n") - k
    explained = total * total / (k * rest) / F.col("variance")
    # Rounding makes cuts equal that differ by the order of summation only.
    rank = F.struct(F.round(explained, 11), -k)
    cuts = cuts.filter(k > 0).select("device", rank.alias("rank"), F.struct(F.col("time").alias("changed_at"), (F.col("mean") + total / k).alias("mean_before"), (F.col("mean") - total / rest).alias("mean_after"), F.least(explained, F.lit(1.0)).alias("explained")).alias("cut"))
    return cuts.groupBy("device").agg(F.max_by("cut", "rank").alias("cut")).select("device", "cut.*")
