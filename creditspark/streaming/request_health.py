"""A live table of how scoring requests arrive: by channel and hour, with what is wrong with them and how late they are.

Requests may come days late and more than once, so an hour is never closed.
Each batch writes the distinct requests it saw to a table of sightings, parted
by day, and then counts anew only the days that it touched.  The counts of all
batches lie side by side, and readers take an hour's latest.  Nothing is kept in
executor memory, and a batch that runs again after a restart replaces its own
files, so stopping and restarting changes no row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.sources.requests import INVALID_VALUE, MALFORMED_JSON, MISSING_FEATURES, parse_request_body
from creditspark.streaming.decisions import REQUEST_SCHEMA

HOUR = ["channel", "hour"]
ERRORS = (MALFORMED_JSON, MISSING_FEATURES, INVALID_VALUE)
SIGHTINGS = "channel string, hour timestamp, request_id string, delay double, " + ", ".join(f"{e} boolean" for e in ERRORS)
HEALTH = ("channel string, hour timestamp, request_count long, "
          + ", ".join(f"{e}_count long" for e in ERRORS) + ", max_delay_seconds double")


def sightings(requests: DataFrame) -> DataFrame:
    """One row per channel, UTC hour of sending and request: its errors and its longest delay in seconds.

    Requests without a time of sending have no hour and are left out.
    """
    _, error = parse_request_body(F.col("body"))
    hour = F.timestamp_micros(F.floor(F.unix_micros("sent_at") / 3_600_000_000).cast("long") * 3_600_000_000)
    delay = (F.unix_micros("ingested_at") - F.unix_micros("sent_at")) / 1e6
    return (requests.where("sent_at is not null").select("channel", hour.alias("hour"), "request_id", delay.alias("delay"), error.alias("error"))
            .groupBy(*HOUR, "request_id").agg(F.max("delay").alias("delay"), *(
                F.coalesce(F.max(F.col("error") == name), F.lit(False)).alias(name) for name in ERRORS)))


def request_health(seen: DataFrame) -> DataFrame:
    """Counts of distinct requests by channel and hour, from sightings that may repeat."""
    once = seen.groupBy(*HOUR, "request_id").agg(F.max("delay").alias("delay"), *(F.max(name).alias(name) for name in ERRORS))
    return once.groupBy(*HOUR).agg(F.count("request_id").alias("request_count"),
                                   *(F.count_if(name).alias(f"{name}_count") for name in ERRORS),
                                   F.max("delay").alias("max_delay_seconds"))


def stream_request_health(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the stream over the request files of ``source``; with ``available_now``, end when all present files are read."""
    seen_dir, health_dir = (os.path.join(output_dir, name) for name in ("sightings", "health"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sightings(batch).withColumn("day", F.date_format("hour", "yyyy-MM-dd")).write.mode("overwrite").partitionBy("day").parquet(
            f"{seen_dir}/batch={batch_id}")
        seen = session.read.schema(f"{SIGHTINGS}, batch long, day string").parquet(seen_dir).where(F.col("batch") <= batch_id)
        days = [row["day"] for row in seen.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        request_health(seen.where(F.col("day").isin(days))).write.mode("overwrite").parquet(f"{health_dir}/batch={batch_id}")

    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(output_dir, "_checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def read_request_health(spark: SparkSession, output_dir: str) -> DataFrame:
    """The table as it stands: every hour's latest counts."""
    counts = spark.read.schema(f"{HEALTH}, batch long").parquet(os.path.join(output_dir, "health"))
    latest = F.row_number().over(Window.partitionBy(*HOUR).orderBy(F.desc("batch")))
    return counts.withColumn("_place", latest).where("_place = 1").drop("_place", "batch")


def request_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``decision_requests`` read as a stream, and the table that watching them leaves."""
    from creditspark.session import scratch_path
    output = scratch_path(spark, "request-health")
    stream_request_health(spark, os.path.join(data_dir, "decision_requests*.parquet"), output)
    return read_request_health(spark, output)
