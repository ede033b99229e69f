"""Answer scoring requests arriving as a stream.

Requests (raw JSON bodies) are read with a declared schema from a folder of
files.  Each micro-batch is parsed, de-duplicated by ``request_id`` against
itself and against every answer already written, scored with a bundle that
was verified and loaded once, and appended to the answers table; requests
that fail parsing go to a quarantine table with their error.  Micro-batch
outputs are written to per-batch folders, so a replayed batch after a
restart overwrites its own output instead of duplicating it, and the
checkpoint makes the source resume where it stopped.  Lateness never drops a
request: there is no watermark, and the "already answered" state lives in the
answers table, not in executor memory.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators.decisions import align_map_to_columns, check_responses, decide
from creditspark.sources.bundle import Bundle
from creditspark.sources.requests import parse_requests

REQUEST_SCHEMA = ("request_id string, SK_ID_CURR long, channel string, sent_at timestamp, "
                  "ingested_at timestamp, body string")
ANSWER_SCHEMA = ("request_id string, SK_ID_CURR long, pd_score double, decision_tier string, "
                 "reason_codes array<string>, error string")


def answer_requests(requests: DataFrame, bundle: Bundle, answered: DataFrame | None = None) -> DataFrame:
    """Batch form: one answer per distinct ``request_id`` not yet ``answered``."""
    parsed = parse_requests(requests)
    first = parsed.dropDuplicates(["request_id"])
    if answered is not None:
        first = first.join(answered.select("request_id"), on="request_id", how="left_anti")
    ok = first.where(F.col("error").isNull())
    cols = bundle.model.preprocessor.numeric + bundle.model.preprocessor.categorical
    aligned = align_map_to_columns(ok, "features", cols, keep=["request_id", "SK_ID_CURR"])
    decided = check_responses(decide(aligned, bundle, key="request_id", keep=["SK_ID_CURR"]))
    good = decided.select("request_id", "SK_ID_CURR", "pd_score", "decision_tier", "reason_codes",
                          F.when(~F.col("is_valid"), F.concat_ws(",", "violations")).alias("error"))
    failed = first.where(F.col("error").isNotNull()).select(
        "request_id", "SK_ID_CURR", F.lit(None).cast("double").alias("pd_score"),
        F.lit(None).cast("string").alias("decision_tier"), F.lit(None).cast("array<string>").alias("reason_codes"),
        "error")
    return good.unionByName(failed)


def stream_decisions(spark: SparkSession, source_dir: str, output_dir: str, bundle: Bundle,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, run to completion) the decision stream.

    ``source_dir`` (a folder or a glob) holds request files (Parquet) with
    :data:`REQUEST_SCHEMA`;
    answers go to ``{output_dir}/answers``, failed requests to
    ``{output_dir}/quarantine``, the stream state to ``{output_dir}/_checkpoint``.
    """
    answers_dir = os.path.join(output_dir, "answers")
    quarantine_dir = os.path.join(output_dir, "quarantine")
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        try:
            answered = session.read.schema(ANSWER_SCHEMA + ", batch long").parquet(answers_dir) \
                .where(F.col("batch") < batch_id)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything but a first batch: answering again would repeat answers
                raise
            answered = None
        out = answer_requests(batch, bundle, answered).persist()
        try:
            out.write.mode("overwrite").parquet(os.path.join(answers_dir, f"batch={batch_id}"))
            out.where(F.col("error").isNotNull()).write.mode("overwrite") \
                .parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
        finally:
            out.unpersist()

    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(output_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The answers table: one row per answered request."""
    return spark.read.schema(ANSWER_SCHEMA + ", batch long").parquet(os.path.join(output_dir, "answers")) \
        .select(*[c.split()[0] for c in ANSWER_SCHEMA.split(", ")])


def stream_decisions_job(spark: SparkSession, data_dir: str):
    """Train a bundle, then answer ``decision_requests`` read as a stream."""
    from creditspark.plans.decisions import train_to_policy
    from creditspark.session import scratch_path
    from creditspark.sources.bundle import load_bundle
    run = train_to_policy(spark, data_dir)
    if run.bundle_path is None:  # no policy is feasible, so no request can be answered
        return spark.createDataFrame([], ANSWER_SCHEMA)
    bundle = load_bundle(spark, run.bundle_path)
    out = scratch_path(spark, "decision-stream")
    # A glob, so the request table may be one file or a folder of files.
    src = os.path.join(data_dir, "decision_requests*.parquet")
    stream_decisions(spark, src, out, bundle)
    return read_answers(spark, out)
