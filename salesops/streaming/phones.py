"""Phone changes routed to accepted or rejected as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesops.operators.changes import first_failure, status_of
from salesops.plans.changes import phone_rules
from salesops.sources.tables import read_table
from salesops.streaming.sources import job_folder, request_stream, run_available

OUTPUT = ["change_id", "provider_id", "new_phone", "changed_at", "status", "reason"]


def validate_phone_changes(changes: DataFrame, providers: DataFrame) -> DataFrame:
    """Stateless checks against the fixed provider table; repeated change ids are dropped once seen."""
    known = providers.select("provider_id").distinct().withColumn("_known", F.lit(True))
    checked = changes.dropDuplicates(["change_id"]).join(known, "provider_id", "left") \
        .withColumn("_known", F.coalesce("_known", F.lit(False)))
    return checked.withColumn("reason", first_failure(phone_rules())).withColumn("status", status_of()) \
        .select(*OUTPUT)


def run_phone_validation(spark: SparkSession, source_dir: str, providers: DataFrame, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Process the arrived phone-change files; accepted and rejected rows land in ``status=`` folders."""
    stream = request_stream(spark, source_dir, "phone_changes", files_per_batch)
    return run_available(validate_phone_changes(stream, providers), sink, checkpoint, partition_by=["status"]).select(*OUTPUT)


def stream_phone_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read phone changes as a stream and route each to accepted or rejected with a reason.

    A later run over the same folder continues from the last one's checkpoint.
    """
    providers = read_table(spark, data_dir, "providers")
    root = job_folder(spark, "stream_phone_validation", data_dir)
    return run_phone_validation(spark, data_dir, providers, root + "/changes", root + "/checkpoint")


STREAM_PHONE_VALIDATION_SQL = """
WITH c AS (SELECT DISTINCT * FROM phone_changes),
d AS (SELECT c.*, CASE WHEN c.provider_id IS NULL OR NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
                       THEN 'unknown provider' WHEN c.new_phone IS NULL THEN 'null phone'
                       WHEN regexp_matches(c.new_phone, '[A-Za-z]') THEN 'letters in phone' END AS reason FROM c)
SELECT change_id, provider_id, new_phone, changed_at, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason FROM d
"""
