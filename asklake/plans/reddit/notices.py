"""Decode and reconcile notifications for new objects in the landing bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asklake.functions import parsing
from asklake.functions.evaluation import evaluate_once
from asklake.plans.reddit.daily import is_daily_file, read_latest_landing_files
from asklake.sources.tables import read_table

_ENVELOPE_SCHEMA = "struct<message variant, data variant>"
_PAYLOAD_SCHEMA = "struct<bucket string, name string>"


def decode_notifications(notifications: DataFrame) -> DataFrame:
    """Replace ``body`` with the decoded ``status``, ``bucket`` and ``name``.

    Malformed bodies are flagged in ``status`` and never raise an error. A message bus delivers the
    payload at ``message.data``; an event router nests it at ``data.message.data``.
    """
    envelope = parsing.json_value(F.col("envelope"))
    encoded_payload = F.when(
        parsing.is_null_or_missing(envelope["message"]),
        F.try_variant_get(envelope["data"], "$.message.data", "variant"),
    ).otherwise(F.try_variant_get(envelope["message"], "$.data", "variant"))

    payload = parsing.json_value(F.col("payload"))
    file_ref = F.when(
        payload["bucket"].isNotNull() & payload["name"].isNotNull(), payload
    )
    status = (
        F.when(F.col("text").isNull(), "bad_envelope")
        .when(file_ref.isNull(), "bad_payload")
        .when(~is_daily_file(file_ref["name"]), "ignored")
        .otherwise("accepted")
    )
    decoded = F.struct(status.alias("status"), file_ref.alias("file"))
    return (
        notifications.withColumn(
            "envelope", parsing.parse_json(F.col("body"), _ENVELOPE_SCHEMA)
        )
        .withColumn("data", encoded_payload)
        .withColumn("text", parsing.json_text(F.col("data")))
        .withColumn(
            "payload",
            parsing.parse_json(parsing.base64_text(F.col("text")), _PAYLOAD_SCHEMA),
        )
        .withColumn("notice", evaluate_once(decoded))
        .select(*notifications.drop("body").columns, "notice.status", "notice.file.*")
    )


def get_daily_file_notifications(notifications: DataFrame) -> DataFrame:
    """Decode notifications and keep those that reference a daily file."""
    return decode_notifications(notifications).filter(F.col("status") == "accepted")


def landing_notice_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's delivery count and status (accepted, or why the stream skips it)."""
    by_message = read_table(spark, data_dir, "landing_notices").groupBy(
        "message_id", "body"
    )
    return decode_notifications(by_message.agg(F.count("*").alias("deliveries")))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily files with their notifications.

    Flags files that the stream missed and notifications that have no matching file.
    """
    notifications = read_table(spark, data_dir, "landing_notices").distinct()
    notification_stats = (
        get_daily_file_notifications(notifications)
        .groupBy("bucket", "name")
        .agg(
            F.count("*").alias("notices"),
            F.min("published_at").alias("first_notice_at"),
        )
    )
    daily_files = read_latest_landing_files(spark, data_dir).filter(
        is_daily_file(F.col("name"))
    )
    status = (
        F.when(F.col("notices").isNull(), "unannounced")
        .when(F.col("landed_at").isNull(), "missing_file")
        .otherwise("ok")
    )
    return daily_files.join(notification_stats, ["bucket", "name"], "full").select(
        "bucket",
        "name",
        status.alias("status"),
        F.zeroifnull("notices").alias("notices"),
        "first_notice_at",
        "landed_at",
    )
