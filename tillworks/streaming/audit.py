"""Streaming jobs that process audit log entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.audit_text import is_human_user
from tillworks.functions.dates import seconds, truncate_to_hour, time_bucket
from tillworks.operators.audit import SESSION_GAP_SECONDS, editor_sessions
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import StoredTable
from tillworks.streaming.runner import deduplicate_stream, start

HOURS_TABLE = "hours"
SESSIONS_TABLE = "sessions"


def maintain_audit_activity(
    logs_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `hours`: counts of entries, human entries and unique articles by hour and action."""
    key = ["hour_start", "action"]
    timestamped_df = logs_df.filter(isnotnull("action_time")).withColumn(
        "hour_start", truncate_to_hour("action_time")
    )
    distinct_articles_df = deduplicate_stream(
        timestamped_df.filter(isnotnull("article")), [*key, "article"], "log_id"
    )
    hourly_counts_df = (
        timestamped_df.select(*key, is_human_user("user_name").alias("is_named"))
        .unionByName(distinct_articles_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count("is_named").alias("entry_count"),
            count_if("is_named").alias("named_entries"),
            count("article").alias("article_count"),
        )
    )
    hours = StoredTable(logs_df.sparkSession, f"{folder}/{HOURS_TABLE}", key)
    hours.create_empty(hourly_counts_df.schema)
    return start(hourly_counts_df, folder, hours.upsert, every)


def maintain_editor_sessions(
    logs_df: DataFrame,
    folder: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each human user's audit entries into the `sessions` table.

    A late entry can extend a session or merge two. Time is bucketed into slots of `gap_seconds`,
    so an entry can only affect sessions in its own slot and the two adjacent ones. Each batch
    recomputes only those sessions, however wide its time range.
    """
    spark = logs_df.sparkSession
    entries = StoredTable(spark, f"{folder}/entries", found_by=["slot"])
    sessions = StoredTable(
        spark, f"{folder}/{SESSIONS_TABLE}", key=["user_name", "session_start"]
    )
    sessions.create_empty(
        "user_name string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "entry_count bigint, deletions bigint, article_count bigint"
    )
    join_keys = ["user_name", "slot"]
    slot = col("slot")

    def explode_slots(first: Column, last: Column) -> Column:
        return explode(sequence(first, last)).alias("slot")

    session_slots = explode_slots(
        *(time_bucket(bound, gap_seconds) for bound in ("session_start", "session_end"))
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        entries.append(batch_df, batch_id)
        batch_slots_df = batch_df.select(join_keys).distinct()
        # A literal bound is pushed down to the scan, which skips the files of older sessions.
        cutoff_expr = F.min("action_time") - seconds(gap_seconds)
        cutoff = lit(batch_df.agg(cutoff_expr.cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        recent_df = sessions.read().filter(col("session_end") >= cutoff)
        candidate_slots_df = batch_slots_df.select(
            "user_name", explode_slots(slot - 1, slot + 1)
        )
        affected_df = recent_df.select("*", session_slots).join(
            candidate_slots_df, join_keys, "left_semi"
        )
        stale_df = materialize(affected_df.drop("slot").distinct())
        entries_df = entries.read(
            matching=batch_slots_df.union(stale_df.select("user_name", session_slots))
        )
        sessions.upsert(
            editor_sessions(entries_df, gap_seconds), batch_id, replacing=stale_df
        )

    human_logs_df = logs_df.filter(
        is_human_user("user_name") & isnotnull("action_time")
    )
    bucketed_df = human_logs_df.withColumn(
        "slot", time_bucket("action_time", gap_seconds)
    )
    return start(
        bucketed_df.select(*join_keys, "action_time", "action", "article"),
        folder,
        update_sessions,
        every,
    )
