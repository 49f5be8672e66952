"""Audit log analysis: history, deduplication and point-in-time reconstruction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    split,
    struct,
    when,
)

from tillworks.functions.audit_text import (
    ACTION_ADDED,
    ACTION_DELETED,
    ACTION_EDITED,
    FIELD_LABELS,
    NULL_TEXT,
    SYSTEM_USER,
    is_human_user,
    build_line_pattern,
    parse_detail_line,
    format_value,
)
from tillworks.functions.columns import explode_non_null, is_true
from tillworks.functions.dates import seconds, time_bucket
from tillworks.functions.money import PRICE_TYPE
from tillworks.functions.text import search_key
from tillworks.operators.catalog import ADMINISTRATOR
from tillworks.scaling.joins import skew_join
from tillworks.scaling.ordering import (
    SlicedWindow,
    count_before,
    first_after,
    last_before,
    sum_after,
)
from tillworks.sources.schema import PRODUCTS
from tillworks.sources.store import Store

# Maximum delay between the system's entry for a change and the user's duplicate entry.
DOUBLE_ENTRY_SECONDS = 60

# Inactivity longer than this ends a user's session.
SESSION_GAP_SECONDS = 30 * 60

# Validation patterns for logged numbers, since details may be truncated or entered manually.
LOGGED_PRICE = r"[0-9]{1,16}\.[0-9]{1,2}"
WHOLE_NUMBER = r"-?[0-9]{1,16}"
RESTORABLE_VALUES = {
    "price": WHOLE_NUMBER + r"(?:\.[0-9]{1,2})?",
    "discount": WHOLE_NUMBER,
    "stock": WHOLE_NUMBER,
    "warranty_months": WHOLE_NUMBER,
}


def audit_history(logs: DataFrame) -> DataFrame:
    """Number all entries from 1, newest first, using `log_id` because timestamps can be wrong."""
    counted = SlicedWindow(logs, [], ["log_id"]).scan(logs, newer=sum_after(lit(1)))
    return counted.select(
        (col("newer") + 1).alias("position"),
        "log_id",
        "action_time",
        "user_name",
        "action",
        "article",
        "product_name",
        "details",
    ).orderBy("position")


def audit_field_changes(logs: DataFrame) -> DataFrame:
    """Parse each non-empty line of `details` into a row. Unparseable lines get null values."""
    lines = logs.filter(col("details") != "").select(
        "log_id", "article", posexplode(split("details", "\n")).alias("index", "line")
    )
    return (
        lines.filter(col("line") != "")
        .withColumn("parsed", parse_detail_line("line"))
        .select(
            "log_id",
            (col("index") + 1).cast("long").alias("line_no"),
            "article",
            "line",
            "parsed.*",
        )
    )


def audit_merge_double_entries(logs: DataFrame) -> DataFrame:
    """Deduplicate additions and edits that were logged twice.

    The entry form logs a change first as the system account, with details, and then as the user,
    without them. The first row is kept and attributed to the user, and `merged_log_id` references
    the second.
    """
    entry = struct(
        "log_id",
        "action",
        "user_name",
        "action_time",
        (coalesce("details", lit("")) == "").alias("is_blank"),
    )
    with_neighbours = SlicedWindow(logs, ["article"], ["log_id"]).scan(
        logs, previous=last_before(entry), next=first_after(entry)
    )
    user_entry = when(_is_double_entry(entry, col("next")), col("next"))
    return with_neighbours.filter(~_is_double_entry(col("previous"), entry)).select(
        "log_id",
        user_entry["log_id"].alias("merged_log_id"),
        "action",
        "article",
        "product_name",
        coalesce(user_entry["user_name"], "user_name").alias("user_name"),
        "details",
        "action_time",
    )


def extract_price_changes(logs: DataFrame) -> DataFrame:
    """Extract `old_price` and `new_price` from timestamped entries with a valid price line."""
    pattern = build_line_pattern("price", LOGGED_PRICE, LOGGED_PRICE)
    timestamped = logs.filter(isnotnull("article") & isnotnull("action_time"))
    details = col("details")
    return timestamped.filter(
        details.contains(FIELD_LABELS["price"]) & details.rlike(pattern)
    ).select(
        "article",
        "log_id",
        "action_time",
        regexp_extract(details, pattern, 1).try_cast(PRICE_TYPE).alias("old_price"),
        regexp_extract(details, pattern, 2).try_cast(PRICE_TYPE).alias("new_price"),
    )


def price_history(logs: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 price history per repriced article; `valid_to` is exclusive.

    Version 0 is the price before the first logged change and has a null `valid_from`. The latest
    version has a null `valid_to`.
    """
    changes = extract_price_changes(logs)
    ordered = SlicedWindow(changes, ["article"], ["action_time", "log_id"]).scan(
        changes, earlier=count_before(), next_time=first_after("action_time")
    )

    def build_period(
        version: Column, price_column: str, valid_from: Column, valid_to: Column
    ) -> Column:
        return struct(
            version.alias("version"),
            col(price_column).alias("price"),
            valid_from.cast("timestamp_ntz").alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    prior_count = col("earlier")
    change_time = col("action_time")
    initial_period = when(
        prior_count == 0, build_period(prior_count, "old_price", lit(None), change_time)
    )
    new_period = build_period(
        prior_count + 1, "new_price", change_time, col("next_time")
    )
    return ordered.select("article", explode_non_null(initial_period, new_period))


def catalog_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Reconstruct each product's price, discount, stock and warranty at `as_of`.

    Each field takes the old value of the first parseable edit logged since then, falling back to
    its current value. Products added since are excluded, and deleted products are not restored.
    """
    later_logs = store.product_logs.filter(
        col("action_time") >= lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    raw_old_values = {
        f"old_{field}": regexp_extract(
            "details", build_line_pattern(field, f"{NULL_TEXT}|{pattern}"), 1
        )
        for field, pattern in RESTORABLE_VALUES.items()
    }

    def get_first_logged(name: str, condition: Column) -> Column:
        return min_by(name, when(condition, col("log_id"))).alias(name)

    first_changes = (
        later_logs.withColumns(raw_old_values)
        .groupBy("article")
        .agg(
            get_first_logged(
                "action", col("action").isin(ACTION_ADDED, ACTION_DELETED)
            ),
            *(get_first_logged(name, col(name) != "") for name in raw_old_values),
        )
    )

    def restore_field(field: str) -> Column:
        raw_value = col(f"old_{field}")
        old_value = nullif(raw_value, lit(NULL_TEXT)).cast(PRODUCTS.columns[field])
        return when(raw_value.isNull(), col(field)).otherwise(old_value).alias(field)

    return (
        store.products.filter(isnotnull("article"))
        .join(first_changes, "article", "left")
        .filter(~col("action").eqNullSafe(ACTION_ADDED))
        .select("article", *map(restore_field, RESTORABLE_VALUES))
    )


def audit_drift(store: Store) -> DataFrame:
    """Find product fields that differ from their last logged value, indicating unlogged edits."""
    last_logged = (
        audit_field_changes(store.product_logs)
        .filter(isnotnull("field"))
        .groupBy("article", "field")
        .agg(F.max(struct("log_id", "line_no", "new_value")).alias("last"))
    )
    current_value = coalesce(
        *(
            when(col("field") == field, format_value(field, field))
            for field in FIELD_LABELS
        )
    )
    return (
        last_logged.join(store.products, "article")
        .select(
            "article",
            "field",
            col("last.new_value").alias("logged_value"),
            current_value.alias("current_value"),
            "last.log_id",
        )
        .filter(col("logged_value") != col("current_value"))
    )


def orphan_article_causes(store: Store) -> DataFrame:
    """Return ordered articles missing from the catalog, with their order volume and cause.

    The cause is `deleted`, `mistyped` or `unknown`.
    """
    orphans = (
        store.order_items.filter(isnotnull("article"))
        .groupBy("article")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("units"))
        .join(store.products, "article", "left_anti")
    )
    deletions = (
        store.product_logs.filter(col("action") == ACTION_DELETED)
        .groupBy("article")
        .agg(
            F.max("log_id").alias("deletion_log_id"),
            max_by("product_name", "log_id").alias("deleted_name"),
        )
    )
    match_key = search_key("article").alias("spelling")
    suggestions = store.products.groupBy(match_key).agg(
        F.min("article").alias("suggested_article")
    )
    with_deletions = orphans.join(deletions, "article", "left").select("*", match_key)
    cause = (
        when(isnotnull("deletion_log_id"), "deleted")
        .when(isnotnull("suggested_article"), "mistyped")
        .otherwise("unknown")
    )
    return skew_join(with_deletions, suggestions, ["spelling"], "left").select(
        "article",
        cause.alias("cause"),
        "line_count",
        "units",
        "deletion_log_id",
        "deleted_name",
        "suggested_article",
    )


def unauthorized_edits(store: Store) -> DataFrame:
    """Find editors in the audit log who are not administrators or have no account.

    The log records only names, so a name is authorized if any user with it is an administrator.
    """
    editors = (
        store.product_logs.filter(is_human_user("user_name"))
        .groupBy("user_name")
        .agg(
            count("*").alias("entry_count"),
            count_distinct("article").alias("article_count"),
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
        )
    )
    admin_status = (
        store.users.join(store.roles, "role_id", "left")
        .groupBy(col("full_name").alias("user_name"))
        .agg(bool_or(col("role_name").eqNullSafe(ADMINISTRATOR)).alias("cleared"))
    )
    reason = when(isnull("cleared"), "no_account").otherwise("not_administrator")
    return (
        editors.join(admin_status, "user_name", "left")
        .filter(~is_true("cleared"))
        .withColumn("reason", reason)
        .select(
            "user_name",
            "reason",
            "entry_count",
            "article_count",
            "first_time",
            "last_time",
        )
    )


def editor_sessions(
    logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's timestamped entries, splitting on gaps longer than `gap_seconds`.

    Entries in the same time bucket of that length always share a session. The window therefore
    runs over a user's buckets, whose count is bounded by the time range, rather than their entries.
    """
    entries = logs.filter(
        is_human_user("user_name") & isnotnull("action_time")
    ).withColumn("slot", time_bucket("action_time", gap_seconds))
    user_window = Window.partitionBy("user_name").orderBy("slot")
    continues_session = col("first") <= lag("last").over(user_window) + seconds(
        gap_seconds
    )
    buckets = (
        entries.groupBy("user_name", "slot")
        .agg(F.min("action_time").alias("first"), F.max("action_time").alias("last"))
        .withColumn("opening", when(~is_true(continues_session), col("first")))
        .select(
            "user_name",
            "slot",
            F.max("opening").over(user_window).alias("session_start"),
        )
    )
    return (
        skew_join(entries, buckets, ["user_name", "slot"], "left")
        .groupBy("user_name", "session_start")
        .agg(
            F.max("action_time").alias("session_end"),
            count("*").alias("entry_count"),
            count_if(col("action") == ACTION_DELETED).alias("deletions"),
            count_distinct("article").alias("article_count"),
        )
    )


def _is_double_entry(first: Column, second: Column) -> Column:
    """Check whether two consecutive entries for the current row's article log the same change."""
    deadline = first["action_time"] + seconds(DOUBLE_ENTRY_SECONDS)
    return is_true(
        isnotnull("article")
        & first["action"].isin(ACTION_ADDED, ACTION_EDITED)
        & (second["action"] == first["action"])
        & (first["user_name"] == SYSTEM_USER)
        & is_human_user(second["user_name"])
        & second["is_blank"]
        & second["action_time"].between(first["action_time"], deadline)
    )
