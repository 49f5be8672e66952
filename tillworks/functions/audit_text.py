"""Format and parse audit log details: one 'label: old → new' line per changed field."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    isnotnull,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    try_element_at,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.functions.product_rules import DELETE, INSERT, UPDATE

# Audit log action labels for adding, editing and deleting a product.
ACTION_ADDED = "Добавление"
ACTION_EDITED = "Изменение"
ACTION_DELETED = "Удаление"

# The tracked product columns and their labels, in the order in which they are logged.
FIELD_LABELS = {
    "product_name": "Название",
    "price": "Цена",
    "discount": "Скидка",
    "stock": "Количество",
    "warranty_months": "Гарантия",
}

# Delimiters and the null placeholder used in detail lines.
LABEL_SEPARATOR = ": "
ARROW = " → "
NULL_TEXT = "None"

# The product entry form logs a change under this account first, then under the actual user.
SYSTEM_USER = "admin"


def audit_action(change_type: ColumnOrName) -> Column:
    """Map a change type to its audit log action label."""
    return _map_value(
        as_column(change_type),
        {INSERT: ACTION_ADDED, UPDATE: ACTION_EDITED, DELETE: ACTION_DELETED},
    )


def is_human_user(user_name: ColumnOrName) -> Column:
    """Return whether the user name is neither null nor the system account."""
    return isnotnull(user_name) & (as_column(user_name) != SYSTEM_USER)


def tracked_values() -> Column:
    """Return the tracked columns of a product or change as a struct."""
    return struct(*FIELD_LABELS)


def format_value(field: str, value: ColumnOrName) -> Column:
    """Format a tracked value for the audit log. Prices look like 100.0, 10.5 and 9.99."""
    text = as_column(value).cast("string")
    if field == "price":
        text = regexp_replace(text, "0$", "")
    return coalesce(text, lit(NULL_TEXT))


def diff_fields(old: Column, new: Column) -> list[Column]:
    """Compare two `tracked_values` structs field by field.

    Return one struct (field, old_value, new_value, line) per tracked column, null if unchanged.
    """
    changes = []
    for field, label in FIELD_LABELS.items():
        old_value = format_value(field, old[field])
        new_value = format_value(field, new[field])
        change = struct(
            lit(label).alias("field"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            concat(
                lit(label + LABEL_SEPARATOR), old_value, lit(ARROW), new_value
            ).alias("line"),
        )
        changes.append(when(~old[field].eqNullSafe(new[field]), change))
    return changes


def format_details(old: Column, new: Column) -> Column:
    """Format the details of an edit from `old` to `new`; empty if no tracked value changed."""
    lines = (concat(change["line"], lit("\n")) for change in diff_fields(old, new))
    return concat_ws("", *lines)


def parse_detail_line(line: ColumnOrName) -> Column:
    """Parse a detail line into a struct (field, old_value, new_value), split at the first arrow.

    Return null if the line does not start with a known label or has no arrow.
    """
    label = substring_index(line, LABEL_SEPARATOR, 1)
    field = _map_value(
        label, {field_label: name for name, field_label in FIELD_LABELS.items()}
    )
    values = substr(line, length(label) + len(LABEL_SEPARATOR) + 1)
    old_value = substring_index(values, ARROW, 1)
    new_value = substr(values, length(old_value) + len(ARROW) + 1)
    return when(
        field.isNotNull() & values.contains(ARROW),
        struct(
            field.alias("field"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        ),
    )


def build_line_pattern(
    field: str, old_pattern: str, new_pattern: str = r"[^\n]*"
) -> str:
    """Build a regex for a full `field` line; groups 1 and 2 capture the old and new values."""
    return rf"(?:\A|\n){FIELD_LABELS[field]}{LABEL_SEPARATOR}({old_pattern}){ARROW}({new_pattern})(?:\n|\z)"


def _map_value(value: Column, mapping: Mapping[str, str]) -> Column:
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup, value)
