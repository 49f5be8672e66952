"""Catalog listing, filtering and search, plus role-based permissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    position,
    regexp_extract_all,
    struct,
    substr,
    when,
    zeroifnull,
)

from tillworks.functions.columns import is_true
from tillworks.functions.frames import union_all
from tillworks.functions.product_rules import DEEP_DISCOUNT_THRESHOLD
from tillworks.functions.text import search_key, strip_whitespace
from tillworks.scaling.joins import skew_join
from tillworks.sources.store import Store

# Markup the storefront uses to highlight a search match.
HIGHLIGHT_OPEN_TAG = "<span style='background-color: #ff9d00; color: black;'>"
HIGHLIGHT_CLOSE_TAG = "</span>"

# Staff role names and the roles granted each permission. None means all roles.
ADMINISTRATOR = "Администратор"
MANAGER = "Менеджер"
PERMISSIONS = {
    "can_view": None,
    "can_filter": None,
    "can_search": (MANAGER, ADMINISTRATOR),
    "can_order": (MANAGER,),
    "can_edit": (ADMINISTRATOR,),
    "can_audit": (ADMINISTRATOR,),
}

# Maximum length of the n-grams used as join keys between product and manufacturer names.
ANCHOR_LENGTH = 6


def catalog(store: Store, manufacturer_id: int | None = None) -> DataFrame:
    """Return products with their lookup ids resolved to names, optionally for one manufacturer.

    A product with a null or unknown category, manufacturer or supplier id is kept with a null name.
    """
    products = store.products
    if manufacturer_id is not None:
        products = products.filter(col("manufacturer_id") == manufacturer_id)
    return (
        products.join(store.categories, "category_id", "left")
        .join(store.manufacturers, "manufacturer_id", "left")
        .join(store.suppliers, "supplier_id", "left")
        .select(
            "article",
            "product_name",
            "category_name",
            "manufacturer_name",
            "supplier_name",
            "price",
            "discount",
            "stock",
            "description",
            "photo",
            "warranty_months",
        )
    )


def search_products(products: DataFrame, text: str) -> DataFrame:
    """Highlight the first case-insensitive, literal match of `text` in each product name.

    Adds is_match, match_start, match_end (0-based, end exclusive) and marked_name without
    filtering any rows. The search text is stripped first, and blank text matches nothing.
    """
    search_term = search_key(lit(text))
    name = col("product_name")
    start = col("match_start")
    end = col("match_end")
    match_position = when(
        search_term != "", position(search_term, lower(name))
    ).otherwise(0)
    highlighted_name = concat(
        left(name, start),
        lit(HIGHLIGHT_OPEN_TAG),
        substr(name, start + 1, end - start),
        lit(HIGHLIGHT_CLOSE_TAG),
        substr(name, end + 1),
    )
    return (
        products.withColumn("_found_at", match_position.cast("long"))
        .withColumn("is_match", is_true(col("_found_at") > 0))
        .withColumn("match_start", when(col("is_match"), col("_found_at") - 1))
        .withColumn("match_end", start + F.length(search_term))
        .withColumn(
            "marked_name", when(col("is_match"), highlighted_name).otherwise(name)
        )
        .drop("_found_at")
    )


def catalog_flags(
    products: DataFrame,
    photo_files: DataFrame,
    threshold: int = DEEP_DISCOUNT_THRESHOLD,
) -> DataFrame:
    """Add the deep_discount and photo_missing flags.

    A discount is deep if it exceeds `threshold` percent. A photo is missing if no file matches
    its stripped name.
    """
    file_names = photo_files.select(col("photo").alias("_file")).dropna().distinct()
    joined = skew_join(
        products.withColumn("_file", strip_whitespace("photo")),
        file_names.withColumn("_listed", lit(True)),
        ["_file"],
        "left",
    )
    return joined.select(
        *products.columns,
        is_true(col("discount") > threshold).alias("deep_discount"),
        isnull("_listed").alias("photo_missing"),
    )


def catalog_browse(
    store: Store, manufacturer_id: int | None = None, text: str = ""
) -> DataFrame:
    """Build the manager's catalog view, with filtering, lookups, flags and search in one plan."""
    flagged = catalog_flags(catalog(store, manufacturer_id), store.photo_files)
    output_columns = [
        name for name in flagged.columns if name not in ("description", "photo")
    ]
    return search_products(flagged, text).select(*output_columns, "is_match")


def dimension_values(store: Store) -> DataFrame:
    """Return all categories, manufacturers and suppliers, used or not, as (dimension, id, name)."""
    lookups = {
        "category": store.categories,
        "manufacturer": store.manufacturers,
        "supplier": store.suppliers,
    }
    dimension_dfs = (
        df.select(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").alias("id"),
            col(f"{dimension}_name").alias("name"),
        )
        for dimension, df in lookups.items()
    )
    return union_all(dimension_dfs)


def user_entitlements(store: Store) -> DataFrame:
    """Return each user's role and permission flags.

    Users without a known role have no access and are excluded.
    """
    permission_flags = (
        (lit(True) if roles is None else is_true(col("role_name").isin(*roles))).alias(
            name
        )
        for name, roles in PERMISSIONS.items()
    )
    users = store.users.join(store.roles, "role_id")
    return users.select("user_id", "login", "full_name", "role_name", *permission_flags)


def unused_photo_files(store: Store) -> DataFrame:
    """Return the latest record for each photo file that no product references."""
    referenced_photos = store.products.select(
        strip_whitespace("photo").alias("photo")
    ).distinct()
    return (
        store.photo_files.groupBy("photo")
        .agg(F.max(struct("modified_at", "size_bytes")).alias("latest"))
        .join(referenced_photos, "photo", "left_anti")
        .select("photo", "latest.size_bytes", "latest.modified_at")
    )


def photo_states(products: DataFrame, files: DataFrame) -> DataFrame:
    """Return the state of each photo in `products` or `files`, which must be deduplicated.

    The first matching state applies: missing (no file), unused (no product), empty (0 bytes), ok.
    """
    usage = (
        products.groupBy(strip_whitespace("photo").alias("photo"))
        .count()
        .filter(col("photo") != "")
    )
    state = (
        when(isnull("size_bytes"), "missing")
        .when(isnull("count"), "unused")
        .when(col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return files.join(usage, "photo", "full").select(
        "photo",
        "size_bytes",
        zeroifnull("count").alias("product_count"),
        state.alias("state"),
    )


def manufacturer_name_search(store: Store) -> DataFrame:
    """Find manufacturers mentioned in product names and flag whether each is the product's own.

    Product names are split into character n-grams and joined to manufacturer name prefixes. Only
    those candidates are checked for a full match, which avoids a cross join of products and
    manufacturers.
    """
    terms = store.manufacturers.select(
        col("manufacturer_id").alias("mentioned_id"),
        search_key("manufacturer_name").alias("wanted"),
    ).filter(col("wanted") != "")
    terms = terms.withColumn("anchor", left("wanted", lit(ANCHOR_LENGTH)))
    lengths = [
        length for (length,) in terms.select(F.length("anchor")).distinct().collect()
    ]

    patterns = (
        lit(f"(?s)(?=(.{{{length}}})).") for length in lengths or [ANCHOR_LENGTH]
    )
    ngrams = concat(*(regexp_extract_all("name", pattern) for pattern in patterns))
    product_ngrams = (
        store.products.filter(isnotnull("article"))
        .select("article", "manufacturer_id", lower("product_name").alias("name"))
        .withColumn("anchor", explode(array_distinct(ngrams)))
    )
    return (
        product_ngrams.join(terms, "anchor")
        .filter(col("name").contains(col("wanted")))
        .select(
            "article",
            "mentioned_id",
            (position("wanted", "name") - 1).cast("long").alias("match_start"),
            col("mentioned_id").eqNullSafe(col("manufacturer_id")).alias("is_own"),
        )
    )
