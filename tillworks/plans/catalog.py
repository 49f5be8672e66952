"""Jobs that browse, search, export and audit the catalog."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.product_rules import DEEP_DISCOUNT_THRESHOLD
from tillworks.operators import catalog as listing
from tillworks.operators import duplicates
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.photos import scan_photo_folder
from tillworks.sources.schema import PHOTO_FILES, PRODUCTS
from tillworks.sources.scratch import resolve_output_folder
from tillworks.sources.store import Store, publish_store

# A manufacturer id, 'first' for the lowest id, or None for all products.
ManufacturerChoice = int | Literal["first"] | None


def catalog(spark: SparkSession, store_dir: str) -> DataFrame:
    """List every product with its category, manufacturer and supplier names."""
    return listing.catalog(Store.open(spark, store_dir))


def catalog_by_manufacturer(
    spark: SparkSession, store_dir: str, manufacturer: ManufacturerChoice = "first"
) -> DataFrame:
    """List one manufacturer's products with all catalog columns."""
    store = Store.open(spark, store_dir)
    return listing.catalog(store, _resolve_manufacturer_id(store, manufacturer))


def catalog_browse(
    spark: SparkSession,
    store_dir: str,
    manufacturer: ManufacturerChoice = "first",
    text: str = "",
) -> DataFrame:
    """Return the manager view of a manufacturer's products, with flags and search matches."""
    store = Store.open(spark, store_dir)
    return listing.catalog_browse(
        store, _resolve_manufacturer_id(store, manufacturer), text
    )


def search_products(
    spark: SparkSession,
    store_dir: str,
    text: str = "",
    only_matches: bool = False,
) -> DataFrame:
    """Search all product names for `text` and mark the first match in each."""
    products = Store.open(spark, store_dir).products.select("article", "product_name")
    results = listing.search_products(products, text)
    return results.filter("is_match") if only_matches else results


def catalog_flags(
    spark: SparkSession,
    store_dir: str,
    deep: int = DEEP_DISCOUNT_THRESHOLD,
    photo_dir: str | None = None,
) -> DataFrame:
    """Flag every product that has a deep discount or no photo file.

    Photo files are listed from `photo_dir` if given, otherwise from the `photo_files` table.
    """
    store = Store.open(spark, store_dir)
    files = scan_photo_folder(spark, photo_dir) if photo_dir else store.photo_files
    return listing.catalog_flags(
        store.products.select("article", "discount", "photo"), files, deep
    )


def photo_folder_audit(
    spark: SparkSession,
    store_dir: str,
    photo_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Scan the photo folder, by default `<store_dir>/photos`, for missing, empty and unused files.

    Publishes the store to `output_dir` with the scan results as its `photo_files` table.
    """
    updated_tables = {
        PHOTO_FILES.name: scan_photo_folder(spark, photo_dir or f"{store_dir}/photos")
    }
    base_store = Store.open(spark, store_dir).without(PHOTO_FILES)
    published_store = publish_store(
        resolve_output_folder(spark, output_dir, "photo_scan"),
        base_store,
        updated_tables,
    )
    return listing.photo_states(published_store.products, published_store.photo_files)


def dimension_values(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the categories, manufacturers and suppliers available in filters and forms."""
    return listing.dimension_values(Store.open(spark, store_dir))


def user_entitlements(spark: SparkSession, store_dir: str) -> DataFrame:
    """List each user's role-based permissions for an access review."""
    return listing.user_entitlements(Store.open(spark, store_dir))


def catalog_csv_round_trip(
    spark: SparkSession, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog to `products.csv`, and return the rows read back from it."""
    path = f"{resolve_output_folder(spark, output_dir, 'catalog')}/{PRODUCTS.name}.csv"
    write_csv(Store.open(spark, store_dir).products, path)
    return read_csv(spark, path, PRODUCTS.schema())


def unused_photo_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """List photo files that no product references, without deleting them."""
    return listing.unused_photo_files(Store.open(spark, store_dir))


def manufacturer_name_search(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find manufacturer names in each product name to detect misclassified products."""
    return listing.manufacturer_name_search(Store.open(spark, store_dir))


def similar_product_names(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find likely duplicates: products whose names are within an edit distance of two."""
    return duplicates.similar_product_names(Store.open(spark, store_dir))


def duplicate_product_groups(spark: SparkSession, store_dir: str) -> DataFrame:
    """Group products that are connected by shared names or photos."""
    return duplicates.duplicate_product_groups(Store.open(spark, store_dir))


def _resolve_manufacturer_id(
    store: Store, manufacturer: ManufacturerChoice
) -> int | None:
    if manufacturer == "first":
        return store.manufacturers.agg(F.min("manufacturer_id")).first()[0]
    return manufacturer
