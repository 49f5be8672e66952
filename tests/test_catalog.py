import pytest

from tests.stores import NO_BREAK_SPACE, NOON, product
from tests.support import collect_rows
from tillworks.operators import catalog
from tillworks.sources.photos import scan_photo_folder


def articles(df):
    return sorted(article for (article,) in collect_rows(df, "article"))


def test_catalog_keeps_products_with_null_or_unmatched_foreign_keys(small):
    supplier_by_article = dict(
        collect_rows(catalog.catalog(small), "article", "supplier_name")
    )
    assert supplier_by_article == {
        "A1": "Север",
        "A2": None,
        "A3": "Юг",
        "A4": "Юг",
        "A5": None,
        "A6": None,
    }


def test_catalog_filters_by_manufacturer(small):
    assert articles(catalog.catalog(small, manufacturer_id=1)) == ["A1", "A3", "A6"]


def test_browse_without_manufacturer_returns_all_products(small):
    result = catalog.catalog_browse(small, None, "мышь")
    assert result.count() == 6 and articles(result.filter("is_match")) == ["A3"]


def test_search_highlights_first_match_and_preserves_case(small):
    matches = catalog.search_products(small.products, "\tНОУТ ").filter("is_match")
    assert sorted(collect_rows(matches, "match_start", "match_end", "marked_name")) == [
        (0, 4, f"{catalog.HIGHLIGHT_OPEN_TAG}Ноут</span>бук Про"),
        (5, 9, f"Мини-{catalog.HIGHLIGHT_OPEN_TAG}ноут</span>бук"),
    ]


@pytest.mark.parametrize("text", ["%", "_", ".*", "", f" {NO_BREAK_SPACE}"])
def test_wildcards_and_blank_queries_match_nothing(small, text):
    result = catalog.search_products(small.products, text)
    assert collect_rows(result, "is_match", "match_start") == [(False, None)] * 6
    assert result.filter("marked_name <> product_name").isEmpty()


def test_search_offsets_count_code_points(store_of):
    store = store_of(products=[product("A", "🔥🔥 100% хлопок")])
    result = catalog.search_products(store.products, "0% Х")
    assert collect_rows(result, "match_start", "match_end") == [(5, 9)]


def test_flags_deep_discounts_and_missing_photos(small):
    flagged = catalog.catalog_flags(small.products, small.photo_files)
    assert articles(flagged.filter("deep_discount")) == ["A1", "A5"]
    assert articles(flagged.filter("NOT photo_missing")) == ["A1"]


def test_photo_folder_scan_can_replace_photo_table(spark, small, tmp_path):
    for name in ("a2.png", "лишнее фото.png"):
        (tmp_path / name).write_bytes(b"not a real image")
    store = small.with_tables(photo_files=scan_photo_folder(spark, str(tmp_path)))
    assert articles(catalog.catalog_browse(store).filter("NOT photo_missing")) == ["A2"]
    unused = catalog.unused_photo_files(store)
    assert collect_rows(unused, "photo", "size_bytes") == [("лишнее фото.png", 16)]


def test_unused_photo_files_returns_latest_record_per_file(store_of):
    later = NOON.replace(hour=13)
    store = store_of(
        photo_files=[("x.png", 9, NOON), ("x.png", 1, later), ("x.png", 2, later)]
    )
    assert collect_rows(catalog.unused_photo_files(store)) == [("x.png", 2, later)]


def test_roles_determine_permissions(small):
    flags = [
        "can_view",
        "can_filter",
        "can_search",
        "can_order",
        "can_edit",
        "can_audit",
    ]
    assert sorted(
        collect_rows(catalog.user_entitlements(small), "user_id", *flags)
    ) == [
        (1, True, True, True, False, True, True),
        (2, True, True, True, True, False, False),
        *((client, True, True, False, False, False, False) for client in (3, 4, 5)),
    ]


def test_finds_manufacturer_at_end_of_long_product_name(store_of):
    store = store_of(
        manufacturers=[(1, "Гамма-Трейд"), (2, "Гамма-Трест")],
        products=[product("A", "🔥\n" * 20_000 + "ГАММА-ТРЕЙД", manufacturer_id=2)],
    )
    assert collect_rows(catalog.manufacturer_name_search(store)) == [
        ("A", 1, 40_000, False)
    ]
