from decimal import Decimal

from tests.stores import change, order, product, make_small_tables
from tests.support import assert_same_rows, collect_rows
from tillworks.operators import quality
from tillworks.sources.schema import CORE_TABLES, OPTIONAL_TABLES, TEXT


def test_valid_store_has_no_range_or_key_violations(small):
    assert quality.range_violations(small).isEmpty()
    assert quality.key_violations(small).isEmpty()


def test_range_bounds_are_inclusive_and_redelivered_changes_are_deduplicated(store_of):
    store = store_of(
        products=[
            product(
                "edge", price="10000000", stock=0, discount=100, warranty_months=120
            ),
            *[product(None, price="-0.01")] * 2,
        ],
        product_changes=[change(8, "draft", "A", discount=101, stock=100_001)] * 2,
    )
    assert_same_rows(
        collect_rows(quality.range_violations(store)),
        [
            *[("products", None, "price", "below_min", Decimal("-0.01"))] * 2,
            ("product_changes", "8", "discount", "above_max", 101),
            ("product_changes", "8", "stock", "above_max", 100_001),
        ],
    )


def test_key_and_required_columns_are_validated_for_every_table(store_of):
    tables, expected = {}, []
    for table in CORE_TABLES + OPTIONAL_TABLES:
        key = "1" if table.columns[table.key] == TEXT else 1
        tables[table.name] = [(key,), (key,), (None,)]
        expected += [(table.name, "1", table.key, "duplicate")] * 2
        expected += [(table.name, None, table.key, "not_null")]
        for row_key in ("1", "1", None):
            expected += [
                (table.name, row_key, name, "not_null") for name in table.required
            ]
    assert_same_rows(collect_rows(quality.key_violations(store_of(**tables))), expected)


def test_uniqueness_check_is_case_and_whitespace_sensitive(store_of):
    store = store_of(
        store_users=[
            (1, "Анна", "anna"),
            (2, "Анна", "Anna"),
            (3, "", ""),
            (4, "", ""),
        ],
        statuses=[(1, "Новый"), (2, "Новый"), (3, "Новый ")],
    )
    assert sorted(
        collect_rows(quality.key_violations(store), "column_name", "row_key")
    ) == [
        ("login", "3"),
        ("login", "4"),
        ("status_name", "1"),
        ("status_name", "2"),
    ]


def test_orphans_are_non_null_foreign_keys_without_parent(small):
    assert sorted(collect_rows(quality.orphan_references(small))) == [
        ("order_items", "10", "article", "foreign_key", "ZZ"),
        ("products", "A6", "supplier_id", "foreign_key", "9"),
    ]


def test_pickup_point_references_are_validated_when_table_exists(store_of):
    tables = make_small_tables() | {"pickup_points": [(1, "ул. Вымышленная, 1")]}
    tables["store_orders"] += [order("P1", point_id=1), order("P2", point_id=2)]
    orphans_df = quality.orphan_references(store_of(**tables)).filter(
        "column_name = 'point_id'"
    )
    assert collect_rows(orphans_df, "row_key", "value") == [("P2", "2")]
