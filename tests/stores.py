"""Store datasets for tests. All users, products and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.sources.schema import CORE_TABLES, FEED_TABLES, TABLES

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
NOON = datetime(2026, 1, 5, 12)


def write_rows(path, table_name, rows):
    """Write rows, given as dicts or as tuples of the leading columns, to one Parquet file."""
    table = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema()))
    pq.write_table(arrow_table, path, row_group_size=1000)


def write_store(store_dir, tables):
    for name, rows in (
        {table.name: [] for table in CORE_TABLES + FEED_TABLES} | tables
    ).items():
        write_rows(Path(store_dir) / f"{name}.parquet", name, rows)
    return str(store_dir)


def product(article, name="Товар", price="100", stock=10, **overrides):
    price = None if price is None else Decimal(price)
    return {
        "article": article,
        "product_name": name,
        "price": price,
        "stock": stock,
        **overrides,
    }


def order(order_id, day="2025-01-10", user_id=None, status_id=None, **overrides):
    row = {
        "order_id": order_id,
        "order_date": day,
        "user_id": user_id,
        "status_id": status_id,
    }
    return row | overrides


def lines(*items):
    """Build order lines from (order_id, article, quantity) tuples, with IDs starting at 1."""
    return [(item_id, *item) for item_id, item in enumerate(items, 1)]


def change(seq, change_type, article, user_name="Анна", action_time=NOON, **values):
    row = (
        {"article": article} if change_type == "delete" else product(article, **values)
    )
    audit_fields = {"user_name": user_name, "action_time": action_time}
    return {"seq": seq, "change_type": change_type, **row, **audit_fields}


def entry(
    log_id, article="A1", details="", time=NOON, action="Изменение", user="admin"
):
    return (log_id, action, article, "Товар", user, details, time)


def make_small_tables():
    """Return store tables small enough to verify every report by hand."""
    return {
        "store_roles": [(1, "Администратор"), (2, "Менеджер"), (3, "Клиент")],
        "categories": [(1, "Ноутбуки"), (2, "Аксессуары")],
        "manufacturers": [(1, "Альфа"), (2, "Бета")],
        "suppliers": [(1, "Север"), (2, "Юг")],
        "statuses": [(1, "Новый"), (2, "Завершён"), (3, "Отменён")],
        "photo_files": [("a1.png", 10, NOON)],
        "store_users": [
            (1, "Анна", "anna", 1),
            (2, "Борис", "boris", 2),
            (3, "Вера", "vera", 3),
            (4, "Вера", "vera2", 3),
            (5, "Глеб", "gleb", 3),
            (6, "Дина", "dina", None),
        ],
        "products": [
            ("A1", "Ноутбук Про", 1, 1, 1, Decimal("50000"), 20, 4, None, "a1.png", 24),
            (
                "A2",
                "Мини-ноутбук",
                1,
                2,
                None,
                Decimal("10000"),
                10,
                5,
                None,
                "a2.png",
                12,
            ),
            ("A3", "Мышь", 2, 1, 2, Decimal("100"), 15, 0, None, None, 6),
            ("A4", "Кабель", 2, 2, 2, Decimal("0.01"), None, 100, None, None, 0),
            ("A5", "Чехол", None, None, None, Decimal("500"), 50, 2, None, None, None),
            ("A6", "Коврик", 2, 1, 9, Decimal("250"), 0, 3, None, None, 120),
        ],
        "store_orders": [
            order("O1", "2025-01-10", 1, 2),
            order("O2", "2025-01-20", 2, 2),
            order("O3", "2025-03-30", 3, 2),
            order("O4", "2025-03-31", 3, 2),
            order("O5", "2025-04-15", 3, 1),
            order("O6", "2025-05-05", 3, 1),
            order("O7", "2025-04-20", 4, 1),
            order("O8", "2025-04-21", 4, 1),
            order("O9", "2025-04-25", 5, None),
        ],
        "order_items": lines(
            ("O1", "A1", 3),
            ("O1", "A4", 1),
            ("O2", "A1", 1),
            ("O3", "A3", 10),
            ("O4", "A3", 20),
            ("O5", "A3", 10),
            ("O5", "A3", 20),
            ("O6", "A3", 40),
            ("O7", "A3", 1),
            ("O7", "ZZ", 7),
            ("O9", "A2", 15),
        ),
    }


NAMES = [
    "Ноутбук Альфа 15",
    "НОУТБУК альфа-ноут",
    f" сумка{NO_BREAK_SPACE}для Ноутбука Бета ",
    '🔥 Кабель "Альфа Плюс", 2 м',
    "Переходник 3,5 → 6,3",
    "Мышь 100% Ям",
    "Мышь",
    "",
]
PRICES = [
    "0",
    "-1",
    "0.01",
    "9.99",
    "10.5",
    "100",
    "100",
    "250",
    "3333.33",
    "10000",
    "10000000",
]
BAD_DATES = [
    "",
    "2025",
    "2025-3-5",
    "2025-02-30",
    " 2025-03-05",
    "2025-12-05\n",
    "05.12.2025",
]
BAD_DATES += ["2025-12-5 ", "2025-12-05 10:00", "0000-01-01", "скоро"]
BOUNDARY_DATES = [
    "2024-01-01",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-03-31",
    "2025-04-01",
]
BOUNDARY_DATES += [
    "2025-07-03",
    "2025-07-04",
    "2025-11-30",
    "2025-12-01",
    "2025-12-02",
    "2025-12-31",
]
BOUNDARY_DATES += ["2023-12-31", "2026-01-01"]
DETAIL_LINES = [
    "Цена: 100.0 → 120.5",
    "Цена: 200.0 → 241.0",
    "Цена: 9.99 → 10.5",
    "Цена: 250.0 → 100.0",
    "Цена: 0.0 → 100.0",
    "Цена: -1.0 → 5.0",
    "Цена: 7 → None",
    "Цена: 1.234 → 2.0",
    "Цена: 3.0 → 4.0\r",
    "Цена: 29",
    "Цена: → 5.0",
    " Цена: 5.0 → 6.0",
    "Скидка: None → 5",
    "Скидка: 5 → None",
    "Скидка: 1.5 → 15",
    "Количество: -3 → ",
    "Количество: 12 → 4",
    "Гарантия: 12 → 24 → 36",
    "Название:  → Мышь",
    "Название: Переходник 3,5 → 6,3 → Мышь: новая",
    "исправлено вручную",
    "",
]


def make_edge_case_tables(seed=7):
    """Generate store tables with nulls, ties, duplicates, boundary values and skewed keys.

    The data still satisfies the tables' key constraints.
    """
    rng = random.Random(seed)
    pick = rng.choice
    articles = [f"A{n}" for n in range(40)] + ["", "a1", "Я1", "🔥"]
    unmatched_articles = [None, "ZZ", " a2\t", "a3", "GONE", "N1", "N2"]
    order_ids = [f"O{n}" for n in range(300)]

    def pick_article():
        return (
            "A0"
            if rng.random() < 0.3
            else pick(articles[:32] + articles[40:] + unmatched_articles)
        )

    def make_random_product(article):
        return product(
            article,
            pick(NAMES),
            pick([*PRICES, "10000000.01"]),
            pick([-2, 0, 3, 4, 5, 6, 40, 40, 40, 100_000, 100_001]),
            category_id=pick([1, 1, 1, 2, 3, 9, None]),
            manufacturer_id=pick([1, 1, 2, 3, 9, None]),
            supplier_id=pick([1, 1, 2, 9, None]),
            discount=pick([None, -5, 0, 0, 5, 5, 15, 15, 16, 16, 33, 100, 101]),
            description=pick([None, "", "None", 'a,"b"\r\nc\nd\\']),
            photo=pick(
                [None, "", "a.png", f"{NO_BREAK_SPACE}b.png\t", "A.PNG", "gone.png"]
            ),
            warranty_months=pick([None, 0, 12, 12, 24, 24, 120, 121]),
        )

    def make_random_order(order_id):
        order_date = date(2024, 10, 1) + timedelta(days=rng.randrange(200))
        order_date = (
            date.fromisoformat(pick(BOUNDARY_DATES))
            if rng.random() < 0.4
            else order_date
        )
        due_date = order_date + timedelta(days=pick([-1, 0, 0, 1, 2, 5, 9, 40, 800]))
        return order(
            order_id,
            pick(BAD_DATES) if rng.random() < 0.1 else order_date.isoformat(),
            pick([None, 99, 1, 1, 1, 1, 1, 1, *range(2, 25)]),
            pick([None, 9, 1, 1, 2, 2, 3]),
            delivery_date=(
                pick([None, *BAD_DATES]) if rng.random() < 0.1 else due_date.isoformat()
            ),
            point_id=pick([None, 1, 1, 1, 2, 3]),
            receive_code=pick([None, 100, 100, 101, 102]),
        )

    orders = [make_random_order(order_id) for order_id in [*order_ids, *[None] * 6]]
    items = [
        (
            pick([None, "LOST", *["O0"] * 40, *order_ids[:280]]),
            pick_article(),
            pick(range(-2, 7)),
        )
        for _ in range(900)
    ]
    for n, original in enumerate(orders[1:30] + orders[1:6]):
        orders.append(original | {"order_id": f"COPY{n}"})
        for order_id, article, quantity in list(items):
            if order_id == original["order_id"]:
                items += [
                    (f"COPY{n}", article, part)
                    for part in (quantity - 1, pick([1, 1, 2]))
                ]

    # The first two start times fall just before a year boundary and a daylight-saving gap.
    logs = []
    for time in (
        datetime(2024, 12, 31, 22),
        datetime(2025, 3, 9, 1),
        datetime(2024, 11, 20),
    ):
        for _ in range(130):
            time += timedelta(seconds=pick([0, 1, 60, 600, 1800, 1801, -900, 4000]))
            article = pick_article()
            action = pick([None, "Добавление", "Удаление", *["Изменение"] * 4])
            details = "\n".join(rng.sample(DETAIL_LINES, pick([0, 1, 2, 4]))) + pick(
                ["", "\n"]
            )
            logs.append((action, article, pick([None, *NAMES]), "admin", details, time))
            user_name = pick(
                [None, "admin", "Анна", "Анна", "Анна", "Борис", "анна", "Вера"]
            )
            user_entry_time = pick(
                [None, *(time + timedelta(seconds=s) for s in (-1, 0, 0, 5, 60, 61))]
            )
            logs.append(
                (
                    action,
                    article,
                    "Товар",
                    user_name,
                    pick([None, "", "", "заметка"]),
                    user_entry_time,
                )
            )

    changes = []
    for seq in rng.sample(range(1, 2000), 400):
        change_type = pick(
            ["insert", "insert", "update", "update", "update", "delete", "UPDATE"]
        )
        row = make_random_product(pick_article())
        if rng.random() < 0.1:
            row[pick(["product_name", "price", "stock"])] = None
        time = datetime(2026, 3, 8, 1) + timedelta(microseconds=rng.randrange(10**10))
        changes.append(change(seq, change_type, None, action_time=time) | row)
    changes += rng.sample(changes, 30)

    user_names = [
        "Анна",
        "Анна",
        "Борис",
        "Вера",
        *(f"Клиент {n % 7}" for n in range(22)),
    ]
    roles = [3, 1, 2, None, 9, *[3] * 21]
    photos = ["a.png", "a.png", "b.png", "c.png", "c.png", "c.png", " a.png", "d.png"]
    return {
        "store_roles": [
            (1, "Администратор"),
            (2, "Менеджер"),
            (3, "Клиент"),
            (4, "менеджер"),
        ],
        "statuses": [(1, "Новый"), (2, "Завершён"), (3, "Отменён"), (4, "Черновик")],
        "categories": [(1, "Ноутбуки"), (2, "Разное"), (3, "Разное"), (4, "Пусто")],
        "manufacturers": [
            (1, "Альфа"),
            (2, " АЛЬФА "),
            (3, "Альфа Плюс"),
            (4, "Ям"),
            (5, " "),
        ],
        "suppliers": [(1, 'ООО "Север", склад'), (2, "Юг"), (3, "Юг")],
        "store_users": [
            (n, *user) for n, user in enumerate(zip(user_names, user_names, roles), 1)
        ],
        "products": [
            make_random_product(article) for article in [*articles, *[None] * 6]
        ],
        "store_orders": orders,
        "order_items": [(3 * n + 5, *item) for n, item in enumerate(items)],
        "product_logs": [(2 * n + 10, *row) for n, row in enumerate(logs)],
        "product_changes": changes,
        "photo_files": [
            (name, pick([0, 5, 9]), NOON + timedelta(pick([0, 1]))) for name in photos
        ],
    }
