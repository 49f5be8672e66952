from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import collect_rows
from tillworks.functions.audit_text import parse_detail_line, format_value
from tillworks.functions.dates import (
    format_month_index,
    month_index,
    parse_date,
    truncate_to_second,
)
from tillworks.functions.money import rounded_ratio, spend_segment
from tillworks.functions.text import WHITESPACE, normalize_name, strip_whitespace


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "",
        "2025",
        "2025-3-5",
        "2025-02-29",
        " 2025-03-05",
        "2025-03-05\n",
        None,
    ]
    invalid_dates += ["2025-03-05T10:00", "0000-01-01", "２０２５-03-05"]
    assert evaluate(spark, parse_date("value"), invalid_dates) == [None] * len(
        invalid_dates
    )
    assert evaluate(spark, parse_date("value"), ["2024-02-29"]) == [date(2024, 2, 29)]


def test_month_index_round_trips(spark):
    dates = [date(1, 1, 1), date(2024, 12, 31), date(2025, 1, 1), date(9999, 12, 31)]
    labels = evaluate(spark, format_month_index(month_index("value")), dates, "date")
    assert labels == ["0001-01", "2024-12", "2025-01", "9999-12"]


def test_truncation_does_not_shift_timestamp_in_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 59, 999_999)
    truncated = evaluate(
        spark, truncate_to_second("value"), [dst_gap_time], "timestamp_ntz"
    )
    assert truncated == [datetime(2025, 3, 9, 2, 30, 59)]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(-(10**22), 10**22), st.integers(-(10**12), 10**12)))
)
def test_ratios_are_rounded_once_half_away_from_zero(spark, generated_cases):
    # The last fixed case is 0.00499999975, which division at scale 6 would round up to 0.005.
    cases = [
        *generated_cases,
        (1, 2),
        (-1, 2),
        (1, -2),
        (5, 0),
        (10_000_000, 20_000_001),
    ]

    def compute_expected(kopecks, divisor):
        if divisor == 0:
            return None
        quotient = Fraction(kopecks, divisor)
        return (
            Decimal(int(abs(quotient) + Fraction(1, 2)) * (1 if quotient > 0 else -1))
            / 100
        )

    df = spark.createDataFrame(
        [(Decimal(kopecks) / 100, divisor) for kopecks, divisor in cases],
        "n decimal(38,2), d long",
    )
    assert collect_rows(df, rounded_ratio("n", "d")) == [
        (compute_expected(*case),) for case in cases
    ]


def test_spend_segment_boundaries(spark):
    revenues = map(
        Decimal, ["-5", "9999.99", "10000", "50000", "50000.01", "150000", "150000.01"]
    )
    segments = evaluate(spark, spend_segment("value"), revenues, "decimal(38,2)")
    assert segments == [
        "Эконом",
        "Эконом",
        "Стандарт",
        "Стандарт",
        "Премиум",
        "Премиум",
        "VIP",
    ]


def test_all_unicode_whitespace_is_stripped_and_collapsed(spark):
    text = f"{WHITESPACE}Два{WHITESPACE}Слова{WHITESPACE}"
    assert evaluate(spark, strip_whitespace("value"), [text, WHITESPACE]) == [
        text.strip(),
        "",
    ]
    assert evaluate(spark, normalize_name("value"), [text]) == ["два слова"]


def test_prices_use_audit_log_format(spark):
    prices = [
        *map(Decimal, ["100", "10.5", "9.99", "0", "0.01", "-1", "10000000"]),
        None,
    ]
    formatted = evaluate(spark, format_value("price", "value"), prices, "decimal(18,2)")
    assert formatted == [
        "100.0",
        "10.5",
        "9.99",
        "0.0",
        "0.01",
        "-1.0",
        "10000000.0",
        "None",
    ]


def test_parse_detail_line_splits_on_first_arrow(spark):
    detail_lines = [
        "Название: a → b → c: d",
        "Скидка:  → ",
        "Цена: → 5",
        "Вес: 1 → 2",
        "Цена",
    ]
    parsed = evaluate(spark, parse_detail_line(col("value")), detail_lines)
    assert parsed == [
        ("product_name", "a", "b → c: d"),
        ("discount", "", ""),
        None,
        None,
        None,
    ]
