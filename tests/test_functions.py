"""Test money, text, date and bucket expressions against exact Python arithmetic and manually computed values."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, signum

from lossbook import Company, Period, sheets
from lossbook.labels import contains_any, problem_source
from lossbook.ledger import LedgerProfile, LedgerRun
from lossbook.money import UNROUNDED_TYPE, divide, compare_products
from lossbook.tables import ID, MONEY, RATE, TEXT, schema_of
from lossbook.thresholds import LossBuckets
from tests.building import make_dataframe, make_sheet, collect_sorted_tuples

_FAST_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, data_type, values, expression) -> list:
    df = make_dataframe(
        spark,
        schema_of(place=ID, value=data_type),
        [dict(place=n, value=v) for n, v in enumerate(values)],
    )
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


@pytest.mark.parametrize("scale", [0, 2, 6])
@_FAST_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**22), 10**22), st.integers(1, 10**11)),
        min_size=30,
        max_size=30,
    )
)
def test_divide_rounds_the_exact_quotient(spark, scale, pairs):
    rows = [
        dict(amount=Decimal(a).scaleb(-10), rate=Decimal(b).scaleb(-8))
        for a, b in pairs
    ]
    quotients_df = make_dataframe(
        spark, schema_of(amount=UNROUNDED_TYPE, rate=RATE), rows
    ).select("*", divide(*map(col, rows[0]), scale))
    for amount, rate, quotient in quotients_df.collect():
        assert Fraction(quotient) == round_half_away_from_zero(
            Fraction(amount) / Fraction(rate), scale
        )


def test_divide_avoids_double_rounding(spark):
    amounts = ["0.0049999999", "0.005", "-0.005", "-0.0049999999", None]
    assert evaluate(
        spark, UNROUNDED_TYPE, amounts, divide(col("value"), lit(1)) * 100
    ) == [0, 1, -1, 0, None]
    assert evaluate(spark, RATE, [0, None], divide(lit(1), col("value"))) == [
        None,
        None,
    ]


@pytest.mark.parametrize(
    "units", [123, 723451234567891, -(10**23) - 1, 10**36 + 10**13 - 1]
)
def test_compare_products_is_exact_at_any_magnitude(spark, units):
    rows = [
        dict(a=units * 21, b=units * 3, c=units * 20, d=units * 3 + offset)
        for offset in (0, 1, -1)
    ]
    rows = [{name: f"{value}e-10" for name, value in row.items()} for row in rows]
    a, b, c, d = map(col, "abcd")
    signs = [
        signum(compare_products([a, b], [c, d], Decimal("1.05"))) * signum(c),
        signum(compare_products([b], [d], 1)),
    ]
    amounts_df = make_dataframe(
        spark, schema_of(**dict.fromkeys("abcd", UNROUNDED_TYPE)), rows
    )
    assert list(map(tuple, amounts_df.select(*signs).collect())) == [
        (0, 0),
        (-1, -1),
        (1, 1),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_compare_products_sign_matches_exact_arithmetic(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(5)
    cases = [(0, 0, 0, 0), (0, 7, 1, 1), (1, 1, 0, 7), (10**38 - 1,) * 4]
    for _ in range(400):
        x, y = (
            rng.choice((1, -1)) * rng.randrange(10 ** rng.randrange(1, 36))
            for _ in range(2)
        )
        # Start from a tie and perturb one factor by anything from the last decimal place to far more than its value.
        cases.append(
            (21 * x, y, 20 * y, x + rng.choice((0, 1, -1)) * 10 ** rng.randrange(36))
        )
    rows = [
        {name: f"{unscaled}e-10" for name, unscaled in zip("abcd", case)}
        for case in cases
    ] + [dict(a=1, b=1, c=1)]
    a, b, c, d = map(col, "abcd")
    amounts_df = make_dataframe(
        spark, schema_of(**dict.fromkeys("abcd", UNROUNDED_TYPE)), rows
    )
    signs = [
        row[0]
        for row in amounts_df.select(
            signum(compare_products([a, b], [c, d], Decimal("1.05")))
        ).collect()
    ]
    differences = [20 * a * b - 21 * c * d for a, b, c, d in cases]
    assert signs == [(diff > 0) - (diff < 0) for diff in differences] + [None]


def test_contains_any_matches_case_insensitively_in_long_text(spark):
    texts = ["x" * 50_000 + "НЕЛЬЗЯ ОСПОРить", "CanNOT DISPUTE", "not  dispute", None]
    has_phrase = contains_any("value", ["нельзя оспор", "not dispute"])
    assert evaluate(spark, TEXT, texts, has_phrase) == [True, True, False, False]


def test_numbers_and_dates_are_parsed_strictly(spark):
    def parse_column(column: str, cells: list[str]) -> list:
        raw_df = make_dataframe(
            spark,
            "review_files",
            make_sheet("daily", "a.csv", [column], *([cell] for cell in cells)),
        )
        return [
            row[1]
            for row in collect_sorted_tuples(
                sheets.parse_rows(raw_df, Company()), "row_no", column
            )
        ]

    numbers = ["007", "9" * 18, "9" * 19, "\t12 \r\n", "１２", "-1", ""]
    assert parse_column("ticket_id", numbers) == [
        7,
        10**18 - 1,
        None,
        12,
        None,
        None,
        None,
    ]
    dates = ["2024-02-29 10:00", "2025-02-29", "2025-2-3", "0000-01-01"]
    assert parse_column("state_date", dates) == ["2024-02-29", None, None, None]


def test_lookback_preserves_day_or_clamps_to_month_end():
    def get_lookback_start(day: date, months: int) -> date:
        return LedgerRun(
            Period(day, day), day, Company(), LedgerProfile(lookback_months=months)
        ).days.start

    assert get_lookback_start(date(2025, 1, 1), 24) == date(2023, 1, 1)
    assert get_lookback_start(date(2025, 12, 31), 10) == date(2025, 2, 28)
    assert get_lookback_start(date(2025, 12, 15), 0) == date(2025, 12, 15)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2025, 2, 1), date(2025, 1, 1))


def test_zero_loss_has_dedicated_bucket(spark):
    losses = ["-1000.01", -1000, "-0.01", 0, "0.01", 100, 5000]
    assert evaluate(spark, MONEY, losses, LossBuckets().number("value")) == [
        1,
        2,
        5,
        6,
        7,
        8,
        19,
    ]
    coarse_buckets = LossBuckets(edges=(-1000, 0, 100), include_lower_edge=False)
    assert evaluate(spark, MONEY, losses, coarse_buckets.number("value")) == [
        1,
        1,
        2,
        3,
        4,
        4,
        5,
    ]
    with pytest.raises(ValueError, match="include 0"):
        LossBuckets(edges=(100, 200))


def test_problem_source_maps_complaints_to_responsible_party(spark):
    service = "Service complaint"
    helpdesk = "Client service (phone/mail/chat)"
    third_parties = "3rd parties (tpp, hotel, etc)"
    cases = [
        (
            service,
            "Request",
            "Client processes",
            "No response",
            "B2C",
            "Guest (Complaint)",
        ),
        (
            service,
            "Request",
            "Client processes",
            "No response",
            None,
            "Partner (Complaint)",
        ),
        (
            service,
            "Request",
            third_parties,
            "Long resolution (TPP/hotel)",
            "CTM",
            "Partner (Complaint)",
        ),
        (
            service,
            "Incident",
            third_parties,
            "Long resolution (TPP/hotel)",
            "B2C",
            "TPP (Complaint)",
        ),
        (
            service,
            "Incident",
            "Client processes",
            "Not enough compensation",
            "B2C",
            "TPP (Complaint)",
        ),
        (
            service,
            "Incident",
            "OPS Support",
            "Delay in refund",
            "B2A",
            "Workflow (Complaint)",
        ),
        (service, helpdesk, "OPS Support", "Delay in refund", "B2A", "OPS Support"),
        (
            service,
            helpdesk,
            "OPS Support",
            "Check-in instructions missed",
            "B2A",
            "Workflow (Complaint)",
        ),
        ("Product complaint", None, None, "Guest mistake", "CTM", "Guest (Complaint)"),
        (
            "Product complaint",
            "Any",
            "Any",
            "Process problem",
            "B2C",
            "Product (Complaint)",
        ),
        (
            "Product complaint",
            None,
            "Any",
            "Review problem",
            None,
            "Supply (Complaint)",
        ),
        ("Product complaint", None, "Any", "Unlisted", "B2C", "Any"),
    ]
    columns = "ticket_type subtype source cause brand_unit expected category".split()
    rows = [dict(zip(columns, (*case, "Complaint"))) for case in cases]
    rows += [dict(row, category="Incident", expected=row["source"]) for row in rows]
    tickets_df = make_dataframe(spark, schema_of(**dict.fromkeys(columns, TEXT)), rows)
    assert (
        tickets_df.filter(~problem_source().eqNullSafe(col("expected"))).collect() == []
    )
