"""Configurable settings: company-specific names, periods, tolerances and thresholds."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.end}"
            )

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    @property
    def label(self) -> str:
        return f"{self.start}_{self.end}"

    def holds(self, column_name: str) -> Column:
        """Check whether a date or timestamp column falls within the period. Supports predicate pushdown."""
        value = col(column_name)
        return (value >= self.start) & (value < self.end + timedelta(days=1))


@dataclass(frozen=True)
class Company:
    """Company-specific names and codes used in the source data. The defaults are fictional examples."""

    home_perimeter: str = "ru"
    foreign_perimeter: str = "global"
    base_currency: str = "RUB"
    site_template: str = "https://{perimeter}.example.com/"
    home_countries: tuple[str, ...] = ("Veldora", "Karsia")
    home_suppliers: tuple[str, ...] = ("HMA", "HMB", "HMC")
    direct_suppliers: tuple[str, ...] = ("DIR", "DRX")
    # Supplier code used when one perimeter buys from the other.
    cross_supplier: str = "XPG"
    # The first three characters of a brand identify its business unit.
    brands: tuple[str, ...] = (
        "B2A Ru",
        "B2A Int",
        "B2C Ru",
        "B2C Int",
        "CTM Ru",
        "CTM Int",
    )
    white_label: str = "whitelabel"
    white_label_parent: str = "B2C Ru"
    # In order of precedence, as a campaign name may mention several sites.
    metasearch_sites: tuple[str, ...] = (
        "mq",
        "zolvia",
        "quentra",
        "brivako",
        "yundo",
        "kelmak",
    )
    modification_teams: tuple[str, ...] = ("additional", "extra", "modi")
    reconciliation_mailboxes: tuple[str, ...] = (
        "recon@example.com",
        "recon@example.org",
    )
    reconciliation_subjects: tuple[str, ...] = ("reconciliation", "сверка")
    no_dispute_phrases: tuple[str, ...] = (
        "no dispute",
        "not dispute",
        "unable to dispute",
        "no chargeback",
        "без диспут",
        "нельзя оспор",
    )

    @property
    def perimeters(self) -> tuple[str, str]:
        return self.home_perimeter, self.foreign_perimeter

    def site(self, perimeter: str) -> str:
        """Return the base URL of a perimeter's ticket system."""
        return self.site_template.format(perimeter=perimeter)


@dataclass(frozen=True)
class Tolerances:
    """Allowed differences between converted amounts before a rule fires, as fractions with up to four decimals."""

    refund_excess: Decimal = Decimal("0.05")
    with_margin: Decimal = Decimal("0.10")
    without_margin: Decimal = Decimal("0.05")


@dataclass(frozen=True)
class Thresholds:
    """USD loss thresholds at or beyond which a ticket is always reviewed."""

    high: int | Decimal = 500
    low: int | Decimal = -50

    def tier(self, losses_column: str = "losses") -> Column:
        """Return 1 for a loss at or above `high`, 2 for a loss at or below `low`, and null otherwise."""
        value = col(losses_column)
        return when(value >= self.high, 1).when(value <= self.low, 2)

    def beyond(self, losses_column: str = "losses") -> Column:
        return self.tier(losses_column).isNotNull()


@dataclass(frozen=True)
class RecoveryPolicy:
    """Settings for estimating how much of a loss will be recovered from the responsible party."""

    fallback_rate: Decimal = Decimal("0.65")
    # A party's own recovery rate is used only above this dispute count and below this margin of error.
    min_disputes: int = 30
    max_margin: float = 0.1
    z_score: float = 1.96
    # An undisputed loss stays recoverable for this many days after the stay or the payout.
    grace_days: int = 14


# Characters trimmed from user-entered text. Spark's built-in `trim` strips spaces only.
WHITE_SPACE = " \t\r\n"
# Ticket categories that involve payouts.
AUDITED_CATEGORIES = ("Incident", "Complaint")
# Payment types that issue promo codes or points instead of money.
LOYALTY_TYPES = ("Loyalty compensation - promo", "Loyalty compensations - points")
# Ticket sources that attribute the fault to an external party.
EXTERNAL_SOURCES = ("TPP", "Hotel service", "Metasearch")
# Customer-side ticket sources.
CUSTOMER_SOURCES = ("Client", "Partner", "Guest")

# Default job parameters. No job depends on the system clock.
DEFAULT_PERIOD = Period(date(2025, 1, 1), date(2026, 12, 31))
DEFAULT_REVIEWER = 7001
COMPANY_PAID_CONTRACTS = (901, 902, 903, 904)
