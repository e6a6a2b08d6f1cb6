"""Ordered, first-match audit rules, defined as data so that teams can edit them in a file and compare rule lists.

Each rule's condition is a SQL expression over the columns returned by `audit.build_ticket_markers`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from lossbook.config import Tolerances


@dataclass(frozen=True)
class Rule:
    """An audit rule that matches rows in a segment where its SQL condition is true. Null does not match.

    A matching silent rule stops evaluation without raising an alert.
    """

    code: str
    segment: str
    condition: str
    meaning: str
    silent: bool = False


class RuleList:
    """An immutable list of rules in evaluation order. Edits return a new list."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._rules = tuple(rules)
        if not self._rules or len(set(self.codes)) < len(self._rules):
            raise ValueError(
                "a rule list needs at least one rule, and each code only once"
            )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    @property
    def codes(self) -> list[str]:
        return [rule.code for rule in self]

    def without(self, *codes: str) -> "RuleList":
        unknown_codes = set(codes) - set(self.codes)
        if unknown_codes:
            raise ValueError(f"no rule has the code {', '.join(sorted(unknown_codes))}")
        return RuleList(rule for rule in self if rule.code not in codes)

    def with_rule(self, rule: Rule, before: str) -> "RuleList":
        """Return a new list with `rule` inserted directly before the rule whose code is `before`."""
        index = self.codes.index(before)
        return RuleList([*self._rules[:index], rule, *self._rules[index:]])

    def first_match(self) -> Column:
        """Return the code of the first matching rule for the row's `segment`, or null if none matches."""
        by_segment = defaultdict(list)
        for rule in self:
            by_segment[rule.segment].append(when(expr(rule.condition), rule.code))
        return coalesce(
            *(
                when(col("segment") == name, coalesce(*exprs))
                for name, exprs in by_segment.items()
            )
        )

    def meaning(self, code_col: str) -> Column:
        """Look up the description of the rule whose code is in `code_col`."""
        descriptions = create_map(
            *(lit(text) for rule in self for text in (rule.code, rule.meaning))
        )
        return try_element_at(descriptions, code_col)

    def is_alert(self, code_col: str) -> Column:
        """Return whether the rule code in `code_col` raises an alert. The result is never null."""
        code = col(code_col)
        return code.isNotNull() & ~code.isin(
            [rule.code for rule in self if rule.silent]
        )


_TERMINATED = "status = 'Terminated' AND n_payments > 0"
_PRICE_UP = "amend_buy > original_amount_buy AND NOT topup"
_PRICE_DOWN = "amend_buy < original_amount_buy AND NOT credit_received"
_TOPUP_DIFFERS = "amend_buy_base - buy_base <> topup_base"
_OWN_TOPUP = "topup AND fault = 'OWN'"
_UNCLAIMED = "paid_base > received_base AND fault NOT IN ('OWN', 'Empty') AND NOT no_dispute_note AND NOT all_disputed"


def _supplier_rule(
    code: str, condition: str, description: str, silent: bool = False
) -> Rule:
    return Rule(code, "TPP", condition, description, silent)


def _direct_rule(
    code: str, condition: str, description: str, silent: bool = False
) -> Rule:
    return Rule(code, "DIRECT", condition, description, silent)


STANDARD_RULES = RuleList(
    [
        _supplier_rule("1.1", _TERMINATED, "A withdrawn ticket still has payments"),
        _supplier_rule(
            "1.2",
            "is_mod AND NOT mod_log_ok",
            "A modification is not logged the standard way",
        ),
        _supplier_rule(
            "1.3",
            "is_mod AND NOT all_business",
            "A modification has payouts that are no business decision",
        ),
        _supplier_rule("1.4", "is_mod", "A sound modification", silent=True),
        _supplier_rule(
            "1.5",
            _UNCLAIMED,
            "Someone else is at fault, but part of the loss is not disputed",
        ),
        _supplier_rule(
            "1.6", "refund_exceeds_price", "More came back than the booking cost"
        ),
        _supplier_rule(
            "1.7",
            "cancel_residue",
            "Money is left on a booking that was cancelled for free",
        ),
        _supplier_rule(
            "1.8",
            "amend_penalty IS NOT NULL AND NOT credit_received",
            "A penalty without a credit refund",
        ),
        _supplier_rule("1.9", _PRICE_UP, "The buy price went up without a top-up"),
        _supplier_rule(
            "1.10", _PRICE_DOWN, "The buy price went down without a credit refund"
        ),
        _supplier_rule(
            "1.11",
            "skipped",
            "Amendments cannot be checked across perimeters",
            silent=True,
        ),
        _supplier_rule(
            "1.12",
            f"{_OWN_TOPUP} AND NOT has_amend",
            "A top-up for our own fault has no amendment",
        ),
        _supplier_rule(
            "1.13",
            f"{_OWN_TOPUP} AND amend_buy IS NULL",
            "A top-up for our own fault has no new buy price",
        ),
        _supplier_rule(
            "1.14",
            f"{_OWN_TOPUP} AND {_TOPUP_DIFFERS}",
            "The price rise differs from the top-up",
        ),
        _supplier_rule(
            "1.15",
            "partial_refund AND NOT has_amend",
            "A partial refund has no amendment",
        ),
        _supplier_rule(
            "1.16",
            "partial_refund AND amend_buy IS NOT NULL AND amend_penalty IS NOT NULL",
            "A partial refund is amended with both a price and a penalty",
        ),
        _supplier_rule(
            "1.17",
            "partial_refund AND amend_buy IS NULL AND amend_penalty IS NULL",
            "A partial refund is amended with neither a price nor a penalty",
        ),
        _supplier_rule(
            "1.18",
            "partial_refund AND NOT in_range",
            "The amendment does not match the partial refund",
        ),
        _supplier_rule(
            "1.19", "full_refund AND NOT has_amend", "A full refund has no amendment"
        ),
        _supplier_rule(
            "1.20",
            "full_refund AND amend_penalty IS NULL",
            "A full refund is amended without a penalty",
        ),
        _supplier_rule(
            "1.21",
            "full_refund AND amend_penalty <> 0",
            "A full refund still carries a penalty",
        ),
        _supplier_rule(
            "1.22", "has_refund AND NOT has_amend", "A refund has no amendment"
        ),
        _supplier_rule(
            "1.23", "NOT amend_synced", "The amendment did not reach the booking"
        ),
        _supplier_rule("1.24", "true", "Nothing to check", silent=True),
        _direct_rule("2.1", _TERMINATED, "A withdrawn ticket still has payments"),
        _direct_rule(
            "2.2",
            "cancel_residue",
            "Money is left on a booking that was cancelled for free",
        ),
        _direct_rule(
            "2.3",
            "needs_mail AND hotel_side = db_type AND NOT has_mail",
            "A full refund, but finance was not told to stop paying the hotel",
        ),
        _direct_rule(
            "2.4",
            "paid_non_client AND NOT needs_mail AND NOT topup",
            "An unexplained payout to a non-client",
        ),
        _direct_rule(
            "2.5",
            "(has_mail OR amend_penalty IS NOT NULL) AND NOT credit_received",
            "A reconciliation mail or penalty without a credit refund",
        ),
        _direct_rule("2.6", _PRICE_UP, "The buy price went up without a top-up"),
        _direct_rule(
            "2.7", _PRICE_DOWN, "The buy price went down without a credit refund"
        ),
        _direct_rule(
            "2.8",
            "skipped",
            "Amendments cannot be checked across perimeters",
            silent=True,
        ),
        _direct_rule("2.9", "topup AND NOT has_amend", "A top-up has no amendment"),
        _direct_rule(
            "2.10", "topup AND amend_buy IS NULL", "A top-up has no new buy price"
        ),
        _direct_rule(
            "2.11",
            f"topup AND {_TOPUP_DIFFERS}",
            "The price rise differs from the top-up",
        ),
        _direct_rule(
            "2.12",
            "partial_refund AND NOT in_range",
            "The amendment does not match the partial refund",
        ),
        _direct_rule(
            "2.13",
            "has_refund AND NOT (needs_mail OR partial_refund OR has_amend)",
            "A refund of an unexpected amount has no amendment",
        ),
        _direct_rule(
            "2.14", "NOT amend_synced", "The amendment did not reach the booking"
        ),
        _direct_rule("2.15", "true", "Nothing to check", silent=True),
        Rule(
            "3.1",
            "SWITCH",
            "true",
            "Bookings through a chain's platform are always reviewed by hand",
        ),
    ]
)


@dataclass(frozen=True)
class Rulebook:
    """The configuration that determines an audit verdict: rules, tolerances and the cross-perimeter flag."""

    rules: RuleList = STANDARD_RULES
    tolerances: Tolerances = Tolerances()
    # Amendments do not sync to bookings purchased in the other perimeter, so their checks are skipped.
    skip_cross: bool = True

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Rulebook":
        """Build a rulebook by applying overrides from a settings file to the standard rulebook.

        All keys are optional: `skip_cross`, `tolerances`, `remove` (rule codes) and `add` (rules, each with a
        `before` key giving the code of the rule it should precede).
        """
        unknown_keys = set(settings) - {"skip_cross", "tolerances", "remove", "add"}
        if unknown_keys:
            raise ValueError(
                f"unknown rulebook settings: {', '.join(sorted(unknown_keys))}"
            )
        rules = STANDARD_RULES.without(*settings.get("remove", ()))
        for entry in settings.get("add", ()):
            rules = rules.with_rule(
                Rule(**{key: entry[key] for key in entry if key != "before"}),
                entry["before"],
            )
        return cls(
            rules,
            Tolerances(**settings.get("tolerances", {})),
            settings.get("skip_cross", True),
        )


# Proposed changes: check cross-perimeter bookings, tighten the excess refund tolerance, and flag partial
# refunds on direct bookings with no amendment, which the standard rules miss.
PROPOSED_RULEBOOK = Rulebook(
    rules=STANDARD_RULES.with_rule(
        _direct_rule(
            "2.16",
            "partial_refund AND NOT has_amend",
            "A partial refund has no amendment",
        ),
        before="2.12",
    ),
    tolerances=Tolerances(refund_excess=Decimal("0.02")),
    skip_cross=False,
)
