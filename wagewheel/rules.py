"""Settlement business rules: order eligibility and pay calculation.

Ratings are passed as a sum and a count, never as a quotient, so that a mean on a tier
boundary is compared without rounding error. Methods take and return Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from wagewheel.functions.literals import sql_literal

MAX_RATING = 5
IS_LOW_RATING = "rate < 4"


@dataclass(frozen=True)
class Tier:
    """A rating band of a tariff and its pay terms.

    Attributes:
        share: The fraction of an order's total that the courier earns.
        minimum: The minimum pay per order, or None for no minimum.
        upper: The upper bound on the mean rating; None for the top tier.
        includes_upper: Whether the upper bound is inclusive.
    """

    number: int
    share: Decimal
    minimum: Decimal | None
    upper: Decimal | None = None
    includes_upper: bool = False

    def covers(self, rate_sum: str, count: str) -> str:
        """Return a predicate for whether the mean rating is within the tier's upper bound."""
        comparison = "<=" if self.includes_upper else "<"
        return f"({rate_sum}) {comparison} {sql_literal(self.upper)} * ({count})"

    def share_of(self, total: str) -> str:
        return f"({total} * {sql_literal(self.share)})"

    def at_minimum(self, total: str) -> str:
        """Return a predicate for whether the share of the total is below the minimum."""
        if self.minimum is None:
            return f"IF({total} IS NULL, NULL, false)"
        return f"({self.share_of(total)} < {sql_literal(self.minimum)})"

    def pay(self, total: str) -> str:
        """Return SQL for an order's unrounded pay. A null total yields null, not the minimum."""
        if self.minimum is None:
            return self.share_of(total)
        return f"IF({self.at_minimum(total)}, {sql_literal(self.minimum)}, {self.share_of(total)})"


@dataclass(frozen=True)
class Tariff:
    """Pay tiers in ascending order of rating."""

    tiers: tuple[Tier, ...]

    def __post_init__(self) -> None:
        if not self.tiers or self.tiers[-1].upper is not None:
            raise ValueError("a tariff must end with a tier that has no upper edge")
        upper_bounds = [tier.upper for tier in self.tiers[:-1]]
        if None in upper_bounds or any(
            low >= high for low, high in pairwise(upper_bounds)
        ):
            raise ValueError(
                "every tier but the last needs an upper edge, in rising order"
            )

    def choose(self, rate_sum: str, count: str, expr_fn: Callable[[Tier], str]) -> str:
        """Return SQL that selects `expr_fn(tier)` for the tier matching the mean rating.

        All three expressions may be aggregates. A single `groupBy` then aggregates each group
        for every tier and selects the applicable result, without joining the mean back to orders.
        """
        *lower_tiers, top_tier = self.tiers
        branches = [
            f"WHEN {tier.covers(rate_sum, count)} THEN {expr_fn(tier)}"
            for tier in lower_tiers
        ]
        return (
            f"CASE {' '.join(branches)} ELSE {expr_fn(top_tier)} END"
            if lower_tiers
            else expr_fn(top_tier)
        )

    def tier_number(self, rate_sum: str, count: str) -> str:
        return self.choose(rate_sum, count, lambda tier: str(tier.number))

    def without_minimums(self) -> Tariff:
        return Tariff(tuple(replace(tier, minimum=None) for tier in self.tiers))

    @property
    def minimums(self) -> list[Decimal]:
        """Each tier's minimum, with 0 for a tier that has none."""
        return [tier.minimum or Decimal(0) for tier in self.tiers]


# The agreed tariff: tier, share of the order total, minimum per order, upper rating bound.
STANDARD_TARIFF = Tariff(
    (
        Tier(1, Decimal("0.05"), Decimal(100), upper=Decimal(4)),
        Tier(
            2, Decimal("0.07"), Decimal(150), upper=Decimal("4.5"), includes_upper=True
        ),
        Tier(3, Decimal("0.08"), Decimal(175), upper=Decimal("4.9")),
        Tier(4, Decimal("0.10"), Decimal(200)),
    )
)


@dataclass(frozen=True)
class Rules:
    """The parameters of a settlement.

    Attributes:
        cutoff: Orders before this time are neither staged nor settled; None includes all orders.
            A mid-month cut-off leaves that month partial until it is backfilled.
        closed_status: The exact status of an order that is ready to be paid.
        fee_share: The fraction of the order totals that the company keeps as its fee.
        payout_share: The fraction of pay and tips that is paid out to the courier.
    """

    cutoff: datetime | None = datetime(2025, 6, 20)
    closed_status: str = "CLOSED"
    tariff: Tariff = STANDARD_TARIFF
    fee_share: Decimal = Decimal("0.25")
    payout_share: Decimal = Decimal("0.95")

    @property
    def is_closed(self) -> str:
        return f"order_status = {sql_literal(self.closed_status)}"

    def since_cutoff(self, timestamp: str) -> str:
        """Return a predicate for timestamps at or after the cut-off; null for a null timestamp."""
        if self.cutoff is None:
            return f"IF({timestamp} IS NULL, NULL, true)"
        return f"({timestamp} >= {sql_literal(self.cutoff)})"

    def fee(self, total: str) -> str:
        return f"({total} * {sql_literal(self.fee_share)})"

    def reward(self, pay: str, tips: str) -> str:
        return f"(({pay} + {tips}) * {sql_literal(self.payout_share)})"


STANDARD_RULES = Rules()
