"""Measure definitions for the profit-and-loss waterfall.

All rates apply to gross sales rather than the preceding subtotal, and operating expenses are not deducted from
net profit. A null in any input to a formula makes the result null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfall.functions.numbers import as_double, normalize_negative_zero
from tallyfall.schemas import (
    CUSTOMERS,
    FREIGHT,
    POST_INVOICE,
    PRE_INVOICE,
    PRICES,
    UNIT_COSTS,
)

# When the per-unit amount is below this fraction of the cost, doubles lose too much precision to cancellation.
_NEAR_BREAK_EVEN = 1e-3


@dataclass(frozen=True)
class Rate:
    """A fraction of gross sales, defined as the sum of columns from one lookup table."""

    lookup: str
    columns: tuple[str, ...]

    @property
    def name(self) -> str:
        """The column name used for sums of this rate."""
        return "_and_".join(self.columns)

    def value(self) -> Column:
        """Return the sum of the rate columns for a lookup row."""
        return F.expr(" + ".join(self.columns))


@dataclass(frozen=True)
class Measure:
    """An amount computed from ``rates`` on gross sales, plus the manufacturing cost if ``with_unit_cost`` is set.

    If ``remainder`` is set, the measure is gross sales minus those components.
    """

    rates: tuple[Rate, ...] = ()
    with_unit_cost: bool = False
    remainder: bool = False

    @property
    def lookups(self) -> set[str]:
        """The lookup tables this measure requires. Freight is joined through the customer's market."""
        required_tables = {PRICES, *(rate.lookup for rate in self.rates)}
        if FREIGHT in required_tables:
            required_tables.add(CUSTOMERS)
        if self.with_unit_cost:
            required_tables.add(UNIT_COSTS)
        return required_tables

    def combine(self, base: Column, components: Sequence[Column]) -> Column:
        """Sum the components, or subtract them from ``base`` if ``remainder`` is set."""
        result = base if self.remainder else F.lit(0)
        for component in components:
            result = self.take(result, component)
        return result

    def take(self, acc: Column, component: Column) -> Column:
        """Add a component to the running total, or subtract it if ``remainder`` is set."""
        return acc - component if self.remainder else acc + component

    def amount(self) -> Column:
        """Compute the measure for one sale as a double, which is 0 if and only if the exact amount is 0.

        Each rate is read from the column given by ``Rate.name``.
        """
        combined_rate = self.combine(
            F.lit(1), [F.col(rate.name) for rate in self.rates]
        )
        per_unit = as_double("gross_price") * as_double(combined_rate)
        if self.with_unit_cost:
            cost = F.col("manufacturing_cost")
            approx = self.take(per_unit, as_double(cost))
            exact = as_double(self.take(F.col("gross_price") * combined_rate, cost))
            per_unit = F.when(
                F.abs(approx) < F.abs(as_double(cost)) * _NEAR_BREAK_EVEN, exact
            ).otherwise(approx)
        return normalize_negative_zero(F.col("sold_quantity") * per_unit)


_PRE_INVOICE_RATE = Rate(PRE_INVOICE, ("pre_invoice_discount_pct",))
_POST_INVOICE_RATE = Rate(POST_INVOICE, ("discounts_pct", "other_deductions_pct"))
_FREIGHT_RATE = Rate(FREIGHT, ("freight_pct", "other_cost_pct"))

# Waterfall subtotals, from gross sales down to net profit.
SUBTOTALS = {
    "gross_sales": Measure(remainder=True),
    "net_invoice_sales": Measure((_PRE_INVOICE_RATE,), remainder=True),
    "net_sales": Measure((_PRE_INVOICE_RATE, _POST_INVOICE_RATE), remainder=True),
    "cost_of_goods": Measure((_FREIGHT_RATE,), with_unit_cost=True),
    "net_profit": Measure(
        (_PRE_INVOICE_RATE, _POST_INVOICE_RATE, _FREIGHT_RATE),
        with_unit_cost=True,
        remainder=True,
    ),
}

# Line items deducted from gross sales to get net profit.
DEDUCTIONS = {
    "pre_invoice_discounts": Measure((_PRE_INVOICE_RATE,)),
    "post_invoice_discounts": Measure((Rate(POST_INVOICE, ("discounts_pct",)),)),
    "other_deductions": Measure((Rate(POST_INVOICE, ("other_deductions_pct",)),)),
    "manufacturing": Measure(with_unit_cost=True),
    "freight": Measure((Rate(FREIGHT, ("freight_pct",)),)),
    "other_costs": Measure((Rate(FREIGHT, ("other_cost_pct",)),)),
}

MEASURES = SUBTOTALS | DEDUCTIONS
