"""Exact arithmetic on money and counts.

Amounts are summed as decimals with a scale of 4, so a total never depends on row order or partitioning.
Results are rounded half up to cents. Overflow produces null instead of raising an error.

An amount of 10^24 or more overflows the decimal type. It is stored as a double in a separate "excess" column, so
that totals never silently omit it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(28,4)"


@dataclass(frozen=True, eq=False)
class Money:
    """An amount of any size: an ``exact`` decimal plus an ``excess`` for overflow. It is null if both are null."""

    exact: Column
    excess: Column

    @classmethod
    def of(cls, name: str) -> "Money":
        """Build an amount from the named column and its excess column."""
        return cls(as_column(name), as_column(excess_column_name(name)))

    @classmethod
    def from_order(cls, sort_key: Column) -> "Money":
        """Rebuild an amount from its :attr:`order` sort key."""
        return cls(sort_key["exact"], sort_key["excess"])

    def named(self, name: str) -> tuple[Column, Column]:
        """Return both columns, aliased to the names that :meth:`of` reads."""
        return self.exact.alias(name), self.excess.alias(excess_column_name(name))

    def only(self, condition: Column) -> "Money":
        """Return the amount where the condition is true, and null otherwise."""
        return Money(F.when(condition, self.exact), F.when(condition, self.excess))

    def sum(self, window: WindowSpec | None = None) -> "Money":
        """Return the unrounded sum over a group or a window."""
        sums = F.sum(self.exact), F.sum(self.excess)
        return Money(*(part if window is None else part.over(window) for part in sums))

    def minus(self, other: "Money") -> "Money":
        """Subtract ``other``, treating null as zero."""
        pairs = (self.exact, other.exact), (self.excess, other.excess)
        return Money(
            *(F.zeroifnull(left) - F.zeroifnull(right) for left, right in pairs)
        )

    def cents(self, digits: int = 25) -> Column:
        """Round to cents for output. Return 0 for a null amount, and null if it needs more than ``digits`` digits."""
        return F.when(
            F.zeroifnull(self.excess) == 0, cents(F.zeroifnull(self.exact), digits)
        )

    @property
    def size(self) -> Column:
        """The amount as a double, for shares and weights; 0 if it is null."""
        return F.zeroifnull(self.exact).cast("double") + F.zeroifnull(self.excess)

    @property
    def order(self) -> Column:
        """A sort key for ordering and comparing amounts."""
        return F.struct(
            F.zeroifnull(self.excess).alias("excess"),
            F.zeroifnull(self.exact).alias("exact"),
        )

    @property
    def is_known(self) -> Column:
        """Whether the amount is non-null."""
        return self.exact.isNotNull() | self.excess.isNotNull()

    @property
    def is_positive(self) -> Column:
        """Whether the amount is above zero. Only valid for a single amount or a sum of positive amounts."""
        return F.coalesce(self.exact > 0, self.excess > 0)


def as_column(value: Column | str) -> Column:
    """Convert a name to a Column, escaping special characters. A Column is returned unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def exact(amount: Column | str) -> Column:
    """Cast an amount to a decimal with a scale of 4, returning null on overflow."""
    return as_column(amount).try_cast(EXACT_TYPE)


def excess_column_name(amount_col: str) -> str:
    """Return the name of the column that stores the overflowing values of an exact amount column."""
    return f"excess_{amount_col}"


def cents(amount: Column | str, digits: int = 25) -> Column:
    """Round an exact amount half up to cents, returning null if it needs more than ``digits`` digits."""
    return as_column(amount).try_cast(f"decimal({digits},2)")


def sum_exact(amount: Column | str) -> Column:
    """Sum exact amounts without rounding, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_cents(amount: Column | str) -> Column:
    """Sum exact amounts and round to cents, returning 0 for empty or all-null input."""
    return cents(sum_exact(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum a group's counts, returning 0 if all are null and null on overflow."""
    return F.try_sum(F.coalesce(count, F.lit(0)))


def sum_subtotals(subtotal: Column | str) -> Column:
    """Sum subtotals, propagating the null of an overflowed subtotal instead of skipping it."""
    return F.when(F.every(F.isnotnull(subtotal)), F.try_sum(subtotal))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unreliable for this check, because merging per-task means introduces rounding error.
    """
    return F.min(value) < F.max(value)


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null where the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def cost_per_vote(
    spending: Column | str, votes: Column | str, zero_votes_as_one: bool = False
) -> Column:
    """Exact quotient of a decimal(15,2) spending by a vote count, in cents.

    It is null at zero votes, unless ``zero_votes_as_one`` charges such a campaign its whole spending.
    """
    votes = as_column(votes)
    if zero_votes_as_one:
        votes = F.when(votes < 1, 1).otherwise(votes)
    return cents(F.try_divide(as_column(spending), votes), digits=10)
