"""Exact arithmetic on monetary amounts.

Amounts arrive as doubles, whose sum depends on the order of addition and therefore on partitioning.
Each is converted to the decimal matching its string representation, and results are rounded
half-even once, at the end. Finite amounts and totals of any magnitude are supported.
"""

import math
from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column, named_struct

_CENT = Decimal("0.01")
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Adjacent doubles of this magnitude are more than 16,000 apart, so there are no cents to lose.
_LARGE_AMOUNT_THRESHOLD = 1e20


def finite_or_null(amount: ColumnOrName) -> Column:
    """Replace NaN and infinite amounts with null."""
    amount = as_column(amount)
    return F.when(F.abs(amount) < math.inf, amount)


class Exact(NamedTuple):
    """A number stored as the sum of three parts, since a 38-digit decimal can't cover all amounts.

    ``cents`` has two decimal places, ``rest`` holds the next twenty, and ``vast`` holds magnitudes
    of 10**20 or more as a double. Null is treated as 0. For typical amounts the last two parts are
    null and add no overhead.
    """

    cents: Column
    rest: Column
    vast: Column

    @classmethod
    def of(cls, amount: ColumnOrName) -> "Exact":
        """Split a finite amount into its parts."""
        amount = as_column(amount).cast("double")
        magnitude = F.abs(amount)
        has_fractional_cents = (magnitude < 1e15) & (
            F.rint(amount * 100) / 100 != amount
        )
        return cls(
            F.when(magnitude < _LARGE_AMOUNT_THRESHOLD, amount.cast("decimal(24,2)")),
            F.when(
                has_fractional_cents,
                amount.cast("decimal(37,22)") - amount.cast("decimal(17,2)"),
            ),
            F.when(magnitude >= _LARGE_AMOUNT_THRESHOLD, amount),
        )

    @classmethod
    def in_column(cls, name: str) -> "Exact":
        """Read the parts from a struct column created by :meth:`alias`."""
        return cls(*(F.col(f"{name}.{part}") for part in cls._fields))

    def alias(self, name: str) -> Column:
        """Pack the parts into a struct column with the given name."""
        return named_struct(**self._asdict()).alias(name)

    def total(self) -> "Exact":
        """Aggregate function: sum each part over the group."""
        return Exact(*map(F.sum, self))

    def over(
        self, frame: WindowSpec, sum_cents: Callable[[Column], Column] | None = None
    ) -> "Exact":
        """Sum over a window frame. ``sum_cents`` is an optional faster equivalent for ``cents``."""
        cents = sum_cents(self.cents) if sum_cents else F.sum(self.cents).over(frame)
        return Exact(cents, F.sum(self.rest).over(frame), F.sum(self.vast).over(frame))

    def unrounded(self) -> Column:
        """Convert to a double without rounding to cents."""
        return sum(F.coalesce(part.cast("double"), F.lit(0.0)) for part in self)

    def rounded(self, divisor: ColumnOrName | None = None) -> Column:
        """Divide by an optional count and round half-even to cents; null if the count is 0."""
        cents, residual, large_part = (F.coalesce(part, F.lit(0)) for part in self)
        count = F.lit(1) if divisor is None else as_column(divisor)
        count = F.when(count != 0, count.cast("long"))
        # Ties fall on half cents, so rounding only depends on the residual's half-cent interval.
        midpoint = (F.floor(residual, 3) + F.ceil(residual, 3)) * Decimal("0.5")
        total = (cents.cast("decimal(34,2)") + midpoint).cast("decimal(36,4)")
        # Split the quotient into an even number of cents and a remainder under two cents.
        remainder = F.pmod(total, count * (2 * _CENT))
        add_first_cent = remainder > count * (_CENT / 2)
        add_second_cent = remainder >= count * (3 * _CENT / 2)
        extra_cents = add_first_cent.cast("int") + add_second_cent.cast("int")
        even_quotient = ((total - remainder) / count).cast("decimal(34,2)")
        return (even_quotient + extra_cents * _CENT).cast("double") + large_part / count


def exact_sum(amount: ColumnOrName) -> Exact:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return Exact.of(amount).total()


def round_half_even(value: ColumnOrName) -> Column:
    """Round half-even to cents and return a double."""
    return F.bround(value, 2).cast("double")


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``amount / count`` rounded half-even to cents; null if the count is 0."""
    return Exact.of(amount).rounded(count)


def amount_totals(amount: ColumnOrName) -> list[Column]:
    """Return aggregates for the exact sum (``total``) and the non-null count (``amounts``)."""
    return [exact_sum(amount).alias("total"), F.count(amount).alias("amounts")]


def amount_statistics(prefix: str) -> list[Column]:
    """Derive ``<prefix>_sum``, ``<prefix>_mean`` and ``<prefix>_count`` from :func:`amount_totals`."""
    total = Exact.in_column("total")
    return [
        total.rounded().alias(f"{prefix}_sum"),
        total.rounded("amounts").alias(f"{prefix}_mean"),
        F.col("amounts").alias(f"{prefix}_count"),
    ]


def squared_cents(amount: Exact) -> Column:
    """Square the amount in whole cents; null if the result overflows 38 digits."""
    cents = (amount.cents * 100).cast(_INTEGER_DECIMAL_TYPE)
    return F.try_multiply(cents, cents)


def rounded_stddev(
    count: str, sum_sq_deviations: str, total: Exact, sum_sq_cents: str
) -> Column:
    """Return the sample standard deviation rounded half-even to cents; null if the count is below 2.

    Uses the sum of squared deviations from the mean, which is numerically stable for large means
    and counts. If the result is within floating-point error of a half-cent tie, the sum of
    :func:`squared_cents` decides the rounding direction, provided it is exact for these amounts.
    """
    n = F.when(F.col(count) > 1, F.col(count).cast(_INTEGER_DECIMAL_TYPE))
    stddev_cents = 100 * F.sqrt(F.col(sum_sq_deviations) / (n - 1))
    floor_cents = stddev_cents - stddev_cents % 1
    tie_half_cents = (2 * floor_cents + 1).try_cast(_INTEGER_DECIMAL_TYPE)
    scaled_variance = F.try_multiply(n, F.col(sum_sq_cents)) - squared_cents(total)
    tie_threshold = F.try_multiply(
        F.try_multiply(tie_half_cents, tie_half_cents), n * (n - 1)
    )
    direction = F.when(
        total.rest.isNull() & total.vast.isNull(),
        F.try_multiply(scaled_variance, F.lit(4)) - tie_threshold,
    )
    direction = F.signum(
        F.coalesce(
            direction.cast("double"), F.round(stddev_cents - floor_cents - 0.5, 9)
        )
    )
    return (floor_cents + (direction + floor_cents % 2 > 0).cast("int")) / 100


def interpolate(start: Column, end: Column, weight: Column | Decimal) -> Column:
    """Return ``start + weight * (end - start)`` as a double, for a weight with two decimal places.

    Both endpoints are scaled by the same power of ten to keep 29 decimal digits at any magnitude.
    """
    shift = F.coalesce(F.floor(F.log10(F.greatest(F.abs(start), F.abs(end)))), F.lit(0))
    scaled_start, scaled_end = (
        _shift_exponent(-shift, number).cast("decimal(31,29)")
        for number in (start, end)
    )
    interpolated = scaled_start + (scaled_end - scaled_start) * F.lit(weight).cast(
        "decimal(3,2)"
    )
    return _shift_exponent(shift, interpolated).cast("double")


def _shift_exponent(power: Column, number: Column) -> Column:
    """Return ``number * 10**power`` as a string by adjusting its exponent."""

    def apply_shift(parts: Column) -> Column:
        exponent = F.coalesce(F.get(parts, 1).cast("long"), F.lit(0)) + power
        scaled = F.concat(parts[0], F.lit("E"), exponent.cast("string"))
        return F.when(parts[0].cast("double") == 0, "0").otherwise(scaled)

    return F.transform(F.array(F.split(number.cast("string"), "E")), apply_shift)[0]


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``; null if ``previous`` is null or 0."""
    return (F.try_divide(value, previous) - 1) * 100
