"""Interval arithmetic on columns, for propagating operand bounds to a result."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, try_divide


@dataclass(frozen=True, eq=False)
class Span:
    """A closed interval of doubles, ``[low, high]``.

    Floating-point rounding is monotonic, so the bounds also hold for computed doubles.
    Single-point intervals give exactly the same result as the scalar operation.
    """

    low: Column
    high: Column

    @classmethod
    def at(cls, value: Column) -> "Span":
        """Create an interval containing only ``value``."""
        return cls(value, value)

    def __sub__(self, other: "Span") -> "Span":
        return Span(self.low - other.high, self.high - other.low)

    def __abs__(self) -> "Span":
        return Span(
            greatest(lit(0.0), self.low, -self.high), greatest(self.high, -self.low)
        )

    def percent_of(self, base: "Span") -> "Span":
        """Return this interval as a percentage of ``base``.

        Both intervals must be non-negative. Division by zero gives a null bound.
        """
        low = try_divide(self.low, base.high)
        high = try_divide(self.high, base.low)
        return Span(low * 100, high * 100)

    def meets(self, other: "Span") -> Column:
        """Return whether the intervals overlap, endpoints included."""
        return (self.low <= other.high) & (other.low <= self.high)
