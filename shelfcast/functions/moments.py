"""Mergeable aggregates for means and standard deviations."""

from dataclasses import dataclass

# A variance this small relative to the squared mean is round-off error on a constant value.
_ROUNDOFF_TOLERANCE = "1e-24"


@dataclass(frozen=True)
class Moments:
    """Three columns that summarise a measure: its count, total and sum of squared deviations.

    Daily aggregates can be rolled up to monthly or all-time aggregates, so one scan of the
    order lines supports statistics at several grains.
    """

    measure: str

    @property
    def count(self) -> str:
        """Name of the column holding the number of values."""
        return f"{self.measure}_count"

    @property
    def total(self) -> str:
        """Name of the column holding the sum of the values."""
        return f"{self.measure}_total"

    @property
    def spread(self) -> str:
        """Name of the column holding the sum of squared deviations from the mean."""
        return f"{self.measure}_spread"

    @property
    def mean(self) -> str:
        """Expression for the mean; null if there are no values."""
        return f"try_divide({self.total}, {self.count})"

    @property
    def deviation(self) -> str:
        """Expression for the sample standard deviation; 0 for fewer than two values."""
        has_variance = f"{self.count} > 1 AND {self.spread} > {_ROUNDOFF_TOLERANCE} * {self.total} * {self.mean}"
        return f"if({has_variance}, sqrt({self.spread} / ({self.count} - 1)), 0D)"

    def of(self, value: str) -> dict[str, str]:
        """Return aggregate expressions for the moments of a group's non-null values."""
        return {
            self.count: f"count({value})",
            self.total: f"sum(double({value}))",
            self.spread: f"var_pop({value}) * count({value})",
        }

    def merged(self, window: str = "") -> dict[str, str]:
        """Return expressions that merge partial aggregates across a group or an ``OVER`` clause.

        The between-group sum of squares uses Spark's numerically stable covariances. Subtracting
        sums of squares would cause catastrophic cancellation for large, near-constant values.
        """
        count = f"sum({self.count}) {window}"
        total = f"sum({self.total}) {window}"
        between_group_ss = (
            f"count({self.mean}) {window} * (covar_pop({self.total}, {self.mean}) {window}"
            f" - try_divide({total}, {count}) * covar_pop({self.count}, {self.mean}) {window})"
        )
        return {
            self.count: count,
            self.total: total,
            self.spread: f"sum({self.spread}) {window} + {between_group_ss}",
        }

    def padded_with_zeros(self, size: str) -> dict[str, str]:
        """Return expressions that update the moments after zero-padding to ``size`` values."""
        zero_fraction = f"({size} - {self.count}) / {size}"
        return {
            self.count: size,
            self.spread: f"{self.spread} + {self.total} * {self.mean} * {zero_fraction}",
        }
