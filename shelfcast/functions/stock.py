"""Safety stock, cycle stock and reorder point."""

from dataclasses import dataclass, replace

from shelfcast.functions.columns import double
from shelfcast.settings import DEFAULT_Z


def to_tenths(units: str) -> str:
    """Round a stock level to one decimal: multiply by ten, round half to even, divide by ten."""
    return f"(rint(({units}) * 10) / 10)"


@dataclass(frozen=True)
class StockFormula:
    """Combined-variance stock formulas over five SQL expressions, defaulting to policy columns."""

    demand: str = "avg_daily_demand"
    demand_deviation: str = "std_daily_demand"
    lead_time: str = "avg_lead_time"
    lead_time_deviation: str = "std_lead_time"
    z: str = double(DEFAULT_Z)

    def stretched(self, multiplier: str) -> "StockFormula":
        """Return a copy with the lead-time mean and standard deviation scaled by ``multiplier``."""
        return replace(
            self,
            lead_time=f"({self.lead_time} * {multiplier})",
            lead_time_deviation=f"({self.lead_time_deviation} * {multiplier})",
        )

    @property
    def demand_variance(self) -> str:
        """The component of lead-time demand variance due to demand variability."""
        return f"(pow({self.demand_deviation}, 2) * {self.lead_time})"

    @property
    def supply_variance(self) -> str:
        """The component of lead-time demand variance due to lead-time variability."""
        return f"(pow({self.demand}, 2) * pow({self.lead_time_deviation}, 2))"

    @property
    def sigma(self) -> str:
        """The standard deviation of lead-time demand."""
        return f"sqrt({self.demand_variance} + {self.supply_variance})"

    @property
    def safety_stock(self) -> str:
        """The buffer stock required to meet the service level."""
        return to_tenths(f"{self.z} * {self.sigma}")

    @property
    def cycle_stock(self) -> str:
        """The demand expected during one lead time."""
        return to_tenths(f"{self.demand} * {self.lead_time}")

    @property
    def reorder_point(self) -> str:
        """The sum of the rounded cycle and safety stock, so that published figures add up."""
        return to_tenths(f"{self.cycle_stock} + {self.safety_stock}")

    def levels(self, suffix: str = "") -> dict[str, str]:
        """Return the three stock level expressions, keyed by column name."""
        return {
            f"safety_stock{suffix}": self.safety_stock,
            f"cycle_stock{suffix}": self.cycle_stock,
            f"rop{suffix}": self.reorder_point,
        }
