"""Trading rules and risk limits for converting predicted probabilities into positions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from sparksignal.functions.numeric import to_column

# A loss must exceed its limit by more than this tolerance, so that floating-point error never triggers a stop.
LIMIT_SLACK = 1e-9


@dataclass(frozen=True)
class TradingRules:
    """Entry thresholds and the transaction cost per position change, as a fraction of equity. Each may vary by row."""

    long_above: float | Column = 0.6
    short_below: float | Column = 0.4
    cost: float | Column = 0.001

    def position(self, p_up: Column | str = "p_up") -> Column:
        """Return 1 (long), -1 (short) or 0 (flat). A NULL probability never opens a position."""
        p_up = to_column(p_up)
        return (
            when(p_up > self.long_above, 1)
            .when(p_up < self.short_below, -1)
            .otherwise(0)
        )


@dataclass(frozen=True)
class RiskLimits:
    """The maximum position size and the drawdown beyond which trading stops, both as fractions of equity."""

    max_position: float = 1.0
    max_drawdown: float = 0.02

    def size(self, p_up: Column | str = "p_up") -> Column:
        """Return the unsigned position size: 0 if ``p_up`` is 0.5, ``max_position`` if 0 or 1, and NULL if missing."""
        confidence = 2 * F.abs(to_column(p_up) - 0.5)
        return when(confidence > 1, 1.0).otherwise(confidence) * self.max_position

    def allowed_size(self, drawdown: Column, p_up: Column | str = "p_up") -> Column:
        """Return :meth:`size`, or 0 if the drawdown limit is breached."""
        return when(self.breached(drawdown), 0.0).otherwise(self.size(p_up))

    def breached(self, drawdown: Column) -> Column:
        """Check whether the drawdown, given as zero or a negative value, breaches the limit."""
        return drawdown < -self.max_drawdown - LIMIT_SLACK
