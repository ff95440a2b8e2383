"""Performance tiers and the action recommended for each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH = "High Performer"
MEDIUM = "Medium Performer"
LOW = "Low Performer"
TIERS = (HIGH, MEDIUM, LOW)

# Recommended action per tier; the High action is the one the sample report shows,
# the other two are this library's defaults and can be overridden.
DEFAULT_ACTIONS = {
    HIGH: "Increase inventory and marketing",
    MEDIUM: "Hold stock levels and monitor",
    LOW: "Review pricing or discontinue",
}


def tier_of(metric: Column, high, medium) -> Column:
    """Tier by inclusive thresholds: >= high is High, >= medium is Medium, else
    Low; a null metric is Low."""
    return (F.when(metric >= F.lit(high), F.lit(HIGH))
            .when(metric >= F.lit(medium), F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))


def action_of(category: Column, actions: dict | None = None) -> Column:
    """Recommended action for a tier name; null for a name outside the map."""
    table = DEFAULT_ACTIONS if actions is None else actions
    pairs = []
    for name, action in table.items():
        pairs += [F.lit(name), F.lit(action)]
    return F.try_element_at(F.create_map(*pairs), category)
