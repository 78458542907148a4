"""Business definitions shared by all jobs: column roles, rule flags and costs."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from fractions import Fraction

SEED = 42

# Career milestones with elevated attrition, as SQL predicates so they can be serialized with a model.
RULE_FLAGS = {
    "is_retirement_eligible": "age >= 50 AND length_of_service >= 20",
    "is_critical_year": "length_of_service = 25",
}


@dataclass(frozen=True)
class PanelSpec:
    """Column roles for a panel table with one record per entity and period."""

    entity: str = "employeeid"
    period: str = "status_year"
    row_id: str = "record_no"
    status: str = "status"
    exit_status: str = "TERMINATED"
    stay_status: str = "ACTIVE"
    numeric: tuple[str, ...] = ("age", "length_of_service", "status_year")
    categorical: tuple[str, ...] = (
        "city_name",
        "department_name",
        "job_title",
        "business_unit",
        "store_name",
    )
    leakage: tuple[str, ...] = (
        "terminationdate_key",
        "termreason_desc",
        "termtype_desc",
        "status",
        "gender_short",
    )
    flags: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class CostModel:
    """The cost of an employee exit, and the cost and success rate of a retention action."""

    loss: float = 15000.0
    action: float = 3000.0
    success: float = 0.8

    @property
    def caught_leaver(self) -> float:
        """Expected cost of a true positive, computed with fractions because 1 - 0.8 != 0.2 in floating point."""
        return float(
            Fraction(self.action)
            + (1 - Fraction(str(self.success))) * Fraction(self.loss)
        )


PANEL = PanelSpec()
FLAGGED_PANEL = replace(PANEL, flags=RULE_FLAGS)
COSTS = CostModel()
