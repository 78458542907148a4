"""Employee attrition analytics on Spark: yearly panel exploration, model training, cost evaluation and scoring."""

from tenurekit.spec import CostModel, PanelSpec

__all__ = ["CostModel", "PanelSpec"]
