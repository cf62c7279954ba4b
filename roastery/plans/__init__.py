"""Stage order of the sales pipeline, publishing and the nightly refresh."""

from roastery.plans.pipeline import SalesPipeline

__all__ = ["SalesPipeline"]
