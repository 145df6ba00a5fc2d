"""Deduplicate, count and rank camera detections on Spark."""

from camtally.operators.roles import ColumnRoles
from camtally.plans.reports.top_items import (
    overall_report,
    per_location_report,
    run_report,
)

__all__ = ["ColumnRoles", "overall_report", "per_location_report", "run_report"]
