"""Shared business metrics that must be computed consistently across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping speed buckets, and the maximum lead time in days for express and standard.
SPEED_BUCKETS = ("express", "standard", "slow")
EXPRESS_MAX_DAYS = 1
STANDARD_MAX_DAYS = 3


def speed_bucket(lead_days: Column) -> Column:
    """Map a lead time to its shipping speed bucket. Negative lead times count as express."""
    return (
        F.when(lead_days > STANDARD_MAX_DAYS, "slow")
        .when(lead_days > EXPRESS_MAX_DAYS, "standard")
        .when(lead_days.isNotNull(), "express")
    )


def round_amount(total: Column | str) -> Column:
    """Round a total to four decimal places for reporting, treating null as 0."""
    return F.round(F.coalesce(total, F.lit(0.0)), 4)
