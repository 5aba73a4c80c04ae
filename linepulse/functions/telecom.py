"""Business definitions shared by all reports: site, tenure, units and complaint classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, expr

from linepulse.functions.scalar import bucketize

# A subscriber line's day, evening and night site columns, in fallback order.
DAY_SITE, EVENING_SITE, NIGHT_SITE = SITE_COLUMNS = (
    "h09toh16_site",
    "h17toh00_site",
    "h01toh08_site",
)

# Tenure buckets as (inclusive upper bound in days, label).
TENURE_BUCKETS = (
    (30, "Less than 1 Month"),
    (60, "Less than 2 Months"),
    (90, "Less than 3 Months"),
    (180, "Less than 6 Months"),
)
LONGEST_TENURE_LABEL = "Greater than 6 Months"

KBIT_PER_GB = 8388608.0
TECHNICAL = "Technical"


def site_id() -> Column:
    """Return a subscriber line's first non-null site. Malformed values don't trigger the fallback."""
    return coalesce(*SITE_COLUMNS)


def tenure_days() -> Column:
    """Return tenure in days as of the snapshot date, so that historical reports are reproducible."""
    return datediff("dt", "line_subscription_date")


def tenure_bucket() -> Column:
    """Return the tenure bucket label. Negative tenure maps to the first bucket and null to the last."""
    return bucketize(tenure_days(), TENURE_BUCKETS, LONGEST_TENURE_LABEL)


def kbit_to_gb(kbit: Column) -> Column:
    return kbit / KBIT_PER_GB


def is_technical() -> Column:
    return col("sr_classification") == TECHNICAL


def unpivot_speed_by_technology() -> Column:
    """Return a generator expression that unpivots 4G and 5G throughput into (technology, speed) rows."""
    return expr(
        "stack(2, '4G', dl_throughput_4g, '5G', dl_throughput_5g) AS (technology, speed)"
    )
