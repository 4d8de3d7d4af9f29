"""Default business parameters for jobs."""

from datetime import date
from types import MappingProxyType

from merchlake.periods import Period

# Reporting week for extracts, statements and kit lookups.
REVIEW_WEEK = Period(date(2026, 3, 23), date(2026, 3, 29))

# Date range for the trend report that is not aligned to calendar weeks.
TREND_PERIOD = Period(date(2026, 3, 25), date(2026, 3, 31))

# Table-level descriptions for the schema docs.
TABLE_DESCRIPTIONS = MappingProxyType({"stock_usage_ro": "Stock events"})

# SKUs created before this date are excluded from the row count audit.
EARLIEST_SKU_DAY = date(2025, 11, 20)

# The partner whose sales are reported separately.
SEPARATE_PARTNER = 6

# Train/test split dates: models train on earlier days and are evaluated from these dates onward.
MODEL_CUTOFF = date(2026, 3, 30)
FORECAST_START = date(2026, 4, 13)
