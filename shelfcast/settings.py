"""Business rules and defaults shared by all jobs."""

# Order statuses excluded from demand, and the status of delivered orders.
NON_DEMAND_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")
DELIVERED_STATUS = "COMPLETE"

# One-tailed z-scores for the supported service levels.
SERVICE_LEVEL_Z = {"90%": 1.282, "95%": 1.645, "99%": 2.326}
DEFAULT_SERVICE_LEVEL = "95%"
DEFAULT_Z = SERVICE_LEVEL_Z[DEFAULT_SERVICE_LEVEL]

# Bounds on the lead time multiplier in what-if scenarios.
MIN_LEAD_TIME_MULTIPLIER = 0.5
MAX_LEAD_TIME_MULTIPLIER = 2.0

# Top-N limits for ranked reports and for categories with a published forecast.
REPORT_TOP_N = 10
SNAPSHOT_TOP_N = 5

# Forecast horizon, near-term summary window, and minimum history required by the model.
HORIZON_DAYS = 90
NEAR_TERM_DAYS = 30
MIN_SERIES_DAYS = 60
MIN_YEARLY_SPAN_DAYS = 365

# Warning and segmentation thresholds; each triggers only when strictly exceeded.
NULL_WARNING_PCT = 20
STALE_AFTER_DAYS = 7
BUFFER_STOCK_CV = 0.5
