"""Thresholds and allowed values for the business rules."""

SEED = 42

# Risk labels in descending severity, and the minimum points for high and medium risk.
HIGH, MEDIUM, LOW = RISK_LABELS = ("high", "medium", "low")
UNGRADED = "ungraded"
HIGH_RISK_POINTS = 4
MEDIUM_RISK_POINTS = 2

# A vendor gets one risk point for each threshold it exceeds, and one for the worst credit tier.
LATENESS_THRESHOLDS = (15, 30)
DISPUTE_RATE_THRESHOLDS = (0.04, 0.08)
RECENCY_THRESHOLD_DAYS = 90
WORST_TIER = "C"
RULE_SIGNALS = ("lateness", "dispute", "recency", "tier")

# Sentinel value for days since the last payment when a vendor has no dated payment.
NEVER_PAID_DAYS = 999

# Fraud patterns in order of precedence, and their thresholds.
VELOCITY_SPIKE, ROUND_NUMBER, DORMANT_BURST = ANOMALY_TYPES = (
    "velocity_spike",
    "round_number",
    "dormant_burst",
)
SPIKE_MIN_PAYMENTS = 8
ROUND_AMOUNT_FLOOR = 50_000
ROUND_AMOUNT_STEP = 1_000
DORMANCY_DAYS = 60
BURST_MIN_PAYMENTS = 5
BURST_WINDOW_DAYS = 3

# The fraction of payments expected to be anomalous.
CONTAMINATION = 0.05

# Allowed values of the categorical columns.
CREDIT_TIERS = ("A", "B", "C")
ORDER_STATUSES = ("open", "closed", "cancelled")
INVOICE_STATUSES = ("pending", "paid", "overdue")
PAYABLE_STATUSES = ("paid", "overdue")

PAYMENT_TERMS_DAYS = 30

# Data quality: the valid range of days late (inclusive) and the table freshness thresholds.
VALID_LATENESS_RANGE = (-5, 365)
STALE_WARNING_HOURS = 24
STALE_ERROR_HOURS = 48
