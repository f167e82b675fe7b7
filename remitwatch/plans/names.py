"""Table names shared by multiple jobs."""

ENRICHED = "enriched_payments"
STATS = "vendor_statistics"
SUMMARY = "vendor_risk_summary"
FLAGS = "payment_anomaly_flags"
MAX_ANOMALY_SCORES = "vendor_worst_anomalies"
QUALITY_REPORT = "quality_report"
QUARANTINE = "quarantine"
DIGEST_LOG = "digest_log"
