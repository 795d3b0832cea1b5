"""Constants for the categorical values used in the catalogue tables."""

IDENTIFICATION = "identification"
CONSOLIDATION = "consolidation"
STANDARDIZATION = "standardization"
STAGES = (IDENTIFICATION, CONSOLIDATION, STANDARDIZATION)

# Allowed values of business_domain, date_grain, governance_issue and metric_type.
BUSINESS_DOMAINS = (
    "advertising",
    "finance",
    "consumer",
    "operations",
    "marketing",
    "sales",
    "product",
    "hr",
    "other",
)
DATE_GRAINS = ("daily", "weekly", "monthly", "quarterly", "yearly", "mixed", "none")
GOVERNANCE_ISSUES = ("hardcoded_logic", "anti_pattern", "none")
CORE_METRIC = "domain_core_metric"
SPECIALIZED_METRIC = "dashboard_specialized_metric"

# The sentinel ID a model returns when generation fails for a dashboard, and the summary schema version.
GENERATION_ERROR = "GENERATION_ERROR"
SUMMARY_VERSION = "1.1"
