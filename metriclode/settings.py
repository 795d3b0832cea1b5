"""Per-deployment and per-run configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Maps each column of the flattened job table to its path in the nested warehouse audit log.
JOB_FIELD_PATHS = {
    "entry_id": "entry_id",
    "received_at": "received_at",
    "job_id": "payload.job.name.job_id",
    "username": "payload.auth.principal_email",
    "labels": "payload.job.config.labels",
    "start_time": "payload.job.stats.start_time",
    "end_time": "payload.job.stats.end_time",
    "total_slot_ms": "payload.job.stats.total_slot_ms",
    "total_processed_bytes": "payload.job.stats.total_processed_bytes",
    "total_billed_bytes": "payload.job.stats.total_billed_bytes",
    "reservation": "payload.job.stats.reservation",
    "query_text": "payload.job.config.query.query",
}

# URL prefixes under which the BI tool has published reports.
REPORT_PREFIXES = (
    "https://bi.example.com/reporting/",
    "https://old-bi.example.com/reporting/",
)

SAMPLE_ORDERS = ("job_hash", "delivery_hash", "random")


@dataclass(frozen=True)
class Settings:
    """Log layout, extraction rules and model options shared by all jobs.

    Attributes:
        as_of: Reporting date. Defaults to today in UTC.
        months: Lookback window in calendar months before ``as_of``.
        min_viewers: Minimum number of distinct viewers for a report to count as popular.
        sample_size: Maximum number of jobs sampled per report.
        sample_order: ``job_hash`` always selects the same jobs, ``delivery_hash`` also hashes the
            time the log entry was received, and ``random`` draws a new sample for each ``seed``.
        seed: Seed for all random sampling.
        fold_case: Match job users to viewers case-insensitively.
        dedupe_reports: Keep one title and owner per report, so that a renamed report does not
            fill its sample with duplicates of one job.
        report_prefixes: URL prefixes that are stripped to get the report id.
        view_log: Path of the view log, or its table name in the session catalog if the value has
            no slash. By default it is read from the data directory.
        job_log: Path or table name of the job log, resolved like ``view_log``.
        job_date_column: Job log partition column holding the UTC date each entry was received. If
            set, extraction prunes the partitions before its lookback window.
        label_key: Key of the job label that holds the report id.
        field_paths: Overrides of :data:`JOB_FIELD_PATHS` for logs with a different nested schema.
        min_core_dashboards: Minimum number of dashboards for a metric to be core to its domain.
        prompt_dir: Directory with one ``<stage>.txt`` per stage, used instead of the
            ``prompt_templates`` table.
        chunk_size: Maximum number of metrics per prompt when a group is split into chunks.
        temperature: Sampling temperature for model requests.
        max_output_tokens: Maximum number of tokens per model response.
    """

    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())
    months: int = 6
    min_viewers: int = 3
    sample_size: int = 6
    sample_order: str = "job_hash"
    seed: int = 42
    fold_case: bool = False
    dedupe_reports: bool = False
    report_prefixes: Sequence[str] = REPORT_PREFIXES
    view_log: str | None = None
    job_log: str | None = None
    job_date_column: str | None = None
    label_key: str = "report_id"
    field_paths: Mapping[str, str] = field(default_factory=dict)
    min_core_dashboards: int = 2
    prompt_dir: str | None = None
    chunk_size: int = 200
    temperature: float = 0.2
    max_output_tokens: int = 8192

    def __post_init__(self) -> None:
        if self.sample_order not in SAMPLE_ORDERS:
            raise ValueError(f"sample_order must be one of {SAMPLE_ORDERS}")
        if unknown_fields := sorted(set(self.field_paths) - set(JOB_FIELD_PATHS)):
            raise ValueError(f"field_paths names unknown job fields: {unknown_fields}")
        for name in ("min_viewers", "sample_size", "min_core_dashboards", "chunk_size"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def job_paths(self) -> dict[str, str]:
        """The path of every job field, with overrides applied."""
        return {**JOB_FIELD_PATHS, **self.field_paths}


# Used when a job is called without settings. The date is pinned to keep results reproducible.
DEFAULTS = Settings(as_of=date(2024, 8, 31))
