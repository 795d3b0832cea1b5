"""Derive reports and their viewers from the BI tool's view log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions.audit import clean_report_id, normalize_user
from metriclode.operators.skew import skew_safe_join
from metriclode.settings import DEFAULTS, REPORT_PREFIXES, Settings

# A listing is a report's asset id, title and owner. A renamed or moved report has several.
LISTING_KEY = ["asset_id", "asset_title", "asset_owner"]


def with_report_id(
    df: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES
) -> DataFrame:
    """Add the unprefixed ``report_id`` that warehouse jobs use to refer to an ``asset_id``."""
    return df.withColumn("report_id", clean_report_id(F.col("asset_id"), prefixes))


def count_report_viewers(views: DataFrame) -> DataFrame:
    """Return the exact distinct viewer count per listing, without normalizing email addresses."""
    return views.groupBy(*LISTING_KEY).agg(F.count_distinct("viewer").alias("viewers"))


def filter_popular_reports(
    counts: DataFrame, min_viewers: int = DEFAULTS.min_viewers
) -> DataFrame:
    """Keep rows with at least ``min_viewers`` viewers."""
    return counts.filter(F.col("viewers") >= min_viewers)


def get_popular_listings(views: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the listings that meet the viewer threshold, with their report ids."""
    popular = filter_popular_reports(count_report_viewers(views), settings.min_viewers)
    return with_report_id(popular, settings.report_prefixes).select(
        *LISTING_KEY, "report_id", "viewers"
    )


def normalize_owner_emails(owners: DataFrame) -> DataFrame:
    """Lowercase and deduplicate the email addresses in a manually maintained owner list."""
    return owners.select(normalize_user("email").alias("email")).dropna().distinct()


def filter_by_owners(listings: DataFrame, owners: DataFrame | None) -> DataFrame:
    """Keep listings whose owner is in ``owners``, ignoring case. Keep all if it is None or empty."""
    if owners is None or owners.isEmpty():
        return listings
    with_email = listings.withColumn("email", normalize_user("asset_owner"))
    matched = skew_safe_join(
        with_email, normalize_owner_emails(owners), "email", "left_semi", LISTING_KEY
    )
    return matched.select(*listings.columns)


def filter_popular_report_views(views: DataFrame, popular: DataFrame) -> DataFrame:
    """Keep all views of assets that are popular under any title or owner."""
    return skew_safe_join(
        views, popular.select("asset_id"), "asset_id", "left_semi", ["viewer"]
    )


def get_distinct_viewers(views: DataFrame) -> DataFrame:
    """Return the distinct lowercased viewers as ``username``."""
    return views.select(normalize_user("viewer").alias("username")).dropna().distinct()


def get_known_users(views: DataFrame, popular: DataFrame) -> DataFrame:
    """Return the users who have viewed at least one popular report."""
    return get_distinct_viewers(
        filter_popular_report_views(views.select("asset_id", "viewer"), popular)
    )


def get_report_viewers(views: DataFrame) -> DataFrame:
    """Return the distinct pairs of report and lowercased viewer address."""
    return (
        views.select("report_id", normalize_user("viewer").alias("viewer"))
        .dropna()
        .distinct()
    )


def _latest_non_null(column_name: str) -> Column:
    timestamped_value = F.struct(
        "event_time", "event_id", F.col(column_name).alias("value")
    )
    return F.max(F.when(F.col(column_name).isNotNull(), timestamped_value))["value"]


def _latest_title_and_owner() -> list[Column]:
    return [
        _latest_non_null("asset_title").alias("report_name"),
        _latest_non_null("asset_owner").alias("report_owner"),
    ]


def get_report_names(views: DataFrame) -> DataFrame:
    """Return the latest non-null title and owner of each report."""
    return (
        views.dropna(subset="report_id")
        .groupBy("report_id")
        .agg(*_latest_title_and_owner())
    )


def build_report_directory(views: DataFrame) -> DataFrame:
    """Build one row per report with its current title, owner, viewer count and listing history.

    The log is pre-aggregated to one row per listing, so the three distinct counts run on roughly
    one row per report. Columns that the caller does not select are not computed.
    """
    listings = (
        views.dropna(subset="report_id")
        .groupBy("report_id", *LISTING_KEY)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max(F.struct("event_time", "event_id")).alias("last_event"),
        )
        .select("report_id", *LISTING_KEY, "first_seen", "last_event.*")
    )
    reports = listings.groupBy("report_id").agg(
        *_latest_title_and_owner(),
        F.count_distinct("asset_title").alias("title_count"),
        F.count_distinct("asset_owner").alias("owner_count"),
        F.count_distinct("asset_id").alias("address_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    viewer_counts = (
        get_report_viewers(views)
        .groupBy("report_id")
        .agg(F.count("*").alias("viewers"))
    )
    return reports.join(viewer_counts, "report_id", "left").select(
        "report_id",
        "report_name",
        "report_owner",
        "title_count",
        "owner_count",
        "address_count",
        F.coalesce("viewers", F.lit(0)).alias("viewers"),
        "first_seen",
        "last_seen",
    )
