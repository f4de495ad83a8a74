"""Deduplicate the delivery feed to the latest version of each registration."""

from pyspark.sql import DataFrame

from platemart.operators.picking import last_per_key
from platemart.operators.volumes import volume_column

# A later delivery replaces the whole registration record; these columns order its versions.
VERSION_COLUMNS = ("received_at", "delivery_id")


def filter_dated_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries that have a registration date and can therefore be applied."""
    return feed.filter("datv IS NOT NULL")


def undated(feed: DataFrame) -> DataFrame:
    """Return the distinct deliveries without a registration date. These are quarantined and never applied."""
    return feed.filter("datv IS NULL").distinct()


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each registration."""
    return last_per_key(deliveries, ["reg_id"], VERSION_COLUMNS)


def get_latest_registrations(feed: DataFrame, *columns: str) -> DataFrame:
    """Return each registration's latest dated version. Pass ``columns`` to prune the others before the shuffle."""
    projected = (
        feed.select("reg_id", *VERSION_COLUMNS, *columns, *volume_column(feed))
        if columns
        else feed
    )
    return latest_versions(filter_dated_deliveries(projected))
