"""Incremental refresh of the monthly mart."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import folders
from tenderlens.jobs.merge import NoticeTable
from tenderlens.plans.marts import MONTHLY_TRENDS, in_scope
from tenderlens.plans.staging import ENRICHED_NOTICES
from tenderlens.scratch import checkpoint
from tenderlens.sources.warehouse import Table

logger = logging.getLogger(__name__)

MONTH_KEYS = ("award_year", "award_month")

# A marker file in the mart's folder records the last notice table commit applied to the mart.
_COMMIT_MARKER_PREFIX = "_reflects-"


def refresh_monthly_mart(
    notices: NoticeTable, mart: Table
) -> set[tuple[int, int]] | None:
    """Refresh the mart to the notice table's latest commit.

    The first call does a full build and returns None. Later calls overwrite and return the month
    partitions containing the old or new version of a changed notice. These are fully recomputed
    because a median cannot be updated incrementally. The commit marker is written last, so an
    interrupted refresh is retried on the next call.
    """
    latest = notices.last_commit()
    last_applied = _get_last_applied_commit(mart)
    if last_applied is None:
        months = None
        mart.replace(
            MONTHLY_TRENDS.build(ENRICHED_NOTICES.apply(notices.read(latest))),
            MONTH_KEYS,
        )
    elif last_applied == latest:
        return set()
    else:
        months = _collect_distinct_months(
            in_scope(notices.changes(last_applied, latest))
        )
        affected = _filter_by_months(
            ENRICHED_NOTICES.apply(notices.read(latest)), months
        )
        rebuilt = checkpoint(MONTHLY_TRENDS.build(affected))
        mart.replace_partitions(
            rebuilt, MONTH_KEYS, emptied=months - _collect_distinct_months(rebuilt)
        )
        logger.info("Rewrote %d months of %s", len(months), mart.identifier)
    folders.touch(mart.spark, f"{mart.folder}/{_COMMIT_MARKER_PREFIX}{latest}")
    return months


def read_monthly_mart(mart: Table) -> DataFrame:
    """Read the mart with its columns in the declared order."""
    return mart.read().select(*MONTHLY_TRENDS.keys, *MONTHLY_TRENDS.measures)


def _get_last_applied_commit(mart: Table) -> int | None:
    markers = folders.find(mart.spark, mart.folder, f"{_COMMIT_MARKER_PREFIX}*")
    return max(
        (int(marker.removeprefix(_COMMIT_MARKER_PREFIX)) for marker in markers),
        default=None,
    )


def _collect_distinct_months(rows_in_scope: DataFrame) -> set[tuple[int, int]]:
    """Collect the distinct (year, month) pairs, at most twelve per year in scope."""
    return {
        tuple(row) for row in rows_in_scope.select(*MONTH_KEYS).distinct().collect()
    }


def _filter_by_months(rows: DataFrame, months: set[tuple[int, int]]) -> DataFrame:
    """Filter to the given months using simple comparisons that allow Parquet predicate pushdown."""
    predicate = F.lit(False)
    for year in {year for year, _ in months}:
        months_in_year = [month for other_year, month in months if other_year == year]
        predicate |= (F.col("award_year") == year) & F.col("award_month").isin(
            months_in_year
        )
    return rows.filter(predicate)
