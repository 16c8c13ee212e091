"""Incremental upserts into stored tables, as an alternative to full reloads."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import expr_map, aliased_exprs
from shelfcast.functions.dates import TimeFormats, timestamp_literal
from shelfcast.operators.changes import (
    DEMAND_VERSION_COLUMNS,
    IS_NOT_DELETED,
    LINE_KEY_COLUMNS,
    VERSION_EXPR,
    with_null_version,
    drop_deleted_lines,
    get_latest_updates,
)
from shelfcast.operators.cleaning import to_stored_schema, with_order_date
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.filters import filter_dated_demand
from shelfcast.operators.joins import join_lookup, split_by_bloom_filter
from shelfcast.operators.policy import inventory_policy
from shelfcast.operators.quality import snapshot_freshness
from shelfcast.schema import CATEGORY, POLICY_METRICS, SITE, SITE_CATEGORY
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.order_table import OrderTable
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

_CATEGORY_DAY = ("category_name", "order_date")


class MergeCounts(NamedTuple):
    """The number of line ids inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


class MergedOrders:
    """A stored order table maintained by merging in the change feed.

    Each row records its source update, so feeds may overlap and arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, time_formats: TimeFormats = None
    ) -> None:
        self._orders = OrderTable(spark, store_dir)
        self._time_formats = time_formats
        self.table = self._orders.versions

    def load(self, lines: DataFrame) -> None:
        """Overwrite the table with a full set of order lines."""
        dated_lines = with_order_date(lines, self._time_formats)
        self._orders.reload(to_stored_schema(dated_lines), lines.count())

    def read(self) -> DataFrame:
        """Return the current lines; ``update_id`` and ``changed_at`` are null if never updated."""
        return drop_deleted_lines(self.table.read())

    def merge(self, updates: DataFrame) -> MergeCounts:
        """Upsert or delete all rows of every line for which the feed has a newer version."""
        stored_lines = self.table.read()
        newer_updates = _filter_newer_updates(stored_lines, updates)
        counts = MergeCounts(
            *newer_updates.selectExpr(
                f"count_if({IS_NOT_DELETED} AND NOT was_live)",
                f"count_if({IS_NOT_DELETED} AND was_live)",
                f"count_if(NOT ({IS_NOT_DELETED}) AND was_live)",
            ).first()
        )
        if not newer_updates.isEmpty():
            dated_updates = with_order_date(newer_updates, self._time_formats)
            aligned_updates = stored_lines.limit(0).unionByName(
                dated_updates, allowMissingColumns=True
            )
            self.table.merge(aligned_updates.select(*stored_lines.columns))
        log.info("inserted %d, updated %d and deleted %d line ids", *counts)
        return counts


class StoredDailyDemand:
    """Daily demand per category, kept in sync with an order table."""

    def __init__(
        self, spark: SparkSession, store_dir: str, time_formats: TimeFormats = None
    ) -> None:
        self.table = KeyedTable(
            spark, store_dir, "daily_demand", ("category_name", "ds")
        )
        self._time_formats = time_formats

    def load(self, lines: DataFrame) -> None:
        """Rebuild the table from a full set of order lines."""
        self.table.replace(daily_demand(self._dated(lines)))

    def refresh(self, lines: DataFrame, updates: DataFrame) -> DataFrame:
        """Re-aggregate only the old and new (category, day) groups of each changed line.

        ``lines`` are the orders before the feed, either unversioned or from ``MergedOrders``;
        merge the feed into the orders afterwards. Returns the table with each row's ``previous_y``.
        """
        stored_lines = with_null_version(self._dated(lines)).select(
            *DEMAND_VERSION_COLUMNS, "order_date"
        )
        latest_updates = materialize(
            self._dated(get_latest_updates(updates.select(*DEMAND_VERSION_COLUMNS)))
        )
        updated_keys = latest_updates.selectExpr(*LINE_KEY_COLUMNS)
        versions = materialize(
            join_lookup(
                stored_lines, updated_keys, LINE_KEY_COLUMNS, "left_semi"
            ).unionByName(latest_updates)
        )
        affected_days = materialize(
            _demand_lines(versions).selectExpr(*_CATEGORY_DAY).distinct()
        )

        affected_day_lines = join_lookup(
            _demand_lines(stored_lines), affected_days, _CATEGORY_DAY, "left_semi"
        )
        unchanged_lines = join_lookup(
            affected_day_lines.dropna(subset=LINE_KEY_COLUMNS),
            updated_keys,
            LINE_KEY_COLUMNS,
            "left_anti",
        )
        unchanged_lines = unchanged_lines.unionByName(
            affected_day_lines.filter("order_item_id IS NULL")
        )
        current_lines = unchanged_lines.unionByName(
            _demand_lines(get_latest_updates(versions))
        )
        previous_demand = self.table.read().withColumnRenamed("y", "previous_y")
        self.table.merge(
            daily_demand(current_lines),
            affected_days.withColumnRenamed("order_date", "ds"),
        )
        return self.table.read().join(previous_demand, list(self.table.keys), "left")

    def _dated(self, lines: DataFrame) -> DataFrame:
        """Add ``order_date`` only if missing, to preserve predicate pushdown on stored dates."""
        has_order_date = "order_date" in lines.columns
        return lines if has_order_date else with_order_date(lines, self._time_formats)


class StoredPolicies:
    """The inventory policies of all sites, each row timestamped with when it was computed."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.table = KeyedTable(spark, store_dir, "site_policies", SITE_CATEGORY)

    def load(self, policies: DataFrame) -> None:
        """Overwrite the table with saved policies."""
        self.table.replace(
            policies.selectExpr(*SITE_CATEGORY, "saved_at", *POLICY_METRICS)
        )

    def refresh(self, lines: DataFrame, as_of: datetime) -> DataFrame:
        """Recompute and upsert stale or missing site policies; rows are never deleted.

        Returns the table with an ``action`` column recording what this run did to each row.
        """
        previous_policies = self.table.read()
        fresh_sites = (
            snapshot_freshness(previous_policies, as_of, SITE)
            .filter("NOT stale")
            .select("site_id")
        )
        stale_site_lines = join_lookup(
            lines, materialize(fresh_sites), SITE, "left_anti"
        )
        self.table.merge(
            inventory_policy(stale_site_lines, SITE_CATEGORY).selectExpr(
                *SITE_CATEGORY,
                f"{timestamp_literal(as_of)} AS saved_at",
                *POLICY_METRICS,
            )
        )
        action_expr = """CASE
            WHEN saved_before IS NULL THEN 'inserted'
            WHEN saved_before = saved_at THEN 'kept'
            ELSE 'updated'
        END"""
        previous_timestamps = previous_policies.selectExpr(
            *SITE_CATEGORY, "saved_at AS saved_before"
        )
        joined = self.table.read().join(
            previous_timestamps, list(SITE_CATEGORY), "left"
        )
        return joined.withColumns(expr_map(action=action_expr)).drop("saved_before")


def apply_feed(
    initial_lines: DataFrame | None,
    updates: DataFrame,
    store_dir: str,
    time_formats: TimeFormats = None,
) -> MergeCounts:
    """Merge a change feed into the order table and its daily demand table.

    A missing order table is initialised from ``initial_lines``. Demand is fully rebuilt if another
    job has changed the orders since the last feed. Demand is refreshed before the orders are
    merged, so that a retry can still find the previous dates of changed lines.
    """
    spark = updates.sparkSession
    orders = MergedOrders(spark, store_dir, time_formats)
    demand = StoredDailyDemand(spark, store_dir, time_formats)
    if initial_lines is not None and not orders.table.exists():
        orders.load(initial_lines)
    stored_lines = orders.table.read()
    if (
        not demand.table.exists()
        or demand.table.notes().get("as_of") != orders.table.version()
    ):
        demand.load(drop_deleted_lines(stored_lines))
    demand.refresh(stored_lines, updates)
    counts = orders.merge(updates)
    demand.table.annotate(as_of=orders.table.version())
    return counts


def _filter_newer_updates(stored_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each line's latest update if newer than the stored version, with a ``was_live`` flag.

    An already applied update counts as newer than any rows appended for its line since.
    """
    latest_updates = materialize(get_latest_updates(updates))
    updated_keys = latest_updates.selectExpr(*LINE_KEY_COLUMNS)
    candidates, _ = split_by_bloom_filter(stored_lines, updated_keys)
    stored_versions = (
        join_lookup(candidates, updated_keys, LINE_KEY_COLUMNS, "left_semi")
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(
            *aliased_exprs(
                stored_version=f"max({VERSION_EXPR})",
                was_live=f"any({IS_NOT_DELETED})",
                n="count(*)",
            )
        )
    )
    return materialize(
        latest_updates.join(stored_versions, list(LINE_KEY_COLUMNS), "left")
        .filter(
            f"n IS NULL OR {VERSION_EXPR} > stored_version OR ({VERSION_EXPR} = stored_version AND n > 1)"
        )
        .withColumns(expr_map(was_live="coalesce(was_live, false)"))
        .drop("stored_version", "n")
    )


def _demand_lines(versions: DataFrame) -> DataFrame:
    return filter_dated_demand(drop_deleted_lines(versions), CATEGORY)
