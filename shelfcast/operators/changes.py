"""Change data capture (CDC) helpers for resolving the current version of each order line."""

from pyspark.sql import DataFrame

from shelfcast.functions.columns import expr_map, aliased_exprs

LINE_KEY_COLUMNS = ("order_item_id",)
VERSION_EXPR = "struct(changed_at, update_id)"
VERSION_TYPES = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_type": "string",
}
IS_NOT_DELETED = "change_type IS DISTINCT FROM 'delete'"

# The update columns required to maintain daily demand incrementally.
DEMAND_VERSION_COLUMNS = (
    "order_item_id",
    "update_id",
    "changed_at",
    "change_type",
    "category_name",
    "order_date_dateorders",
    "order_status",
    "order_item_quantity",
)


def get_latest_updates(updates: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return the latest update for each order line, including deletes.

    Duplicate and out-of-order updates do not affect the result. Supports batch and streaming
    input, and partially aggregates each line's versions before the shuffle.
    """
    payload_columns = ", ".join(
        f"`{name}`" for name in updates.columns if name not in LINE_KEY_COLUMNS
    )
    return (
        updates.groupBy(*LINE_KEY_COLUMNS)
        .agg(
            *aliased_exprs(
                winner=f"max_by(struct({payload_columns}), {VERSION_EXPR})",
                **extra_aggregates,
            )
        )
        .selectExpr(*LINE_KEY_COLUMNS, "winner.*", *extra_aggregates)
    )


def drop_deleted_lines(versions: DataFrame) -> DataFrame:
    """Drop tombstones, which tables retain so that a stale update cannot restore a deleted line."""
    return versions.filter(IS_NOT_DELETED).drop("change_type")


def with_null_version(lines: DataFrame) -> DataFrame:
    """Add null version columns to unversioned order lines so that any update supersedes them."""
    if "change_type" in lines.columns:
        return lines
    null_exprs = {
        name: f"cast(NULL AS {dtype})" for name, dtype in VERSION_TYPES.items()
    }
    return lines.withColumns(expr_map(**null_exprs))
