"""Join helpers for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from shelfcast.sources.scratch import materialize

BROADCAST_LIMIT_CONF = "spark.shelfcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
HOT_KEY_ROWS_CONF = "spark.shelfcast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
ROW_BYTES_EXPR = "octet_length(cast(struct(*) AS STRING)) + 32"

_NUM_SALT_BUCKETS = 256
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLE_ROWS_PER_HOT_KEY = 100
# The Bloom filter is stored as a table of blocks of 64-bit words. Each key sets four bits in one
# word. At four keys per word, the false positive rate is about 0.5%.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, as estimated by summing ``ROW_BYTES_EXPR``."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has few rows per key (inner or any left join).

    The lookup is scanned first to estimate its size, so it should be stored or materialized. A
    small lookup is broadcast. Otherwise, ``rows`` is sampled to detect hot keys. Only hot keys are
    salted and have their lookup rows replicated; if there are none, a sort-merge join is used.

    For inner and left semi joins, ``rows`` is also filtered to the lookup's key range so that the
    scan can skip files outside it.
    """
    range_exprs = (f"array(string(min({key})), string(max({key})))" for key in on)
    size_bytes, *key_ranges = lookup.selectExpr(
        f"coalesce(sum({ROW_BYTES_EXPR}), 0)", *range_exprs
    ).first()
    if how in ("inner", "left_semi"):
        for key, bounds in zip(on, key_ranges):
            lower, upper = (
                lit(bound).cast(lookup.schema[key].dataType) for bound in bounds
            )
            rows = rows.filter(expr(key).between(lower, upper))

    if size_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)

    key_hash = f"xxhash64({', '.join(f'string({key})' for key in on)})"
    hot_hashes = _find_hot_values(rows, key_hash)
    if not hot_hashes:
        return rows.join(lookup.hint("merge"), list(on), how)
    num_salts = f"if({key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)}), {_NUM_SALT_BUCKETS}, 1)"
    salted_rows = rows.selectExpr(
        "*", f"pmod(spark_partition_id(), {num_salts}) AS _salt"
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the stored ``keys``.

    A key set that is too large to broadcast still fits in a Bloom filter, so only possible matches
    need to be shuffled for an exact join. The filter size is capped at the broadcast limit, so the
    false positive rate rises as it saturates. If ``keys`` is small enough to broadcast, all rows
    are returned as possible matches.
    """
    num_keys, size_bytes = keys.selectExpr(
        "count(*)", f"coalesce(sum({ROW_BYTES_EXPR}), 0)"
    ).first()
    broadcast_limit = get_broadcast_limit(rows.sparkSession)
    num_blocks = min(-(-num_keys // _KEYS_PER_BLOCK), broadcast_limit // _BLOCK_BYTES)
    # Key types must match because equal values of different types hash differently.
    if (
        size_bytes <= broadcast_limit
        or num_blocks < 1
        or rows.select(*keys.columns).dtypes != keys.dtypes
    ):
        return rows, rows.limit(0)

    key_hash = f"xxhash64({', '.join(keys.columns)})"
    slot = f"shiftrightunsigned({key_hash}, 24)"
    block_index = f"{slot} DIV {_WORDS_PER_BLOCK} % {num_blocks}"
    word_index = f"int({slot} % {_WORDS_PER_BLOCK})"
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    word_exprs = ", ".join(
        f"bit_or(if({word_index} = {n}, {mask}, 0L))" for n in range(_WORDS_PER_BLOCK)
    )
    # Repartition before aggregating because keys are smaller to shuffle than blocks.
    keys_by_block = keys.withColumn("_block", expr(block_index)).repartition("_block")
    bloom = materialize(
        keys_by_block.groupBy("_block").agg(expr(f"array({word_exprs}) AS _words"))
    )

    joined = rows.join(broadcast(bloom), expr(f"{block_index} = _block"), "left")
    might_match = expr(f"(_words[{word_index}] & ({mask})) <=> ({mask})")
    return joined.filter(might_match).drop(*bloom.columns), joined.filter(
        ~might_match
    ).drop(*bloom.columns)


def _find_hot_values(rows: DataFrame, expression: str) -> list[int]:
    """Sample ``rows`` to find values of ``expression`` that are too frequent for a single task."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    counts = rows.sample(fraction, seed=0).groupBy(expr(expression)).count()
    hot_values = counts.filter(col("count") >= fraction * threshold).orderBy(
        desc("count")
    )
    return [value for value, _ in hot_values.take(_MAX_HOT_KEYS)]
