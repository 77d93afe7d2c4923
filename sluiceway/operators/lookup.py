"""Lookup tables (side inputs) for enriching large DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_LIMIT_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64
_FIXED_WIDTH_BYTES = 16
_MAX_HOT_KEYS = 10_000
_NUM_STREAM_SALTS = 32
_KEY = "_lookup_key"
_FOUND = "_lookup_found"
_SALT = "_lookup_salt"


class DuplicateKeyError(ValueError):
    """Raised when a lookup table contains a duplicate key."""


class Lookup:
    """A lookup table that maps the ``key`` column of ``pairs`` to its other columns.

    Construction runs one scan to estimate the table's size and reject duplicate keys, even those
    with equal values. A table within ``broadcast_limit`` bytes is broadcast to avoid shuffling the
    large side. Otherwise only the hot keys are broadcast, and the rest use a shuffle join that no
    key can dominate. Entries with a null key are ignored because they can never match.
    """

    def __init__(
        self,
        pairs: DataFrame,
        key: str,
        *,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self._pairs = pairs.where(col(key).isNotNull()).withColumnRenamed(key, _KEY)
        row_bytes = sum(
            map(_estimate_field_bytes, self._pairs.schema), lit(_ROW_OVERHEAD_BYTES)
        )
        duplicate_key, total_bytes, max_row_bytes = (
            self._pairs.groupBy(_KEY)
            .agg(count("*").alias("n"), F.sum(row_bytes).alias("bytes"))
            .agg(F.min(when(col("n") > 1, col(_KEY))), F.sum("bytes"), F.max("bytes"))
            .first()
        )
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"the map holds the key {duplicate_key!r} more than once"
            )
        self.fits_broadcast = (total_bytes or 0) <= broadcast_limit
        self._n_hot_keys = min(_MAX_HOT_KEYS, broadcast_limit // (max_row_bytes or 1))

    def enrich(
        self, df: DataFrame, key: Column, *, found: str | None = None
    ) -> DataFrame:
        """Left join the lookup columns, with nulls for unmatched rows. Preserves the row count.

        ``found`` names an extra boolean column that distinguishes a missing key from a null value.
        """
        joined_df = self._join(df.withColumn(_KEY, key), "left")
        if found:
            joined_df = joined_df.withColumn(found, col(_FOUND).isNotNull())
        return joined_df.drop(_KEY, _FOUND)

    def matches(self, df: DataFrame, key: Column) -> DataFrame:
        """Inner join the lookup columns, keeping only rows with a matching key."""
        return self._join(df.withColumn(_KEY, key), "inner").drop(_KEY, _FOUND)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        pairs = self._pairs.withColumn(_FOUND, lit(True))
        if self.fits_broadcast:
            return df.join(broadcast(pairs), _KEY, how)
        if df.isStreaming:
            return _salted_join(df, pairs, how)
        return _hot_key_broadcast_join(df, pairs, how, self._n_hot_keys)


def check_key_uniqueness(pairs: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each non-null key's ``n_pairs``, uniqueness flag ``usable``, and value if unique."""
    is_unique = count("*") == 1
    return (
        pairs.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("n_pairs"),
            is_unique.alias("usable"),
            when(is_unique, any_value(value_col)).alias(value_col),
        )
    )


def build_unique_key_lookup(pairs: DataFrame, key: str, value_col: str) -> Lookup:
    """Build a :class:`Lookup` that excludes duplicated keys instead of raising an error."""
    return Lookup(
        check_key_uniqueness(pairs, key, value_col)
        .where("usable")
        .select(key, value_col),
        key,
    )


def _hot_key_broadcast_join(
    df: DataFrame, pairs: DataFrame, how: str, num_hot_keys: int
) -> DataFrame:
    """Broadcast join hot keys and shuffle the rest, each at most 1/num_hot_keys of the rows."""
    key_counts_df = df.groupBy(_KEY).count().orderBy(desc("count"), _KEY)
    hot_keys_df = broadcast(
        key_counts_df.limit(num_hot_keys).select(col(_KEY).alias("_hot_key"))
    )
    is_hot = col(_KEY).eqNullSafe(col("_hot_key"))
    hot_pairs_df = broadcast(pairs.join(hot_keys_df, is_hot, "left_semi"))
    hot_df = df.join(hot_keys_df, is_hot, "left_semi").join(hot_pairs_df, _KEY, how)
    cold_df = df.join(hot_keys_df, is_hot, "left_anti").join(pairs, _KEY, how)
    return hot_df.unionByName(cold_df)


def _salted_join(df: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Join with every key salted, since a stream's hot keys are not known in advance."""
    salted_df = df.withColumn(_SALT, pmod(F.hash(*df.columns), lit(_NUM_STREAM_SALTS)))
    replicated_df = pairs.withColumn(
        _SALT, explode(lit(list(range(_NUM_STREAM_SALTS))))
    )
    return salted_df.join(replicated_df, [_KEY, _SALT], how).drop(_SALT)


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(_FIXED_WIDTH_BYTES)
    return coalesce(octet_length(value), lit(0)).cast("long") + _FIXED_WIDTH_BYTES
