"""A salted join for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_MAX_HOT_KEYS = 2000
_ROWS_PER_SALT = 64


def salted_skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join by salting hot keys in ``left_df`` and replicating matching ``right_df`` rows per salt.

    Only the salt counts of the 2,000 most frequent keys are broadcast; no other key can account for
    more than 1/2,000 of the rows. ``salt_by`` names a column that varies within a key. Passing
    precomputed ``counts`` (the join key and ``count``) avoids an extra scan of ``left_df``.
    """
    num_partitions = lit(
        int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys_df = broadcast(
        (left_df.groupBy(join_key).count() if counts is None else counts)
        .where(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), join_key)
        .limit(_MAX_HOT_KEYS)
        .select(
            join_key,
            least(ceil(col("count") / _ROWS_PER_SALT), num_partitions).alias(
                "_n_salts"
            ),
        )
    )
    num_salts = coalesce("_n_salts", lit(1))
    salt = pmod(
        xxhash64(salt_by),
        when(col(join_key).isNull(), num_partitions).otherwise(num_salts),
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df = (
        left_df.join(hot_keys_df, join_key, "left")
        .withColumn("_salt", salt)
        .drop("_n_salts")
    )
    replicated_df = (
        right_df.join(hot_keys_df, join_key, "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")
