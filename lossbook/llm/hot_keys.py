"""Salted lookup join for skewed data, where a single hot key may account for a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per `join_key` with its approximate row count in `df` as `key_rows`.

    Rows with a hot key are salted by hashing `salt_by`, using as many salts as the key needs, up to one per shuffle
    partition. The key's lookup row is replicated for each salt. Rows get their salt count from an initial broadcast
    join with only the hot keys. Each hot key exceeds a fixed fraction of the rows, so that table stays small.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = lookup_df.agg(F.sum("key_rows")).first()[0] or 0
    rows_per_salt = max(1, total_rows // (2 * n_partitions))
    n_salts = least(ceil(col("key_rows") / rows_per_salt), lit(n_partitions))
    hot_keys_df = lookup_df.select(join_key, n_salts.alias("salts")).filter(
        col("salts") > 1
    )
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left")
    salted_df = salted_df.withColumn(
        "salt", zeroifnull(pmod(xxhash64(salt_by), "salts"))
    )
    replicated_lookup_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "salt"], how).drop(
        "salt", "salts", "key_rows"
    )
