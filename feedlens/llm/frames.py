"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.skew import NUM_SALT_BUCKETS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id: bigint, tag: bigint>"
_NULL_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null key that sorts by id, with null ids last.

    The ``tag`` field hashes ``content_columns`` to distinguish rows with duplicate or null ids.
    """
    non_null_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID))
    return F.struct(non_null_id.alias("id"), F.xxhash64(*content_columns).alias("tag"))


def id_from_key(key: Column) -> Column:
    """Extract the original id from a key built by ``row_key``."""
    return F.nullif(key["id"], F.lit(_NULL_ID))


def shard_count(docs_df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about ``shard_bytes`` of documents per shard."""
    row_overhead = 64
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    return (docs_df.agg(F.sum(row_bytes)).first()[0] or 0) // shard_bytes + 1


def _salt_and_aggregate(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    salted_df = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS)))
    return salted_df, salted_df.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"), *aggregates
    )


def _join_salted(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted_df.join(
        groups_df.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: str = "true",
) -> DataFrame:
    """Join each row to its group's ``aggregates``, salting the join to avoid skew from large groups.

    Salts are derived from the ``salt_by`` column, and each group is replicated only for the salts
    it uses. Groups that fail ``having`` are dropped. Keys must not be null.
    """
    salted_df, groups_df = _salt_and_aggregate(df, keys, salt_by, *aggregates)
    return _join_salted(salted_df, groups_df.filter(having), keys)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Inner-join to a lookup table of any size with one row per key, salted as in ``with_group_aggregates``."""
    salted_df, key_salts_df = _salt_and_aggregate(df, [join_key], salt_by)
    return _join_salted(salted_df, key_salts_df.join(lookup_df, join_key), [join_key])
