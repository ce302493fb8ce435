"""Skew-aware joins against lookup tables that grow with the corpus."""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.operators.skew import (
    get_block_count,
    get_hot_key_threshold,
    sample_values,
)

BROADCAST_BYTES = 8 << 20
_SALT = "_lookup_salt"


@dataclass(frozen=True)
class Lookup:
    """A staged lookup table with one row per key, and its JSON-serialized size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Stage a table and measure its size. The first column is the join key."""
        observation = Observation()
        size = F.sum(octet_length(to_json(struct(*table.columns))))
        staged = scratch.stage(table.observe(observation, size.alias("size")))
        # Spark reports no observed metrics for a table it knows is empty. Task retries can only overestimate the size.
        return cls(
            staged, observation.get.get("size") or staged.agg(size).first()[0] or 0
        )

    def join(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        spread_by: str | None = None,
        uses: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup table on ``key``.

        The table is broadcast up to ``BROADCAST_BYTES`` and shuffled beyond that. If the join key may be skewed, set
        ``spread_by`` to a column that varies within a key: hot keys are then salted in proportion to their frequency.
        They are detected by sampling ``rows``, unless ``uses`` provides a precomputed ``count`` for each ``key``.
        """
        table = self.table.withColumnRenamed(self.table.columns[0], key)
        if self.size <= BROADCAST_BYTES:
            return rows.join(broadcast(table), key, how)
        hot_shares = spread_by and (
            _estimate_hot_key_shares(rows, key)
            if uses is None
            else _compute_hot_key_shares(uses, key)
        )
        if not hot_shares:
            return rows.join(table, key, how)
        salt_counts = [
            math.ceil(share * get_block_count(rows.sparkSession))
            for share in hot_shares.values()
        ]
        key_hash = xxhash64(key)
        hot_hashes = lit(list(hot_shares)).cast("array<long>")
        num_salts = when(
            key_hash.isin(*hot_shares),
            map_from_arrays(hot_hashes, lit(salt_counts))[key_hash],
        ).otherwise(1)
        salted_rows = rows.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))
        replicated_table = table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_table, [key, _SALT], how).drop(_SALT)


def _estimate_hot_key_shares(rows: DataFrame, key: str) -> dict[int, float]:
    """Estimate each hot key's share of the rows from a sample. The result maps key hash to share."""
    total = rows.count()
    threshold = get_hot_key_threshold(rows.sparkSession, total)
    if total <= threshold:
        return {}
    sample_counts = Counter(sample_values(rows, xxhash64(key), total).tolist())
    sample_size = sample_counts.total()
    return {
        key_hash: n / sample_size
        for key_hash, n in sample_counts.items()
        if n / sample_size * total > threshold
    }


def _compute_hot_key_shares(uses: DataFrame, key: str) -> dict[int, float]:
    total = uses.agg(F.sum("count")).first()[0] or 0
    hot_keys = uses.filter(
        col("count") > get_hot_key_threshold(uses.sparkSession, total)
    )
    return {
        key_hash: count / total
        for key_hash, count in hot_keys.select(xxhash64(key), "count").collect()
    }


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, preserving all columns and their order."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return (
        Lookup.of(ids.select("doc_id").distinct())
        .join(packed, "doc_id", "left_semi")
        .select("row.*")
    )
