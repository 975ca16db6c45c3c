"""Assign rows to size-bounded shards by extendible hashing, using only DataFrame operations.

A bucket holds the rows whose hash starts with its prefix. A bucket is split on the next bit only
when it exceeds the byte limit, so adding rows never moves rows in other buckets. A directory maps
leading hash bits to buckets. It adds a level only under slots that are still oversized, so a few
deep splits do not repeatedly double the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.llm.corpus import quoted_columns
from ticketloom.operators.skew import lookup
from ticketloom.runtime import materialize

SHARD_BYTES = 16 << 20

_HASH_BITS = 63
_BITS_PER_LEVEL = 8


@dataclass(frozen=True)
class _Level:
    """A directory level that maps each ``slot`` (a hash prefix of length ``bits``) to a ``bucket``.

    ``bucket`` is null if the slot is resolved at a deeper level.
    """

    bits: int
    slots: DataFrame
    n_slots: int
    n_unsettled: int
    n_overflowing: int

    def find(self, df: DataFrame, how: str) -> DataFrame:
        with_slot = df.withColumn("slot", F.shiftright("hash", _HASH_BITS - self.bits))
        return lookup(
            with_slot, self.slots, ["slot"], ["hash", "origin"], how, self.n_slots
        )


def assign_shards(docs: DataFrame, *, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column with each row's shard name, replacing any existing one.

    The name is ``b`` followed by the bucket's prefix bits, such as ``b0110``. A shard holds at most
    ``max_bytes`` of UTF-8 text, except that a single longer text gets its own shard. A null or
    empty text counts as one byte, so the limit also bounds the row count. Rows are hashed on both
    id and text, so null or duplicate ids do not cause skew. Rows with the same id and text cannot
    be split by hash. If they exceed the limit, they go to overflow pages such as ``b0110-3-0``,
    numbered per input partition. Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    docs = docs.drop("shard")
    text = F.col("text").cast("string")
    df = docs.select(
        F.struct(*quoted_columns(docs)).alias("row"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text), 1).alias("hash"),
        F.greatest(F.octet_length(text), F.lit(1)).alias("n_bytes"),
        F.spark_partition_id().alias("origin"),
    )
    directory = _build_bucket_directory(materialize(df.drop("row")), max_bytes)
    for level in directory:
        df = level.find(df, "left").withColumnRenamed("bucket", f"bucket{level.bits}")
    bucket = F.coalesce(*(f"bucket{level.bits}" for level in directory))
    df = df.withColumns({"shard": bucket["name"], "overflows": bucket["overflows"]})
    if any(level.n_overflowing for level in directory):
        df = df.filter("NOT overflows").unionByName(
            _paginate_duplicates(df.filter("overflows"), max_bytes)
        )
    return df.select("row.*", "shard")


def write_shards(
    docs: DataFrame, path: str, *, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard from ``assign_shards`` and return the written dataset.

    Files go in ``shard=<name>`` partition directories under ``path``, which must not exist yet.
    """
    sharded = assign_shards(docs, max_bytes=max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _build_bucket_directory(entries: DataFrame, max_bytes: int) -> list[_Level]:
    """Add levels until no bucket needs splitting. The first level is sized for uniform data."""
    n_bytes = entries.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min((n_bytes // max_bytes).bit_length() + 1, _HASH_BITS)
    levels = [_split(entries, 0, bits, max_bytes)]
    while levels[-1].n_unsettled:
        unresolved = levels[-1].find(entries, "inner").filter("bucket IS NULL")
        entries = materialize(unresolved.select(entries.columns))
        bits = levels[-1].bits
        levels.append(
            _split(
                entries, bits + 1, min(bits + _BITS_PER_LEVEL, _HASH_BITS), max_bytes
            )
        )
    return levels


def _split(entries: DataFrame, min_depth: int, bits: int, max_bytes: int) -> _Level:
    """Split buckets at depths ``min_depth`` to ``bits`` in one pass by rolling up slot totals."""

    def agg_exprs(window: Window | None = None) -> list[Column]:
        aggs = [F.sum("n_bytes"), F.sum("n_rows"), F.min("lowest"), F.max("highest")]
        return [
            (x.over(window) if window else x).alias(name)
            for x, name in zip(aggs, stat_cols)
        ]

    def is_resolved(
        n_bytes: Column, _: Column, min_hash: Column, max_hash: Column
    ) -> Column:
        return (n_bytes <= max_bytes) | (min_hash == max_hash)

    stat_cols = ["n_bytes", "n_rows", "lowest", "highest"]
    row_stats = entries.selectExpr(
        "n_bytes", "1 AS n_rows", "hash AS lowest", "hash AS highest"
    )
    slot_stats = row_stats.groupBy(
        F.shiftright("lowest", _HASH_BITS - bits).alias("slot")
    ).agg(*agg_exprs())
    exploded = slot_stats.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    buckets = exploded.groupBy(
        "depth", F.expr(f"slot >> ({bits} - depth) AS prefix")
    ).agg(*agg_exprs())

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    flagged = buckets.withColumns(
        {
            "settled": is_resolved(*map(F.col, stat_cols)),
            "exists": (F.col("depth") == min_depth)
            | ~is_resolved(*agg_exprs(sibling_window)),
        }
    )
    bucket = F.struct(
        F.expr("concat('b', lpad(bin(prefix), depth, '0')) AS name"),
        F.expr(f"n_bytes > {max_bytes} AND n_rows > 1 AS overflows"),
    )
    slot_range_sql = (
        f"sequence(prefix << ({bits} - depth), ((prefix + 1) << ({bits} - depth)) - 1)"
    )
    leaves = flagged.filter(f"`exists` AND (settled OR depth = {bits})")
    slots = materialize(
        leaves.select(
            F.explode(F.expr(slot_range_sql)).alias("slot"),
            F.when(F.col("settled"), bucket).alias("bucket"),
        )
    )
    counts = slots.selectExpr(
        "count(*)", "count_if(bucket IS NULL)", "count_if(bucket.overflows)"
    )
    return _Level(bits, slots, *counts.first())


def _paginate_duplicates(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Assign duplicate rows to overflow pages, numbered per input partition to avoid task skew."""
    row_index = (
        F.row_number().over(Window.partitionBy("shard", "origin").orderBy("hash")) - 1
    )
    page = F.floor(row_index / F.expr(f"greatest({max_bytes} DIV n_bytes, 1)"))
    return duplicates.withColumn("shard", F.concat_ws("-", "shard", "origin", page))
