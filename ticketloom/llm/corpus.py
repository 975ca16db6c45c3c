"""DataFrame helpers shared by the corpus operators."""

import threading
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketloom.operators.skew import lookup
from ticketloom.runtime import broadcast_if_small, materialize, get_max_group_rows
from ticketloom.sources.folders import Folder

_ARROW_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_or_create_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the committed Parquet table under ``path``, creating it with ``build`` if missing.

    Each attempt writes to its own directory, so partial output from an interrupted one is ignored.
    """
    table_dir = Folder(spark, path)
    committed = (
        name
        for name in table_dir.children("attempt-*")
        if table_dir.has(f"{name}/_SUCCESS")
    )
    attempt = next(committed, None)
    if attempt is None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        build().write.parquet(f"{path}/{attempt}")
    return spark.read.parquet(f"{path}/{attempt}")


def held_out() -> Column:
    """Flag the 20% of ids held out from classifier training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MiB, unless a limit is already configured.

    By default a batch of documents is at least ten times that size, and every task holds several
    off-heap copies of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF_KEY, str(2 << 20))


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any extra columns."""
    limit_arrow_batch_size(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names may contain special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Return the output schema for a grouped Arrow UDF. Input timestamps use another time zone."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` and ``text_hash`` marked ``kept`` in ``decisions``.

    Only rejected keys are joined, so full rows are shuffled at most once. Among rows that differ
    only in extra columns, the one whose string representation sorts first is kept.
    """
    key_stats = decisions.groupBy(F.struct("doc_id", "text_hash").alias("identity"))
    key_stats = key_stats.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    flagged_keys = checkpoint_and_clean_shuffle(
        key_stats.where("NOT kept OR n_rows > 1")
    )
    n_flagged_keys, n_duplicate_keys = flagged_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash())
    keyed = docs.select(
        join_key.alias("identity"), F.struct(*quoted_columns(docs)).alias("row")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    if n_duplicate_keys > 0 or n_flagged_keys > get_max_group_rows(docs.sparkSession):
        # This prunes duplicates before the shuffle, and a large join then reuses that shuffle.
        keyed = keyed.withColumn("copy", row_number).where("copy = 1")
    rejected_keys = broadcast_if_small(flagged_keys.where("NOT kept"), n_flagged_keys)
    return keyed.join(rejected_keys, "identity", "left_anti").select("row.*")


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately.

    The files can be as large as the corpus, and would otherwise remain until garbage collection.
    """
    conf = df.sparkSession.conf
    # A DataFrame captures this setting on creation, so the session value can be restored at once.
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
        conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)
    return materialize(df_with_cleanup)


def salt_skewed_keys(
    df: DataFrame, key: str, weight: Column, capacity: int, salt_cols: Sequence[str]
) -> DataFrame:
    """Salt each key into buckets whose total weight is at most roughly ``capacity``.

    Adds ``parts`` (the bucket count) and ``part`` (the salt). ``salt_cols`` must distinguish the
    rows within a key. ``df`` is scanned more than once.
    """
    bucket_counts = df.groupBy(key).agg(F.ceil(F.sum(weight) / capacity).alias("parts"))
    with_counts = lookup(df, bucket_counts.where("parts > 1"), [key], salt_cols).fillna(
        1, "parts"
    )
    return with_counts.withColumn("part", F.pmod(F.xxhash64(*salt_cols), "parts"))
