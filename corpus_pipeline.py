"""Build packed training sequences: language filtering, three deduplication stages, then packing.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output, and long
texts are never truncated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.corpus import held_out, read_corpus_table, get_or_create_table
from ticketloom.llm.exact_dedup import drop_exact_duplicates
from ticketloom.llm.jaccard_join import drop_near_duplicates
from ticketloom.llm.jobs import checked_pieces
from ticketloom.llm.language import fit_languages, filter_by_language
from ticketloom.llm.packing import assemble_sequences, pack_with_ids
from ticketloom.llm.substring_dedup import drop_repeated_spans
from ticketloom.runtime import new_checkpoint_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in unrecognised languages.

    The model is trained on the labelled rows of ``docs``. A null ``lang`` does not cause a row to
    be dropped.
    """
    return filter_by_language(docs, fit_languages(docs.filter(~held_out())))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Blank texts are all kept."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document and recompute ``n_chars`` if present.

    Documents whose entire text is removed are dropped.
    """
    deduped_df = drop_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per chunk with its token ids."""
    return pack_with_ids(checked_pieces(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet under ``folder``.

    The training sequences are written to ``sequences`` in the same folder, one row per sequence.

    Completed stages are skipped, so an interrupted run can be resumed, but different input requires
    a different ``folder``. Defaults to a new path under the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    folder = folder or new_checkpoint_path(spark, "corpus")
    for name, stage in STAGES:
        docs = get_or_create_table(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    get_or_create_table(spark, f"{folder}/sequences", partial(assemble_sequences, docs))
    return docs
