"""Corpus jobs over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Each job returns a report that is easy to store and compare, with long texts and token id sequences
replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.bpe import round_trip
from ticketloom.llm.corpus import held_out, read_corpus_table
from ticketloom.llm.curve_search import nearest_neighbours
from ticketloom.llm.exact_dedup import exact_duplicates
from ticketloom.llm.fingerprints import N_SAMPLES, fingerprint_texts
from ticketloom.llm.jaccard_join import near_duplicate_groups
from ticketloom.llm.language import fit_languages, identify_languages
from ticketloom.llm.lexical_index import LexicalIndex
from ticketloom.llm.lexical_search import N_RESULTS, search
from ticketloom.llm.licenses import fit_licenses, scan_licenses
from ticketloom.llm.packing import pack, token_pieces
from ticketloom.llm.sharding import SHARD_BYTES, write_shards
from ticketloom.llm.substring_dedup import repeated_spans
from ticketloom.llm.tokenizing import read_tokenizer
from ticketloom.llm.toxicity import fit_toxicity, score_toxicity
from ticketloom.llm.whitening import (
    finite_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from ticketloom.runtime import materialize, new_checkpoint_path

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out(), "score", "predicted", "n_toxic_windows")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence families from the notices in each document."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licenses(docs, fit_licenses(docs))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "mixture", "background"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return exact_duplicates(read_corpus_table(spark, data_dir), keep="largest")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def fingerprints(
    spark: SparkSession, data_dir: str, *, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Compute a compact fingerprint per document for estimating pairwise similarity."""
    return fingerprint_texts(read_corpus_table(spark, data_dir), n_samples=n_samples)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier documents."""
    return repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of both outputs."""
    return round_trip(
        read_corpus_table(spark, data_dir), read_tokenizer(tokenizer_file)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hash_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write documents to size-bounded shards and return a manifest of their contents.

    ``path`` defaults to a new subdirectory of the shared checkpoint directory.
    """
    path = path or new_checkpoint_path(spark, "shards")
    written = write_shards(
        read_corpus_table(spark, data_dir), path, max_bytes=max_bytes
    )
    sizes = written.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )
    return sizes.selectExpr(
        "*", "sum(n_bytes) OVER (PARTITION BY shard) AS shard_bytes"
    )


def curve_neighbours(
    spark: SparkSession, data_dir: str, *, query_every: int = 100
) -> DataFrame:
    """Find ten nearest neighbours for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, n_components: int = 4, levels: int = 256
) -> DataFrame:
    """Quantize embeddings to steps of 1 / ``levels`` and whiten their top principal components.

    The model is fitted on the ``n`` distinct quantized vectors so that duplicates don't bias the
    components. Returns one row per vector and component. ``deviation`` is exactly ``n`` squared
    times the squared distance from the mean, or null on 64-bit overflow.
    """
    vectors = finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    quantized_col = F.transform("embedding", lambda x: F.floor(levels * x))
    quantized = vectors.withColumn("embedding", quantized_col)
    deduplicated = materialize(
        quantized.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )
    model = fit_whitening(deduplicated, n_components)
    whitened = whiten(quantized, model).withColumn(
        "deviation", _scaled_squared_deviation(deduplicated, model.n_vectors)
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(identity_error(deduplicated, model)).alias("identity_error"),
    )


def _scaled_squared_deviation(training_vectors: DataFrame, n_vectors: int) -> Column:
    """Sum ``(n * x - total) ** 2`` over an integer ``embedding``.

    ``total`` is the per-dimension sum of ``training_vectors``.
    """
    by_dimension = training_vectors.select(F.posexplode("embedding")).groupBy("pos")
    sums = by_dimension.agg(
        F.sum(F.col("col").cast("decimal(28, 0)")).try_cast("long")
    ).collect()
    totals = F.lit([total for _, total in sorted(sums)]).cast("array<long>")

    def scaled_deviation(value: Column, total: Column) -> Column:
        long_value = F.coalesce(value, F.lit(0)).try_cast("long")
        return F.try_subtract(F.try_multiply(long_value, F.lit(n_vectors)), total)

    deviations = F.zip_with("embedding", totals, scaled_deviation)
    zero = F.lit(0).cast("long")
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )


def lexical_search(
    spark: SparkSession, data_dir: str, *, k: int = N_RESULTS
) -> DataFrame:
    """Return the top ``k`` documents by lexical relevance for each benchmark item."""
    index = LexicalIndex.build(read_corpus_table(spark, data_dir))
    items = read_corpus_table(spark, data_dir, "benchmark")
    ranking = search(index, items.selectExpr("item_id AS query_id", "text"), k)
    return ranking.withColumnRenamed("query_id", "item_id")


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return pack(
        checked_pieces(read_corpus_table(spark, data_dir), tokenizer_file).drop("ids")
    )


def checked_pieces(
    docs: DataFrame, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Tokenize ``docs`` into pieces for packing, each with a checksum of its token ids."""
    pieces = token_pieces(docs, read_tokenizer(tokenizer_file), end_id=EOS_TOKEN_ID)
    return pieces.select(
        *pieces.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )
