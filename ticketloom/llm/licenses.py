"""Licence notice detection with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression on binary unigram and bigram features scores each licence family
against ``unknown``, so a paragraph can match several families. The temperature and the ``unknown``
bias are calibrated on held-out phrasings and on notices with masked licence names, which simulate
unseen families. Each prediction must then be confirmed by template matching against one of the
family's notices, where n-grams shared by fewer families have higher weights.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketloom.llm.license_notices import NOTICE_FORMATS, HARD_NEGATIVES, NOTICES
from ticketloom.llm.license_text import (
    content_ngrams,
    explode_known_ngrams,
    split_paragraphs,
    tokenize_paragraphs,
)
from ticketloom.runtime import materialize

UNKNOWN = "unknown"
MIN_PROBABILITY, MIN_SIMILARITY = 0.5, 0.6

_VARIANTS_PER_FORMAT = 6
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier, in which class 0 is ``unknown``.

    ``weights`` holds each ``gram`` and its per-class ``weights``. ``templates`` holds each class
    ``label`` and, for each of its ``notices``, a map from n-gram to discriminative weight. The size
    of both tables depends on the notices, not on the corpus.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    temperature: float
    weights: DataFrame
    templates: DataFrame


def fit_licenses(
    background: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    background_rows: int = 500,
) -> LicenseModel:
    """Train the classifier on augmented ``notices`` and on negative examples.

    The negatives are single words from the notices, notices with masked licence names, hard
    negatives, and up to ``background_rows`` paragraphs sampled from that many ``background``
    documents, excluding paragraphs that resemble a notice. ``background`` may be empty.
    """
    spark = background.sparkSession
    classes = [UNKNOWN, *notices]
    notice_rows = [
        [label, text]
        for label, family in enumerate(notices, 1)
        for text in notices[family]
    ]
    notices_df = _literal_table(spark, notice_rows, label="int", paragraph="string")
    templates_df = materialize(_build_templates(notices_df))
    vocabulary_df = templates_df.selectExpr(
        "explode(flatten(transform(notices, x -> map_keys(x))))"
    )
    vocabulary_df = materialize(vocabulary_df.toDF("gram").distinct())

    negatives_df = _sample_negative_examples(background, templates_df, background_rows)
    examples_df = _augment_notices(notices_df, templates_df).unionByName(negatives_df)
    examples_df = materialize(
        examples_df.withColumn("example", F.xxhash64(*examples_df.columns)).distinct()
    )
    grouped_ngrams = explode_known_ngrams(examples_df, vocabulary_df).groupBy("example")
    examples_df = examples_df.join(
        grouped_ngrams.agg(F.collect_set("gram").alias("grams")), "example", "left"
    )
    examples_df = examples_df.withColumn("grams", F.coalesce("grams", F.array()))
    # Only a few thousand rows: sort them in one partition so the fit is the same on any cluster.
    examples_df = materialize(
        examples_df.repartition(1).sortWithinPartitions("example")
    )

    is_held_out = F.col("variant") % len(NOTICE_FORMATS) == len(NOTICE_FORMATS) - 1
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(examples_df)
    estimator = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(examples_df.filter(~is_held_out)))
    ngram_weights = zip(
        vectorizer.vocabulary, lr_model.coefficientMatrix.toArray().T.round(5).tolist()
    )
    weights_df = materialize(
        _literal_table(spark, ngram_weights, gram="string", weights="array<double>")
    )
    model = LicenseModel(
        classes, lr_model.interceptVector.tolist(), 1.0, weights_df, templates_df
    )
    return _calibrate_model(
        model, examples_df.filter(is_held_out).select("example", "label", "words")
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per paragraph and family that reaches ``min_probability`` against ``unknown``.

    The columns are ``doc_id``, the 0-based paragraph ``number``, ``family``, ``probability``,
    ``evidence`` (the matched weight of the best template) and ``similarity`` (that weight as a
    fraction of the template's total). A family is ``confirmed`` if it reaches ``min_similarity``,
    unless its matched n-grams are a strict subset of those of another family that also does.
    """
    paragraphs_df = split_paragraphs(docs).withColumn(
        "fingerprint", F.xxhash64("paragraph")
    )
    scored_df = _compute_log_odds(tokenize_paragraphs(paragraphs_df), model).selectExpr(
        "*", "posexplode(log_odds)"
    )
    predictions_df = scored_df.withColumns(
        {"label": F.col("pos") + 1, "probability": _sigmoid("col")}
    )
    predictions_df = predictions_df.filter(F.col("probability") >= min_probability)
    matches_df = predictions_df.join(F.broadcast(model.templates), "label").withColumn(
        "match", F.array_max(_match_notices(min_similarity))
    )
    paragraph_window = Window.partitionBy("doc_id", "number", "fingerprint")
    candidate_matches = F.collect_list(
        F.expr("if(match.is_close, match.grams, NULL)")
    ).over(paragraph_window)
    is_strict_subset = (
        "size(rival) > size(match.grams) AND size(array_except(match.grams, rival)) = 0"
    )
    return matches_df.withColumn("rivals", candidate_matches).select(
        "doc_id",
        "number",
        _literal_array_element(model.classes, F.col("label")).alias("family"),
        "probability",
        "match.evidence",
        "match.similarity",
        F.expr(
            f"match.is_close AND NOT exists(rivals, rival -> {is_strict_subset}) AS confirmed"
        ),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **thresholds: float
) -> DataFrame:
    """Return the best confirmed ``family``, all ``families`` and ``n_notices`` per ``doc_id``.

    The best notice has the highest evidence, with ties broken by paragraph number, then by family
    name. ``probability`` and ``similarity`` come from that notice. If there is none, e.g. for a
    null or empty text, they are null and the family is ``unknown``. A licence that is only
    mentioned by name also counts.

    Every paragraph is classified regardless of text length, and ``thresholds`` are passed to
    ``classify_paragraphs``. Rows with the same ID, including null, are treated as one document, and
    duplicate rows have no effect. Extra columns are ignored, and empty input returns no rows.
    """
    confirmed_df = classify_paragraphs(docs, model, **thresholds).filter("confirmed")
    notice_expr = "struct(-evidence, number, family, probability, similarity) AS notice"
    all_docs_df = confirmed_df.selectExpr("doc_id", notice_expr).unionByName(
        docs.select("doc_id"), True
    )
    doc_summary_df = all_docs_df.groupBy("doc_id").agg(
        F.min("notice").alias("best"),
        F.array_sort(F.collect_set("notice.family")).alias("families"),
        F.count("notice").alias("n_notices"),
    )
    family = F.coalesce("best.family", F.lit(UNKNOWN)).alias("family")
    return doc_summary_df.select(
        "doc_id", family, "best.probability", "best.similarity", "families", "n_notices"
    )


def _build_templates(notices_df: DataFrame) -> DataFrame:
    """Build a map from n-gram to weight for each notice, grouped by label.

    The weight is ``1 / n**2``, where n is the number of families and formats containing the n-gram.
    """
    format_rows = [
        [-i, notice_format] for i, notice_format in enumerate(NOTICE_FORMATS)
    ]
    texts_df = notices_df.union(
        _literal_table(notices_df.sparkSession, format_rows, a="int", b="string")
    )
    ngrams_df = tokenize_paragraphs(texts_df).select(
        "label", "words", F.explode(content_ngrams()).alias("gram")
    )
    weight = F.pow(F.size(F.collect_set("label").over(Window.partitionBy("gram"))), -2)
    grouped_ngrams = (
        ngrams_df.withColumn("weight", weight)
        .filter("label > 0")
        .groupBy("label", "words")
    )
    weight_map = F.map_from_entries(
        F.sort_array(F.collect_set(F.struct("gram", "weight")))
    )
    notice_weights_df = grouped_ngrams.agg(weight_map.alias("notice"))
    return notice_weights_df.groupBy("label").agg(
        F.collect_list("notice").alias("notices")
    )


def _match_notices(min_similarity: float) -> Column:
    """Match ``grams`` against each of ``notices``. The largest struct is the best match."""

    def sum_weights(ngrams: Column, notice: Column) -> Column:
        return F.aggregate(ngrams, F.lit(0.0), lambda acc, ngram: acc + notice[ngram])

    def match_notice(notice: Column) -> Column:
        matched_ngrams = F.array_intersect(F.map_keys(notice), "grams")
        similarity = sum_weights(matched_ngrams, notice) / sum_weights(
            F.map_keys(notice), notice
        )
        return F.struct(
            (similarity >= min_similarity).alias("is_close"),
            F.round(sum_weights(matched_ngrams, notice), 6).alias("evidence"),
            similarity.alias("similarity"),
            matched_ngrams.alias("grams"),
        )

    return F.transform("notices", match_notice)


def _compute_log_odds(tokenized_df: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's in-vocabulary ``grams`` and per-family ``log_odds`` against ``unknown``.

    Rows with no in-vocabulary n-grams are dropped.
    """
    key_cols = [name for name in tokenized_df.columns if name != "words"]
    grouped_ngrams = explode_known_ngrams(tokenized_df, model.weights).groupBy(key_cols)
    distinct_ngrams_df = grouped_ngrams.agg(
        F.explode(F.collect_set("gram")).alias("gram")
    )
    # Weights have five decimals, so rounding the sum to five makes it independent of row order.
    log_odds_sql = ", ".join(
        f"(round(sum(weights[{label}] - weights[0]), 5) + {intercept - model.intercepts[0]!r}D)"
        f" / {model.temperature!r}D"
        for label, intercept in enumerate(model.intercepts[1:], 1)
    )
    grouped_weights = distinct_ngrams_df.join(
        F.broadcast(model.weights), "gram"
    ).groupBy(key_cols)
    return grouped_weights.agg(
        F.collect_list("gram").alias("grams"),
        F.expr(f"array({log_odds_sql}) AS log_odds"),
    )


def _sigmoid(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))


def _augment_notices(notices_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Generate ``(label, variant, words)`` examples by applying notice formats and word dropout."""
    tokenized_df = tokenize_paragraphs(notices_df).join(
        F.broadcast(templates_df), "label"
    )
    license_names_sql = "flatten(transform(notices, x -> map_keys(map_filter(x, (_, weight) -> weight = 1))))"
    masked_words = F.expr(
        f"transform(words, word -> if(array_contains({license_names_sql}, word), 'x', word))"
    )
    masked_df = tokenized_df.withColumn("words", masked_words).withColumn(
        "grams", content_ngrams()
    )
    masked_df = masked_df.filter(F.array_max(_match_notices(0)["similarity"]) < 0.2)
    hard_negative_rows = [[0, text] for text in ("", *HARD_NEGATIVES)]
    texts_df = notices_df.union(
        masked_df.selectExpr("0", "array_join(words, ' ')")
    ).union(
        _literal_table(
            notices_df.sparkSession, hard_negative_rows, label="int", paragraph="string"
        )
    )
    last_variant = F.lit(_VARIANTS_PER_FORMAT * len(NOTICE_FORMATS) - 1)
    variants_df = texts_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), last_variant))
    )
    notice_format = _literal_array_element(
        NOTICE_FORMATS, F.col("variant") % len(NOTICE_FORMATS)
    )
    formatted_df = variants_df.withColumn(
        "paragraph", F.replace(notice_format, F.lit("{}"), "paragraph")
    )

    def should_keep_word(word: Column, position: Column) -> Column:
        is_dropped = F.pmod(F.xxhash64("words", "variant", position), F.lit(12)) == 0
        return (2 * F.col("variant") < last_variant) | ~is_dropped

    augmented_df = tokenize_paragraphs(formatted_df).withColumn(
        "words", F.filter("words", should_keep_word)
    )
    unigram_negatives_df = tokenized_df.selectExpr("posexplode(words)").selectExpr(
        "0", "pos", "array(col)"
    )
    return augmented_df.select("label", "variant", "words").union(unigram_negatives_df)


def _sample_negative_examples(
    docs: DataFrame, templates_df: DataFrame, n_rows: int
) -> DataFrame:
    """Sample paragraphs with similarity below 0.5 to every notice as ``unknown`` examples."""
    doc_hash = F.xxhash64("doc_id")
    lowest_hashes_df = docs.select(doc_hash.alias("luck")).orderBy("luck").limit(n_rows)
    sampled_docs_df = docs.filter(
        doc_hash <= lowest_hashes_df.agg(F.max("luck")).first()[0]
    )
    tokenized_df = tokenize_paragraphs(
        split_paragraphs(sampled_docs_df).orderBy(F.xxhash64("paragraph")).limit(n_rows)
    )
    all_notices = templates_df.agg(F.flatten(F.collect_list("notices"))).scalar()
    candidates_df = materialize(tokenized_df.withColumn("grams", content_ngrams()))
    candidates_df = candidates_df.withColumn("notices", all_notices)
    return candidates_df.filter(
        ~F.array_max(_match_notices(0.5))["is_close"]
    ).selectExpr(
        "0 AS label", f"pmod(hash(words), {len(NOTICE_FORMATS)}) AS variant", "words"
    )


def _calibrate_model(model: LicenseModel, held_out_df: DataFrame) -> LicenseModel:
    """Grid-search the temperature and ``unknown`` intercept shift for the lowest held-out log loss.

    Positive examples use the log-odds of their own family; negatives use the highest log-odds.
    """
    grid_df = _compute_log_odds(held_out_df, model)
    for name, values in {
        "temperature": _TEMPERATURES,
        "shift": _UNKNOWN_SHIFTS,
    }.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(values))))
    negative_margin_sql = (
        "if(label > 0, shift - log_odds[label - 1], array_max(log_odds) - shift)"
    )
    loss = F.expr(f"avg(log1p(exp({negative_margin_sql} / temperature))) AS loss")
    losses_df = grid_df.groupBy("temperature", "shift").agg(loss)
    best_params = losses_df.orderBy("loss", "temperature", "shift").first()
    intercepts = [model.intercepts[0] + best_params.shift, *model.intercepts[1:]]
    return replace(model, intercepts=intercepts, temperature=best_params.temperature)


def _literal_array_element(values: Sequence[str], position: Column) -> Column:
    return F.get(F.lit(list(values)), position.cast("int"))


def _literal_table(
    spark: SparkSession, rows: Sequence[Sequence], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a JSON literal, so executors need no Python workers."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records_json = F.lit(json.dumps([dict(zip(column_types, row)) for row in rows]))
    parsed = F.from_json(records_json, f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
