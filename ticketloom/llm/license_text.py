"""Paragraph splitting, tokenization and n-gram extraction for the licence classifier."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph ends at a blank line, or at a line break after sentence-ending punctuation.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# A licence family covers all of its versions, so every number is normalized to this token.
NUMBER_TOKEN = "0"

_VERSION_PATTERN = r"v?\d+(?:\.\d+)*+"
_CLAUSE_BREAK_PATTERN = r"[.,;:()]|\bbut\b"
# Matches a negation closely followed by a licensing keyword, e.g. "not licensed under".
_NEGATION_PATTERN = (
    r"(?:\bn(?:ot|ever|either|or|o longer)|n['’]t)\s+"
    r"(?:in\b|(?:\w+\s+){0,2}(?:under|appl(?:y|ies|icable)|licensed|covered|subject|governed)\b)"
)


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Return one row per paragraph, with ``doc_id``, ``number`` and ``paragraph``."""
    paragraphs = F.split(F.col("text").cast("string"), PARAGRAPH_BREAK_PATTERN)
    return docs.select("doc_id", F.posexplode(paragraphs).alias("number", "paragraph"))


def tokenize_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Replace ``paragraph`` with a ``words`` array, dropping clauses that negate a licence."""
    normalized_text = F.replace(
        F.lower("paragraph"), F.lit("licence"), F.lit("license")
    )
    normalized_df = paragraphs.withColumn(
        "words",
        F.regexp_replace(normalized_text, _VERSION_PATTERN, f" {NUMBER_TOKEN} "),
    )
    clauses = F.filter(
        F.split("words", _CLAUSE_BREAK_PATTERN),
        lambda clause: ~clause.rlike(_NEGATION_PATTERN),
    )
    non_negated_text = F.when(
        F.col("words").rlike(_NEGATION_PATTERN), F.array_join(clauses, " ")
    )
    words = F.split(non_negated_text.otherwise(F.col("words")), r"[^\p{L}\p{N}]+")
    return normalized_df.withColumn("words", F.array_remove(words, "")).drop(
        "paragraph"
    )


def content_ngrams() -> Column:
    """Return the distinct unigrams and bigrams of ``words``.

    N-grams that consist only of stop words and numbers are excluded.
    """
    stop_words = [NUMBER_TOKEN, *StopWordsRemover.loadDefaultStopWords("english")]
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    stop_words_array = F.split(F.lit(" ".join(stop_words)), " ")
    return F.filter(
        F.array_union("words", bigrams),
        lambda ngram: F.size(F.array_except(F.split(ngram, " "), stop_words_array)) > 0,
    )


def explode_known_ngrams(
    tokenized_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Explode ``words`` into one row per unigram or bigram that is in the vocabulary."""
    key_cols = [name for name in tokenized_df.columns if name != "words"]
    word_pairs_df = tokenized_df.selectExpr(
        *key_cols,
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, after)",
    )
    prefixes_df = vocabulary_df.selectExpr("substring_index(gram, ' ', 1) AS word")
    ngrams_df = word_pairs_df.join(
        F.broadcast(prefixes_df), "word", "left_semi"
    ).selectExpr(*key_cols, "explode(array(word, concat(word, ' ', after))) AS gram")
    return ngrams_df.join(
        F.broadcast(vocabulary_df.select("gram")), "gram", "left_semi"
    )
