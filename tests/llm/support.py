"""Synthetic documents and helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Rows

SYLLABLES = {
    "ka": ("ka", "ri", "to", "mu", "se", "no", "ha", "yu", "shi", "ne"),
    "br": ("br", "ö", "ck", "sch", "el", "ung", "pf", "ä", "tz", "ig"),
    "жу": ("жу", "ра", "вл", "ик", "ов", "ст", "ны", "ём", "де", "ль"),
}

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "block",
    "text_hash",
    "row",
    "identity",
    "copy",
    "hash",
    "slot",
    "size",
    "n_bytes",
    "spans",
    "ids",
    "piece",
    "length",
    "family",
    "toxic",
    "lang_pred",
    "column0",
    "a.b",
    "segment",
    "term",
    "terms",
    "weight",
    "rank",
    "fingerprint",
    "key0",
    "version",
    "whitened",
)


def prose(seed: object, n_words: int = 80, language: str = "ka") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(str(seed))
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicate rows and duplicate ids."""
    long_text = prose("long", 40_000)
    return [
        (-7, prose("negative")),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "12 + 34 = 46"),
        (9005, long_text),
        (9006, long_text.upper()),
        (9007, prose("twice")),
        (9007, prose("twice")),
        (9008, prose("one text")),
        (9008, prose("another text")),
        (9009, "x" * 30_000),
        (None, prose("one text")),
        (None, prose("nameless")),
        (None, None),
        (2**62, "\0 é́ 😀 " + long_text[5000:9000]),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, n_partitions: int = 3, **extra_columns: Sequence
) -> DataFrame:
    """Build a repartitioned documents DataFrame that also contains ``CONFLICTING_COLUMNS``."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    columns = {"text": [text for _, text in rows], **extra_columns}
    table = pa.table(
        {"doc_id": ids} | {k: pa.array(v, pa.string()) for k, v in columns.items()}
    )
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def row_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    records = rows.select(*columns).collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(tuple, records))


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.first()[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).to_arrow_table()
