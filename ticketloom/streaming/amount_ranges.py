"""Exact streaming percentiles of claim amounts per retailer, without rescanning history.

Amounts are bucketed into fixed *ranges*, and Spark keeps two kinds of state. A retailer's
*directory* stores the count and sum of each non-empty range. A *page* stores the distinct amounts
of one retailer in one range. New claims update their pages and the directory, which then requests
the pages containing the median and the top-decile cutoff. No other pages are read, and even a
high-volume retailer's pages are distributed across the cluster.

Each state row costs a Python call, and most retailers have only one or two amounts per range.
Their directories therefore store the amounts *inline* and serve page requests directly. The
amounts spill to pages once there are too many to read in every micro-batch.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ticketloom.functions.numeric import split_cents
from ticketloom.operators.retailers import MEDIAN, TOP_DECILE, amount_percentiles
from ticketloom.streaming.runner import sum_within_partitions

# Range width is about a dollar near zero and about 1% of the amount far from zero.
_RANGES_PER_DOUBLING, _EVEN_UP_TO = 64, 100
# Maximum number of distinct amounts a directory stores inline before spilling to pages.
_MAX_INLINE_AMOUNTS = 1024

_PAGE_KEY = ["location_id", "amount_range"]
# These fields locate the requested page within the retailer's sorted amounts.
_REQUEST_FIELDS = ("n_amounts", "n_below", "cents_above", "rest_above")
_MESSAGE_COLUMNS = pd.Index([*_PAGE_KEY, "entries", "request", "page"])


def amount_range() -> Column:
    """Return the range index for ``amount``. The mapping is monotonically non-decreasing."""
    abs_index = F.floor(
        _RANGES_PER_DOUBLING * F.log2(1 + F.abs("amount") / _EVEN_UP_TO)
    )
    return (F.signum("amount") * abs_index).cast("int").alias("amount_range")


def build_page_messages(claims_df: DataFrame) -> DataFrame:
    """Update directory state from a stream of claims and return the resulting page messages.

    Each row has either new ``entries`` or a ``request`` for the page of its ``amount_range``.
    A request includes the ``page`` when the directory stores its amounts inline.
    """
    cents, remainder = split_cents("amount")
    valid_claims_df = claims_df.where("location_id IS NOT NULL").withColumns(
        {"cents": cents, "rest": remainder}
    )
    entries_df = valid_claims_df.select(
        "location_id", "amount", F.lit(1.0).alias("n"), "cents", "rest"
    )
    # Pack the values into one array, because each column is converted separately per retailer.
    entry = F.array("amount", amount_range(), "n", "cents", "rest").alias("entry")
    return _apply_with_state(
        sum_within_partitions(entries_df, ["location_id", "amount"]).select(
            "location_id", entry
        ),
        ["location_id"],
        _update_directory,
        "location_id string, amount_range int, entries binary, "
        "request array<double>, page array<array<double>>",
        "directory binary, held binary",
    )


def apply_page_messages(messages_df: DataFrame) -> DataFrame:
    """Apply the output of ``build_page_messages`` to page state and return the requested pages."""
    stored_pages_df = _apply_with_state(
        messages_df.where("page IS NULL").select(*_PAGE_KEY, "entries", "request"),
        _PAGE_KEY,
        _update_page,
        "location_id string, request array<double>, page array<array<double>>",
        "page binary",
    )
    return stored_pages_df.unionByName(
        messages_df.where("page IS NOT NULL").select(stored_pages_df.columns)
    )


def compute_percentiles(pages_df: DataFrame) -> DataFrame:
    """Compute the median and top-decile sum per ``location_id`` and ``n_amounts``."""
    # A batch whose claim amounts are all null repeats the previous batch's requests.
    pages_df = pages_df.dropDuplicates(["location_id", "request"])
    counts_df = pages_df.selectExpr(
        "location_id", "request", "explode(page) AS tally"
    ).selectExpr(
        "location_id",
        *(f"request[{i}] AS {name}" for i, name in enumerate(_REQUEST_FIELDS)),
        "tally[0] AS amount",
        "tally[1] AS n_claims",
        "n_below + tally[2] AS reached",
    )
    median, decile = amount_percentiles(
        F.col("amount"), F.col("reached"), F.col("n_amounts")
    )
    cents, remainder = (
        F.sum(part * F.col("n_claims")) + F.max_by(sum_above_col, "amount")
        for part, sum_above_col in zip(
            split_cents(decile.from_upper), ("cents_above", "rest_above")
        )
    )
    return counts_df.groupBy("location_id", "n_amounts").agg(
        median.of_group().alias("median_claim_amount"),
        (cents / 100 + remainder).alias("top_amount"),
    )


def _apply_with_state(
    df: DataFrame, keys: list[str], update_fn: Callable, output_schema: str, state: str
) -> DataFrame:
    return df.groupBy(keys).applyInPandasWithState(
        update_fn, output_schema, state, "append", GroupStateTimeout.NoTimeout
    )


def _update_directory(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one retailer's directory and yield its page messages.

    The ``held`` state field stores one inline (amount, count, range) row per distinct amount. It
    is null once the amounts have spilled to pages.
    """
    directory, inline_amounts = state.get if state.exists else (b"", b"")
    directory, inline_amounts = _table(directory, 4), (
        None if inline_amounts is None else _table(inline_amounts, 3)
    )
    for batch in batches:
        rows = np.array(batch["entry"].tolist(), float).reshape(-1, 5)
        rows = rows[~np.isnan(rows[:, 0])]
        directory, amounts = _merge_and_sum(directory, rows[:, 1:]), rows[:, [0, 2, 1]]
        if inline_amounts is not None:
            amounts = _merge_and_sum(inline_amounts, amounts, summed=1)
            inline_amounts = amounts if len(amounts) <= _MAX_INLINE_AMOUNTS else None
        if inline_amounts is None and len(amounts):
            ranges = np.unique(amounts[:, 2])
            entries = [
                amounts[amounts[:, 2] == range_id, :2].tobytes() for range_id in ranges
            ]
            yield _build_message_frame(key[0], ranges, entries=entries)
    if len(directory) == 0:
        return
    state.update(
        (
            directory.tobytes(),
            None if inline_amounts is None else inline_amounts.tobytes(),
        )
    )

    ranges, sums = directory[:, 0], directory[:, 1:]
    running_counts = sums[:, 0].cumsum()
    positions = (running_counts[-1] - 1) * np.array([MEDIAN, TOP_DECILE])
    ranks = np.append(np.floor(positions), np.ceil(positions))
    page_indices = np.unique(np.searchsorted(running_counts, ranks, side="right"))
    requests = [
        [running_counts[-1], sums[:i, 0].sum(), *sums[i + 1 :, 1:].sum(axis=0)]
        for i in page_indices
    ]
    pages = (
        None
        if inline_amounts is None
        else [
            _cumulative_counts(inline_amounts[inline_amounts[:, 2] == ranges[i], :2])
            for i in page_indices
        ]
    )
    yield _build_message_frame(
        key[0], ranges[page_indices], requests=requests, pages=pages
    )


def _build_message_frame(
    location_id: str,
    ranges: np.ndarray,
    entries: list[bytes] | None = None,
    requests: list[list] | None = None,
    pages: list[list] | None = None,
) -> pd.DataFrame:
    """Build a pandas DataFrame of page messages from a single object-dtype array.

    Constructing typed columns would cost more than the per-retailer computation itself.
    """
    data = np.empty((len(ranges), len(_MESSAGE_COLUMNS)), object)
    data[:, 0], data[:, 1] = location_id, ranges.astype(int)
    for column, values in enumerate((entries, requests, pages), 2):
        for row, value in enumerate(values or ()):
            data[row, column] = value
    return pd.DataFrame(data, columns=_MESSAGE_COLUMNS, dtype=object, copy=False)


def _update_page(
    key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    page = previous_page = _table(state.get[0] if state.exists else b"", 2)
    requests = []
    for batch in batches:
        if entries := b"".join(filter(None, batch["entries"])):
            page = _merge_and_sum(page, _table(entries, 2))
        requests += [
            list(request) for request in batch["request"] if request is not None
        ]
    if page is not previous_page:
        state.update((page.tobytes(),))
    if requests:
        response = {
            "location_id": key[:1],
            "request": [max(requests)],
            "page": [_cumulative_counts(page)],
        }
        yield pd.DataFrame(response)


def _cumulative_counts(page: np.ndarray) -> list[list[float]]:
    """Return each amount in a page with its count and cumulative count."""
    return np.column_stack([page, page[:, 1].cumsum()]).tolist()


def _table(buffer: bytes, width: int) -> np.ndarray:
    return np.frombuffer(buffer, float).reshape(-1, width)


def _merge_and_sum(
    table: np.ndarray, entries: np.ndarray, summed: int | None = None
) -> np.ndarray:
    """Merge two arrays keyed on their first column into one row per key, sorted by key.

    The first ``summed`` value columns are summed, or all of them by default.
    """
    rows = np.vstack([table, entries])
    _, first_indices, group_ids = np.unique(
        rows[:, 0], return_index=True, return_inverse=True
    )
    merged = rows[first_indices]
    for column in range(1, rows.shape[1])[:summed]:
        merged[:, column] = np.bincount(group_ids, rows[:, column])
    return merged
