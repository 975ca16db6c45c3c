"""Streaming ingestion of draw workbook deliveries."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators.draws import (
    delivered_draws,
    delivery_versions,
    describe_versions,
    undated_rows,
)
from ticketloom.plans.inputs import load_draws
from ticketloom.runtime import materialize
from ticketloom.sources.draw_tables import get_or_create_history_table
from ticketloom.sources.readers import stream_table
from ticketloom.sources.workbooks import (
    parse_workbooks,
    stream_workbook_folder,
    get_invalid_files,
)
from ticketloom.sources.workspace import Workspace
from ticketloom.streaming.runner import run_stream


def stream_draw_deliveries(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Upsert each new workbook into the draw history and quarantine invalid files and rows.

    Workbooks are read from the ``draw_workbooks`` table or a watched ``folder``. Arrival order
    doesn't matter: a stored draw is only replaced by a delivery with higher precedence.
    """
    workspace = workspace or Workspace(spark)
    history = load_draws(spark, data_dir)
    history_table = get_or_create_history_table(workspace, history.draws)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        token = f"batch {batch_id}"
        cells_df = materialize(parse_workbooks(batch_df, history.settings))
        workspace.quarantine("streamed_workbooks").append(
            get_invalid_files(cells_df), token
        )
        workspace.quarantine("streamed_workbook_rows").append(
            undated_rows(cells_df), token
        )
        history_table.upsert(delivery_versions(delivered_draws(cells_df)), token)

    if folder is None:
        workbooks_df = stream_table(spark, data_dir, "draw_workbooks")
    else:
        workbooks_df = stream_workbook_folder(spark, folder)
    run_stream(workbooks_df, workspace, "draw_history", upsert_batch)
    return describe_versions(history_table.read()).drop("action")
