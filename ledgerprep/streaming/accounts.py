"""Streaming job that maintains the chart of accounts, handling late and duplicate requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.operators import request_log
from ledgerprep.operators.keyed_table import KEY
from ledgerprep.sources.store import MergedTable, TableStore
from ledgerprep.streaming.runner import start_merging

ACCOUNTS = MergedTable(
    "decisive_requests",
    [KEY],
    request_log.compact_log,
    view=request_log.table_from_compact_log,
)


def start_account_table(
    requests: DataFrame,
    initial_accounts: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the accounts table as if all requests so far were applied in event-time order.

    A late request can change the outcome of later ones, so a snapshot of the accounts is not
    enough. Store a compacted log of the requests that can still affect each account, and derive
    the accounts on read.
    """

    def apply_batch(batch_df: DataFrame, store: TableStore) -> None:
        if not store.has_table(ACCOUNTS.name):
            batch_df = request_log.with_initial_rows(batch_df, initial_accounts)
        store.merge(ACCOUNTS, batch_df)

    return start_merging(
        request_log.change_requests(requests), output_dir, apply_batch, interval
    )
