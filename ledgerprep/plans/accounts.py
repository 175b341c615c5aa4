"""Jobs that apply requests to the chart of accounts and store the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators import keyed_table, request_log
from ledgerprep.operators.keyed_table import KEY
from ledgerprep.plans.results import JobResult, finalise_job
from ledgerprep.session import run_concurrently
from ledgerprep.sources.outputs import write_table
from ledgerprep.sources.store import MergedTable, TableStore
from ledgerprep.sources.workspace import scratch_tables


def _latest_states(states: DataFrame) -> DataFrame:
    latest_state = F.max(F.struct("version", "status", "description")).alias("newest")
    return states.groupBy(KEY).agg(latest_state).select(KEY, "newest.*")


ACCOUNTS = MergedTable(
    "accounts",
    [KEY],
    _latest_states,
    live="status != 'deleted'",
    view=keyed_table.list_records,
)
REJECTED_REQUESTS = "refused_requests"

BULK_OPERATIONS: dict[
    str, Callable[[DataFrame, DataFrame], keyed_table.ApplyResult]
] = {
    "POST": keyed_table.insert,
    "PUT": keyed_table.update,
    "DELETE": keyed_table.delete,
}


def apply_verb(
    accounts: DataFrame, requests: DataFrame, verb: str, output_dir: str
) -> JobResult:
    """Apply the requests for one verb; write the new ``accounts`` and return the ``outcomes``."""
    result = BULK_OPERATIONS[verb](accounts, requests.filter(F.col("verb") == verb))
    _, outcomes = run_concurrently(
        accounts.sparkSession,
        lambda: write_table(result.table, f"{output_dir}/accounts"),
        lambda: write_table(result.outcomes, f"{output_dir}/outcomes"),
    )
    return finalise_job(outcomes, output_dir)


def replay_requests(
    initial_accounts: DataFrame, requests: DataFrame, store: TableStore, log_name: str
) -> DataFrame:
    """Replay a log against the stored accounts, record rejected requests, and return the new table.

    An empty store is seeded with ``initial_accounts``. Only accounts referenced in the log are
    replayed, and only changed accounts are written. A ``log_name`` that is already committed is
    skipped, so the job is safe to retry after an interruption.
    """
    if store.has_batch(log_name):
        return store.read(ACCOUNTS)
    is_initial_load = not store.has_table(ACCOUNTS.name)
    accounts = initial_accounts if is_initial_load else store.read(ACCOUNTS)
    with scratch_tables(store.spark), store.batch(log_name):
        referenced_accounts = accounts.join(
            requests.select(KEY).distinct(), KEY, "left_semi"
        )
        replayed = request_log.replay_log(referenced_accounts, requests)
        changes = request_log.latest_changes(replayed.filter("request_id IS NOT NULL"))
        changes = changes.withColumn("version", F.lit(store.version + 1))
        if is_initial_load:
            initial = accounts.selectExpr(
                KEY, "description", "'created' AS status", "0 AS version"
            )
            changes = changes.unionByName(initial)
        run_concurrently(
            store.spark,
            lambda: store.merge(ACCOUNTS, changes),
            lambda: store.append(
                REJECTED_REQUESTS, request_log.refused_requests(replayed)
            ),
        )
    return store.read(ACCOUNTS)
