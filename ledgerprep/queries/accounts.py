"""Lookup, insert, update and delete queries for the chart of accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import keyed_table, request_log
from ledgerprep.plans.accounts import apply_verb, replay_requests
from ledgerprep.queries.sql import REPLAYED_REQUESTS_CTE
from ledgerprep.sources.outputs import write_json_records, write_table
from ledgerprep.sources.store import TableStore
from ledgerprep.sources.tables import load_table
from ledgerprep.sources.workspace import new_work_path


def _load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "gl_accounts")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "account_requests")


def _apply_requests(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    output_dir = new_work_path(spark, f"accounts_after_{verb.lower()}")
    return apply_verb(
        _load_accounts(spark, data_dir),
        _load_requests(spark, data_dir),
        verb,
        output_dir,
    ).rows


def _batch_sql(verb: str) -> str:
    return f"""
    FROM (SELECT DISTINCT * FROM account_requests WHERE verb = '{verb}') r
    LEFT JOIN gl_accounts a ON a.account_number = r.account_number
    WINDOW number AS (PARTITION BY r.account_number ORDER BY requested_at, request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    """


def account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all accounts as JSON records and return the exported rows."""
    records = keyed_table.list_records(_load_accounts(spark, data_dir))
    return write_json_records(records, new_work_path(spark, "account_list"))


ACCOUNT_LIST_SQL = "SELECT account_number, description FROM gl_accounts"


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each GET request against the unmodified chart of accounts."""
    lookups = _load_requests(spark, data_dir).filter("verb = 'GET'")
    return keyed_table.lookup(_load_accounts(spark, data_dir), lookups)


ACCOUNT_LOOKUP_SQL = f"""
SELECT request_id, r.account_number,
    if(a.account_number IS NULL, 'not_found', 'found') AS status, a.description
{_batch_sql("GET")}
"""


def account_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all POST requests, write the updated chart and return each request's outcome."""
    return _apply_requests(spark, data_dir, "POST")


ACCOUNT_INSERT_SQL = f"""
SELECT request_id, r.account_number,
    CASE WHEN r.account_number IS NULL OR r.description IS NULL THEN 'invalid'
        WHEN a.account_number IS NULL AND request_id =
            first_value(if(r.description IS NULL, NULL, request_id) IGNORE NULLS) OVER number
        THEN 'created' ELSE 'conflict' END AS status,
    CASE WHEN a.account_number IS NOT NULL THEN a.description
        WHEN r.account_number IS NOT NULL THEN first_value(r.description IGNORE NULLS) OVER number
    END AS final_description
{_batch_sql("POST")}
"""


def account_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all PUT requests, write the updated chart and return each request's outcome."""
    return _apply_requests(spark, data_dir, "PUT")


ACCOUNT_UPDATE_SQL = f"""
SELECT request_id, r.account_number,
    CASE WHEN a.account_number IS NULL THEN 'not_found'
        WHEN r.description IS NULL THEN 'invalid' ELSE 'updated' END AS status,
    if(a.account_number IS NULL, NULL,
       coalesce(last_value(r.description IGNORE NULLS) OVER number, a.description))
        AS final_description
{_batch_sql("PUT")}
"""


def account_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all DELETE requests, write the updated chart and return each request's outcome."""
    return _apply_requests(spark, data_dir, "DELETE")


ACCOUNT_DELETE_SQL = f"""
SELECT request_id, r.account_number,
    if(a.account_number IS NOT NULL AND row_number() OVER number = 1, 'deleted', 'not_found')
        AS status
{_batch_sql("DELETE")}
"""


def account_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome when the request log is replayed in order."""
    return request_log.request_outcomes(
        _load_accounts(spark, data_dir), _load_requests(spark, data_dir)
    )


ACCOUNT_REQUEST_OUTCOMES_SQL = f"""
WITH RECURSIVE {REPLAYED_REQUESTS_CTE}
SELECT request_id, status,
    if(status IN ('found', 'created', 'updated'), description, NULL) AS description
FROM served WHERE request_id IS NOT NULL
"""


def account_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log and return the stored chart. Rejected requests are stored with their reasons."""
    store = TableStore(spark, new_work_path(spark, "account_table_replay"))
    accounts = _load_accounts(spark, data_dir)
    requests = _load_requests(spark, data_dir)
    return replay_requests(accounts, requests, store, log_name="account_requests")


ACCOUNT_TABLE_REPLAY_SQL = f"""
WITH RECURSIVE {REPLAYED_REQUESTS_CTE}
SELECT account_number, description FROM changes
QUALIFY turn = max(turn) OVER (PARTITION BY account_number) AND status <> 'deleted'
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every account version with its validity interval (SCD Type 2)."""
    history = request_log.account_history(
        _load_accounts(spark, data_dir), _load_requests(spark, data_dir)
    )
    return write_table(history, new_work_path(spark, "account_history"))


ACCOUNT_HISTORY_SQL = f"""
WITH RECURSIVE {REPLAYED_REQUESTS_CTE}
SELECT account_number, count(*) FILTER (status <> 'deleted') OVER account AS version_no,
    description, requested_at AS valid_from, lead(requested_at) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY account_number ORDER BY turn) QUALIFY status <> 'deleted'
"""


def postings_to_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal lines whose account was in a deleted state as of the line's export time."""
    return request_log.postings_to_deleted_accounts(
        load_table(spark, data_dir, "journal_lines"),
        _load_accounts(spark, data_dir),
        _load_requests(spark, data_dir),
    )


POSTINGS_TO_DELETED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {REPLAYED_REQUESTS_CTE}
SELECT line_id, gl_account_number, request_id, requested_at AS deleted_at
FROM journal_lines
JOIN changes ON account_number = gl_account_number AND requested_at <= exported_at
QUALIFY turn = max(turn) OVER (PARTITION BY line_id) AND status = 'deleted'
"""
