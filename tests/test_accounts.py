import pytest

from ledgerprep.operators import keyed_table, request_log
from ledgerprep.plans.accounts import apply_verb
from ledgerprep.sources.tables import load_table
from tests.support.compare import assert_rows
from tests.support.tables import BASE_TIMESTAMP, make_dataframe

CHART_OF_ACCOUNTS = {"1010": "Bank", "2010": None}


@pytest.fixture
def chart(spark):
    rows = [
        {"account_number": number, "description": text}
        for number, text in CHART_OF_ACCOUNTS.items()
    ]
    return make_dataframe(spark, "gl_accounts", rows)


def log(spark, requests):
    """Create a request log with identical timestamps, so request IDs preserve the given order."""
    rows = [
        {
            "request_id": n,
            "requested_at": BASE_TIMESTAMP,
            "verb": v,
            "account_number": a,
            "description": d,
        }
        for n, (v, a, d) in enumerate(requests)
    ]
    return make_dataframe(spark, "account_requests", rows[::-1] + rows[:1])


def collect_statuses(outcomes_df):
    return [row.status for row in outcomes_df.orderBy("request_id").collect()]


def test_lookup_requires_exact_key_match(spark, chart):
    requests_df = log(
        spark, [("GET", number, None) for number in ("2010", "1010 ", None)]
    )
    assert collect_statuses(keyed_table.lookup(chart, requests_df)) == [
        "found",
        "not_found",
        "not_found",
    ]


@pytest.mark.parametrize(
    ("verb", "requests", "expected", "table"),
    [
        (
            "POST",
            [("30", None), ("30", ""), ("30", "y"), ("2010", "z"), (None, "z")],
            ["invalid", "created", "conflict", "conflict", "invalid"],
            CHART_OF_ACCOUNTS | {"30": ""},
        ),
        (
            "PUT",
            [("1010", "x"), ("1010", "y"), ("1010", None), ("30", None)],
            ["updated", "updated", "invalid", "not_found"],
            CHART_OF_ACCOUNTS | {"1010": "y"},
        ),
        (
            "DELETE",
            [("1010", None), ("1010", None), ("30", None), (None, None)],
            ["deleted", "not_found", "not_found", "not_found"],
            {"2010": None},
        ),
    ],
)
def test_single_verb_batch_returns_statuses_and_updates_table(
    spark, chart, tmp_path, verb, requests, expected, table
):
    batch_df = log(spark, [(verb, *request) for request in requests])
    assert (
        collect_statuses(apply_verb(chart, batch_df, verb, str(tmp_path)).rows)
        == expected
    )
    assert collect_statuses(request_log.request_outcomes(chart, batch_df)) == expected
    assert_rows(spark.read.parquet(f"{tmp_path}/accounts"), table.items())


def test_version_numbers_keep_incrementing_after_delete(spark, chart):
    changes = [("PUT", "Bank"), ("DELETE", None), ("PUT", "lost"), ("POST", "New")]
    history_df = request_log.account_history(
        chart, log(spark, [(v, "1010", d) for v, d in changes])
    )
    assert_rows(
        history_df,
        [
            ("1010", 1, "Bank", None, BASE_TIMESTAMP),
            ("1010", 2, "Bank", BASE_TIMESTAMP, BASE_TIMESTAMP),
            ("1010", 3, "New", BASE_TIMESTAMP, None),
            ("2010", 1, None, None, None),
        ],
    )


def test_log_compaction_reduces_rows_and_preserves_final_state(spark, awkward_dir):
    accounts_df = load_table(spark, awkward_dir, "gl_accounts")
    requests_df = load_table(spark, awkward_dir, "account_requests")
    full_log_df = request_log.with_initial_rows(
        request_log.change_requests(requests_df), accounts_df
    )
    compacted_log_df = request_log.compact_log(full_log_df)
    assert compacted_log_df.count() < full_log_df.count() / 3
    replayed_df = request_log.final_table(
        request_log.replay_log(accounts_df, requests_df)
    )
    rebuilt_df = keyed_table.list_records(
        request_log.table_from_compact_log(compacted_log_df)
    )
    assert_rows(rebuilt_df, replayed_df.collect())
