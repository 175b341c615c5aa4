"""Tests for keyed table operations on tables other than the chart of accounts."""

from datetime import timedelta

import pytest

from ledgerprep import cli
from ledgerprep.operators import keyed_table
from ledgerprep.plans.header_mapping import update_header_mapping
from tests.support.compare import assert_rows
from tests.support.tables import BASE_TIMESTAMP, make_dataframe

RATES_LAYOUT = keyed_table.TableSpec(("base", "quote"), ("rate", "desk"), "id", "at")


@pytest.fixture
def rates(spark):
    rows = [("EUR", "USD", 1.1, "a"), ("EUR", "GBP", 0.8, None)]
    return spark.createDataFrame(
        rows, "base string, quote string, rate double, desk string"
    )


def requests(spark, *rows):
    schema = "id int, at int, verb string, base string, quote string, rate double, desk string"
    return spark.createDataFrame([(n, 0, *row) for n, row in enumerate(rows)], schema)


def test_batch_operations_with_composite_key_and_multiple_value_columns(spark, rates):
    rows = [
        ("EUR", "USD", 2.0, "b"),
        ("USD", "EUR", 3.0, "c"),
        ("EUR", "GBP", 4.0, None),
    ]
    batch_df = requests(spark, *(("any", *row) for row in rows))
    lookup_df = keyed_table.lookup(rates, batch_df, RATES_LAYOUT).select(
        "id", "status", "rate"
    )
    assert_rows(
        lookup_df, [(0, "found", 1.1), (1, "not_found", None), (2, "found", 0.8)]
    )
    usd, gbp = rates.collect()
    for operation, statuses, expected_rows in [
        (keyed_table.insert, ["conflict", "created", "invalid"], [usd, gbp, rows[1]]),
        (keyed_table.update, ["updated", "not_found", "invalid"], [rows[0], gbp]),
        (keyed_table.delete, ["deleted", "not_found", "deleted"], []),
    ]:
        result = operation(rates, batch_df, RATES_LAYOUT)
        assert_rows(result.outcomes.select("id", "status"), enumerate(statuses))
        assert_rows(result.table, expected_rows)


def test_cli_applies_request_log_with_mixed_operations(spark, rates, tmp_path):
    rates.write.parquet(f"{tmp_path}/rates")
    requests(
        spark,
        ("UPSERT", "EUR", "USD", 1.2, "b"),
        ("DELETE", "EUR", "GBP", None, None),
        ("UPSERT", "EUR", "GBP", 0.9, "c"),
        ("POST", "EUR", "GBP", 7.0, "d"),
        ("PUT", "EUR", "USD", None, "e"),
        ("GET", "EUR", None, None, None),
    ).write.parquet(f"{tmp_path}/log")
    options = (
        "--keys base quote --values rate desk --request-id id --requested-at at --table"
    )
    paths = [f"{tmp_path}/{name}" for name in ("log", "out", "rates")]
    cli.main(["apply-requests", *paths[:2], *options.split(), paths[2]])

    statuses = ["updated", "deleted", "created", "conflict", "invalid", "invalid"]
    outcomes_df, table_df = (
        spark.read.parquet(f"{paths[1]}/{name}") for name in ("outcomes", "table")
    )
    assert_rows(outcomes_df.select("id", "status"), enumerate(statuses))
    assert_rows(table_df, [("EUR", "USD", 1.2, "b"), ("EUR", "GBP", 0.9, "c")])
    invalid_df = spark.read.json(f"{paths[1]}/invalid_requests")
    assert_rows(
        invalid_df.select("id", "reason"), [(4, "rate is null"), (5, "quote is null")]
    )


def test_header_mapping_is_updated_per_feed_in_arrival_order(spark, tmp_path):
    feeds = {1: "A", 2: "A", 3: "B", 4: None}
    extracts = [
        {"extract_id": n, "feed": feed, "received_at": BASE_TIMESTAMP - timedelta(n)}
        for n, feed in feeds.items()
    ]
    cases = [
        (1, "amt", None, "found", "Functional Amount"),
        (1, "Amt", "Functional Amount", "updated", "Functional Amount"),
        (1, "x", "none", "deleted", None),
        (1, "x", "none", "not_found", None),
        (2, "AMT.", None, "not_found", None),
        (2, " Amt", "Functional Amount", "created", "Functional Amount"),
        (2, "x", "", "created", ""),
        (2, "# ?", "Period", "invalid", None),
        (3, "amt", None, "not_found", None),
        (4, "amt", "Period", "invalid", None),
        (5, "amt", None, "invalid", None),
    ]
    headers = [
        {
            "sample_id": n,
            "extract_id": extract_id,
            "header_text": text,
            "confirmed_name": name,
        }
        for n, (extract_id, text, name, _, _) in enumerate(cases)
    ]
    result = update_header_mapping(
        make_dataframe(spark, "header_samples", headers),
        make_dataframe(spark, "extracts", extracts),
        str(tmp_path),
    )
    outcomes_df = result.rows.select("sample_id", "status", "mapped_name")
    assert_rows(outcomes_df, [(n, *case[3:]) for n, case in enumerate(cases)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/table"), [("A", "amt", "Functional Amount")]
    )
    assert_rows(
        result.reports["invalid_requests"].select("sample_id", "reason"),
        [(7, "label is blank"), (9, "feed is null"), (10, "feed is null")],
    )
