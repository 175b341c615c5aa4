"""Bulk lookups, inserts, updates and deletes on any keyed table, such as the chart of accounts.

A :class:`TableSpec` defines the table's key and value columns. A request has those columns plus an
id and a timestamp; rows with the same id are duplicates. Requests are applied in order of
timestamp, then id, and keys are compared exactly.

In a batch with one operation type, a single request determines the result for each key, so it can
be found by aggregation without sorting. For mixed operations, see
:mod:`ledgerprep.operators.request_log`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.functions.columns import quoted
from ledgerprep.operators.skew import lookup_join

KEY = "account_number"


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


@dataclass(frozen=True)
class TableSpec:
    """Column names for a table and its requests. The table's ``keys`` are unique and non-null.

    If ``upserts`` is set, a log may also contain UPSERT requests, which insert or update as needed.
    """

    keys: Sequence[str]
    values: Sequence[str]
    request_id: str = "request_id"
    requested_at: str = "requested_at"
    upserts: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.values]

    @property
    def order(self) -> list[str]:
        return [self.requested_at, self.request_id]

    def has_key(self) -> Column:
        return _all_not_null(self.keys)

    def is_complete(self) -> Column:
        """Return a predicate that is true if all key and value columns are non-null."""
        return _all_not_null(self.columns)


ACCOUNTS_SPEC = TableSpec(keys=(KEY,), values=("description",))


class ApplyResult(NamedTuple):
    """The table after applying a batch of requests, and the ``status`` of each request."""

    table: DataFrame
    outcomes: DataFrame


def _resolve_request_status(
    table: DataFrame,
    requests: DataFrame,
    layout: TableSpec,
    status: Column,
    *extra_columns: Column | str,
) -> DataFrame:
    """Deduplicate requests and add ``status``, which may reference the matching table row.

    This is each operation's only join on the request rows, so that skewed partitions can be split.
    """
    request_columns = [layout.request_id, *layout.keys]
    deduplicated = requests.select(
        *request_columns, layout.is_complete().alias("_is_complete")
    ).distinct()
    joined = lookup_join(
        deduplicated, table.withColumn("_exists", F.lit(True)), layout.keys
    )
    return joined.fillna(False, ["_exists"]).select(
        *request_columns, status.alias("status"), *extra_columns
    )


def _final_values(layout: TableSpec) -> list[Column]:
    return [F.col(value).alias(f"final_{value}") for value in layout.values]


def list_records(table: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    """Return the key and value columns of every record."""
    return table.select(layout.columns)


def lookup(
    table: DataFrame, requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> DataFrame:
    """Look up each request's key, returning ``found`` with its values or ``not_found``."""
    status = F.when(F.col("_exists"), "found").otherwise("not_found")
    return _resolve_request_status(
        list_records(table, layout), requests, layout, status, *layout.values
    )


def insert(
    table: DataFrame, requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> ApplyResult:
    """Insert the earliest complete request for each new key. Existing rows are never overwritten.

    The status is ``invalid`` if a key or value is null, otherwise ``created`` or ``conflict``.
    """
    new_records = (
        requests.filter(layout.is_complete())
        .groupBy(*layout.keys)
        .agg(F.min(F.struct(*layout.order, *layout.values)).alias("_first"))
        .join(table, list(layout.keys), "left_anti")
        .select(*layout.keys, "_first.*")
        .select(*layout.columns, F.col(layout.request_id).alias("_winner"))
    )
    status = (
        F.when(~F.col("_is_complete"), "invalid")
        .when(F.col(layout.request_id) == F.col("_winner"), "created")
        .otherwise("conflict")
    )
    all_records = list_records(table, layout).unionByName(
        new_records, allowMissingColumns=True
    )
    outcomes = _resolve_request_status(
        all_records, requests, layout, status, *_final_values(layout)
    )
    return ApplyResult(list_records(all_records, layout), outcomes)


def update(
    table: DataFrame, requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> ApplyResult:
    """Update each existing key from its latest complete request. No rows are inserted.

    The status is ``not_found`` for an unknown key. For an existing key it is ``invalid`` if a
    value is null, otherwise ``updated``.
    """
    latest = (
        requests.filter(layout.is_complete())
        .groupBy(*layout.keys)
        .agg(
            F.max_by(F.struct(*layout.values), F.struct(*layout.order)).alias("_latest")
        )
    )
    values = (
        F.coalesce(F.col("_latest")[value], value).alias(value)
        for value in layout.values
    )
    updated = table.join(latest, list(layout.keys), "left").select(
        *layout.keys, *values
    )
    status = (
        F.when(~F.col("_exists"), "not_found")
        .when(~F.col("_is_complete"), "invalid")
        .otherwise("updated")
    )
    return ApplyResult(
        updated,
        _resolve_request_status(
            updated, requests, layout, status, *_final_values(layout)
        ),
    )


def delete(
    table: DataFrame, requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> ApplyResult:
    """Delete records by key.

    The status is ``deleted`` for the earliest request for an existing key, otherwise ``not_found``.
    """
    keys = list(layout.keys)
    request_id = F.col(layout.request_id)
    first_request_id = F.min_by(request_id, F.struct(layout.order))
    first_requests = requests.groupBy(keys).agg(first_request_id.alias("_winner"))
    deleted = first_requests.join(table, keys, "left_semi")
    remaining = list_records(table, layout).join(first_requests, keys, "left_anti")
    status = F.when(request_id == F.col("_winner"), "deleted").otherwise("not_found")
    return ApplyResult(
        remaining, _resolve_request_status(deleted, requests, layout, status)
    )
