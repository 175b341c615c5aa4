"""Replaying a mixed log of GET, POST, PUT and DELETE requests against a keyed table.

POST adds an absent key, PUT changes a present one and DELETE removes it. The result is that of
serving the requests one by one, but nothing runs one by one: a key is present after any complete
POST or UPSERT and absent after any DELETE, whether or not that request succeeded. So the nearest
such request before another one decides its outcome, and a split window finds it.

Functions without a ``layout`` are for the chart of accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.operators.keyed_table import ACCOUNTS_SPEC, KEY, TableSpec
from ledgerprep.operators.ordered import OrderedGroups, following, previous, running_sum
from ledgerprep.operators.skew import lookup_join
from ledgerprep.schema import ACCOUNT

CHANGE_STATUSES = ("created", "updated", "deleted")
REJECTION_STATUSES = ("invalid", "conflict", "not_found", "not_allowed")


def _is_verb(verb: str) -> Column:
    return F.col("verb") == verb


def _groups_by_key(layout: TableSpec) -> OrderedGroups:
    return OrderedGroups(layout.keys, layout.order)


def _as_log(requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    return requests.select(*layout.order, "verb", *layout.columns)


def change_requests(requests: DataFrame) -> DataFrame:
    """The requests that change the chart if they come at the right moment, as rows of a log."""
    writes = F.col("verb").isin("POST", "PUT") & ACCOUNTS_SPEC.is_complete()
    return _as_log(
        requests.filter(writes | (_is_verb("DELETE") & ACCOUNTS_SPEC.has_key()))
    )


def with_initial_rows(
    log: DataFrame, table: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> DataFrame:
    """Put the existing records into a log, as POST rows without time or id, which sort first."""
    opening = table.select(*layout.columns, F.lit("POST").alias("verb"))
    return log.unionByName(opening, allowMissingColumns=True)


def _with_status(
    log: DataFrame, groups: OrderedGroups, layout: TableSpec = ACCOUNTS_SPEC
) -> DataFrame:
    """Split a log that holds no copies, and add the ``status`` of each row."""
    upserts = _is_verb("UPSERT") & F.lit(layout.upserts)
    adds = _is_verb("POST") | upserts
    is_complete = layout.is_complete() | F.isnull(layout.request_id)
    leaves_present = F.when(adds & is_complete, True).when(_is_verb("DELETE"), False)
    present = F.coalesce("_was_present", F.lit(False))
    status = (
        F.when(adds & ~is_complete, "invalid")
        .when(
            adds,
            F.when(~present, "created").when(upserts, "updated").otherwise("conflict"),
        )
        .when(F.col("verb").isin("GET", "PUT", "DELETE") & ~present, "not_found")
        .when(_is_verb("GET"), "found")
        .when(_is_verb("PUT"), F.when(is_complete, "updated").otherwise("invalid"))
        .when(_is_verb("DELETE"), "deleted")
        .otherwise("not_allowed")
    )
    scanned = groups.scan(groups.split(log), _was_present=previous(leaves_present))
    return scanned.withColumn("status", status).drop("_was_present")


def replay_log(
    table: DataFrame, requests: DataFrame, layout: TableSpec = ACCOUNTS_SPEC
) -> DataFrame:
    """The opening rows and each request once, with their ``status``. This runs jobs."""
    log = with_initial_rows(_as_log(requests, layout).distinct(), table, layout)
    return _with_status(log, _groups_by_key(layout), layout)


def latest_changes(served: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    """Per key of a :func:`served_log`, the values and ``status`` of its last change."""
    last_change = F.max(F.struct(*layout.order, "status", *layout.values))
    return (
        served.filter(F.col("status").isin(*CHANGE_STATUSES))
        .groupBy(*layout.keys)
        .agg(last_change.alias("_last"))
        .select(*layout.keys, "_last.*")
        .select(*layout.columns, "status")
    )


def final_table(served: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    """The records present at the end of a :func:`served_log`."""
    return latest_changes(served, layout).filter("status != 'deleted'").drop("status")


def refused_requests(served: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    """The requests of a :func:`served_log` that were turned down, with the ``reason``."""
    refused = served.filter(F.col("status").isin(*REJECTION_STATUSES))
    return refused.select(
        *layout.order, "verb", *layout.columns, F.col("status").alias("reason")
    )


def outcomes(served: DataFrame, layout: TableSpec = ACCOUNTS_SPEC) -> DataFrame:
    """Each request of a :func:`served_log` and, if it succeeded, the values right after it."""
    status = F.col("status")
    # The struct lets an opening row with null values count as a value.
    written = F.when(status.isin("created", "updated"), F.struct(*layout.values))
    scanned = _groups_by_key(layout).scan(served, _current=previous(written))
    shown = F.when(status == "found", F.col("_current")).otherwise(written)
    return scanned.filter(F.col(layout.request_id).isNotNull()).select(
        layout.request_id,
        *layout.keys,
        "status",
        *(shown[v].alias(v) for v in layout.values)
    )


def request_outcomes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``status`` of each request and, if it succeeded, the description right after it."""
    return outcomes(replay_log(accounts, requests)).drop(KEY)


def account_history(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of every account, with the time from and to which it was valid.

    ``valid_from`` is null for the opening version, and ``valid_to`` for the current one.
    """
    status = F.col("status")
    changes = replay_log(accounts, change_requests(requests)).filter(
        status.isin(*CHANGE_STATUSES)
    )
    versions = _groups_by_key(ACCOUNTS_SPEC).scan(
        changes,
        version_no=running_sum((status != "deleted").cast("int")),
        valid_to=following(F.col("requested_at")),
    )
    return versions.filter(status != "deleted").select(
        KEY,
        "version_no",
        "description",
        F.col("requested_at").alias("valid_from"),
        "valid_to",
    )


def postings_to_deleted_accounts(
    lines: DataFrame, accounts: DataFrame, requests: DataFrame
) -> DataFrame:
    """The lines whose account stood deleted when they were exported, with the deleting request.

    This is an as-of join: the lines are sorted into the log, after the requests of the same
    moment. Lines that precede every DELETE of their account are left out beforehand.
    """
    log = change_requests(requests.filter(~_is_verb("PUT"))).distinct()
    first_deletes = (
        log.filter(_is_verb("DELETE"))
        .groupBy(KEY)
        .agg(F.min("requested_at").alias("first_delete"))
    )
    postings = lines.select(
        "line_id", F.col(ACCOUNT).alias(KEY), F.col("exported_at").alias("requested_at")
    )
    suspects = lookup_join(postings, first_deletes, [KEY], "inner").filter(
        "requested_at >= first_delete"
    )
    timeline = with_initial_rows(log, accounts).unionByName(
        suspects.drop("first_delete"), allowMissingColumns=True
    )
    groups = OrderedGroups([KEY], ["requested_at", "line_id", "request_id"])
    change = F.when(
        F.col("status").isin(*CHANGE_STATUSES), F.struct("status", *ACCOUNTS_SPEC.order)
    )
    return (
        groups.scan(_with_status(timeline, groups), last=previous(change))
        .filter(F.col("line_id").isNotNull() & (F.col("last.status") == "deleted"))
        .select(
            "line_id",
            F.col(KEY).alias(ACCOUNT),
            "last.request_id",
            F.col("last.requested_at").alias("deleted_at"),
        )
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Drop the change requests that no late arrival can make matter again, and all copies.

    An account's fate is settled by its last DELETE, its last PUT and the POSTs after that
    DELETE. All of those POSTs stay, since a late DELETE may fall between any two.
    """
    own_group_per_post = F.when(_is_verb("POST"), F.col("request_id"))
    latest = (
        log.groupBy(KEY, "verb", own_group_per_post)
        .agg(F.max(F.struct(*ACCOUNTS_SPEC.order, "description")).alias("latest"))
        .select(KEY, "verb", "latest.*")
    )
    moment = F.struct(*ACCOUNTS_SPEC.order)
    last_deletes = latest.filter(_is_verb("DELETE")).select(
        KEY, moment.alias("last_delete")
    )
    still_matters = F.col("last_delete").isNull() | (moment >= F.col("last_delete"))
    return _as_log(lookup_join(latest, last_deletes, [KEY]).filter(still_matters))


def table_from_compact_log(log: DataFrame) -> DataFrame:
    """The accounts present after a :func:`compact_log`, each with its ``last_request_id``."""
    request = F.struct(*ACCOUNTS_SPEC.order, "description")
    present = (
        log.groupBy(KEY)
        .agg(
            F.min(F.when(_is_verb("POST"), request)).alias("creation"),
            F.max(F.when(_is_verb("PUT"), request)).alias("update"),
        )
        .filter(F.col("creation").isNotNull())
    )
    last = F.greatest("creation", "update")
    return present.select(
        KEY,
        last["description"].alias("description"),
        last["request_id"].alias("last_request_id"),
    )
