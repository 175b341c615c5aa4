"""Missing-value queries: auditing filled and discarded values, and imputing currency codes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerprep.operators import currencies, repair
from ledgerprep.operators.empty_rows import drop_empty_rows
from ledgerprep.plans.audit import repair_with_log
from ledgerprep.plans.remediation import remediate
from ledgerprep.queries.sql import (
    HAS_CONTENT,
    as_accounting,
    as_double,
    as_iso_date,
    as_money,
    as_suffixed_double,
    currency_fill,
    filled,
    with_dates,
)
from ledgerprep.schema import (
    AMOUNT,
    CURRENCY,
    EFFECTIVE_DATE,
    ENTRY,
    FISCAL_YEAR,
    PERIOD,
    UNIT,
)
from ledgerprep.sources.tables import load_repartitioned, load_table
from ledgerprep.sources.workspace import new_work_path


def repair_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of filled and discarded values, written with the repaired journal."""
    lines = load_repartitioned(spark, data_dir, "journal_lines")
    return repair_with_log(lines, new_work_path(spark, "repair_audit_log")).rows


REPAIR_AUDIT_LOG_SQL = f"""
SELECT line_id, 'Period' AS column_name, 'derived' AS repair_action, NULL AS old_value,
    strftime({as_iso_date("effective_date")}, '%Y%m') AS new_value
FROM journal_lines WHERE posting_period IS NULL AND new_value IS NOT NULL
UNION ALL SELECT line_id, 'Functional Amount', 'zeroed', functional_amount, '0.0'
FROM journal_lines WHERE {as_suffixed_double("functional_amount")} IS NULL
UNION ALL SELECT line_id, 'Entry Date', 'discarded', entry_date, NULL
FROM journal_lines WHERE entry_date IS NOT NULL AND {as_iso_date("entry_date")} IS NULL
UNION ALL SELECT line_id, 'Functional Currency Code', 'filled', NULL,
    {currency_fill("journal_lines")}
FROM journal_lines WHERE functional_currency_code IS NULL
UNION ALL SELECT line_id, 'Source', 'filled', NULL, 'Unknown'
FROM journal_lines WHERE je_source IS NULL
UNION ALL SELECT line_id, 'Preparer ID', 'filled', NULL, 'Unknown'
FROM journal_lines WHERE preparer_id IS NULL
"""


def recover_zeroed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that repair would set to zero, reparsed as accounting notation."""
    return repair.zeroed_amounts(load_table(spark, data_dir, "journal_lines"))


RECOVER_ZEROED_AMOUNTS_SQL = f"""
SELECT line_id, functional_amount AS raw_amount,
    {as_accounting("functional_amount", "DOUBLE")} AS recovered_amount
FROM journal_lines
WHERE {filled("functional_amount")} AND {as_double("functional_amount")} IS NULL
"""


def distinct_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal's distinct currency codes, which determine how nulls are filled."""
    return currencies.distinct_currencies(load_table(spark, data_dir, "journal_lines"))


DISTINCT_CURRENCIES_SQL = """
SELECT functional_currency_code, count(*) AS line_count
FROM journal_lines WHERE functional_currency_code IS NOT NULL GROUP BY ALL
"""


def fill_currency_per_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's currency, filling nulls from its extract if that has a single code."""
    lines = currencies.fill_currency_per_extract(
        load_table(spark, data_dir, "journal_lines")
    )
    return lines.select("line_id", "extract_id", CURRENCY, "basis")


FILL_CURRENCY_PER_EXTRACT_SQL = """
WITH single AS (
    SELECT extract_id, min(functional_currency_code) AS only_code FROM journal_lines
    GROUP BY ALL HAVING count(DISTINCT functional_currency_code) = 1
)
SELECT line_id, extract_id,
    coalesce(l.functional_currency_code, only_code, 'CHECK_BU_MAPPING') AS functional_currency_code,
    CASE WHEN l.functional_currency_code IS NOT NULL THEN 'given'
        WHEN only_code IS NOT NULL THEN 'only_code' ELSE 'marker' END AS basis
FROM journal_lines l LEFT JOIN single USING (extract_id)
"""


def fill_currency_from_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null currencies from the business unit mapping and flag codes that conflict with it."""
    lines = drop_empty_rows(load_table(spark, data_dir, "journal_lines"))
    units = load_table(spark, data_dir, "business_units")
    return currencies.fill_currency_from_units(
        lines.select("line_id", UNIT, CURRENCY), units
    )


FILL_CURRENCY_FROM_UNITS_SQL = f"""
SELECT line_id, business_unit,
    coalesce(l.functional_currency_code, currency_code, 'CHECK_BU_MAPPING')
        AS functional_currency_code,
    CASE WHEN l.functional_currency_code IS NOT NULL THEN 'given'
        WHEN currency_code IS NOT NULL THEN 'mapping' ELSE 'marker' END AS basis,
    coalesce(l.functional_currency_code <> currency_code, false) AS contradicts_mapping
FROM (SELECT * FROM journal_lines WHERE {HAS_CONTENT}) l
LEFT JOIN business_units USING (business_unit)
"""


def infer_unit_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent currency per business unit, to detect stale mapping entries."""
    return currencies.infer_unit_currencies(
        load_table(spark, data_dir, "journal_lines"),
        load_table(spark, data_dir, "business_units"),
    )


INFER_UNIT_CURRENCIES_SQL = f"""
WITH counts AS (
    SELECT upper(trim(business_unit, ' ')) AS unit,
        upper(trim(functional_currency_code, ' ')) AS code, count(*) AS n
    FROM journal_lines
    WHERE {filled("business_unit")} AND {filled("functional_currency_code")} GROUP BY ALL
)
SELECT unit AS business_unit, code AS currency_code,
    (sum(n) OVER (PARTITION BY unit))::BIGINT AS line_count, n / line_count AS code_share,
    CASE WHEN u.currency_code IS NULL THEN 'unmapped'
        WHEN u.currency_code = code THEN 'agrees' ELSE 'differs' END AS mapping_status
FROM counts LEFT JOIN business_units u ON u.business_unit = unit
QUALIFY row_number() OVER (PARTITION BY unit ORDER BY n DESC, code) = 1
"""


def journal_remediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each line, remediated and flagged if its journal balances."""
    ledger = remediate(spark, data_dir, new_work_path(spark, "journal_remediate")).rows
    columns = (
        ENTRY,
        FISCAL_YEAR,
        PERIOD,
        EFFECTIVE_DATE,
        CURRENCY,
        ledger[AMOUNT].cast("double"),
    )
    return ledger.select("line_id", *columns, "amount_zeroed", "balanced")


_CURRENT_LINES = f"""(
    SELECT * FROM journal_lines WHERE {HAS_CONTENT}
    QUALIFY NOT ({filled("journal_entry_number")} AND {filled("je_line_number")})
        OR row_number() OVER (
            PARTITION BY business_unit, fiscal_year, journal_entry_number, je_line_number
            ORDER BY exported_at DESC, line_id DESC) = 1
)"""
JOURNAL_REMEDIATE_SQL = rf"""
WITH mended AS (
    SELECT *,
        coalesce(effective_day, min(effective_day) FILTER (journal_entry_number IS NOT NULL)
            OVER (PARTITION BY extract_id, journal_entry_number), period_day) AS known_day,
        if(count(DISTINCT functional_currency_code) OVER file = 1,
           min(functional_currency_code) OVER file, NULL) AS only_code,
        coalesce({as_money("functional_amount")},
                 {as_accounting("functional_amount", "DECIMAL(28, 6)")}) AS money
    FROM {with_dates(_CURRENT_LINES)}
    LEFT JOIN extracts USING (extract_id) LEFT JOIN business_units USING (business_unit)
    WINDOW file AS (PARTITION BY extract_id)
)
SELECT line_id, journal_entry_number,
    if({filled("fiscal_year")}, fiscal_year, coalesce(
        try_cast(regexp_extract(file_name, '(?i)fy(\d{{4}})', 1) AS INTEGER),
        year(known_day) + if(fiscal_start_month BETWEEN 2 AND month(known_day), 1, 0))::VARCHAR)
        AS fiscal_year,
    coalesce(period_day, date_trunc('month', known_day)::DATE) AS posting_period,
    coalesce(known_day, DATE '1900-01-01') AS effective_date,
    coalesce(functional_currency_code, only_code, currency_code, 'CHECK_BU_MAPPING')
        AS functional_currency_code,
    coalesce(money, 0)::DOUBLE AS functional_amount, money IS NULL AS amount_zeroed,
    journal_entry_number IS NOT NULL AND bool_and(money IS NOT NULL) OVER journal
        AND sum(money) OVER journal = 0 AS balanced
FROM mended WINDOW journal AS (PARTITION BY journal_entry_number)
"""
