"""Journal column names and the header aliases used by source systems.

DataFrames use the snake_case field names. Files and reports use the canonical names.
"""

FISCAL_YEAR = "fiscal_year"
UNIT = "business_unit"
ENTRY = "journal_entry_number"
PERIOD = "posting_period"
EFFECTIVE_DATE = "effective_date"
SOURCE = "je_source"
ACCOUNT = "gl_account_number"
ACCOUNT_NAME = "gl_account_name"
AMOUNT = "functional_amount"
CURRENCY = "functional_currency_code"
DESCRIPTION = "je_description"
PREPARER = "preparer_id"
ENTRY_DATE = "entry_date"
LINE_NUMBER = "je_line_number"
LINE_DESCRIPTION = "je_line_description"
DOCUMENT = "user_defined_field_1"
NOTE = "user_defined_field_2"
PROJECT = "user_defined_field_3"

# The data columns of a journal line in file order, mapped to their canonical names.
CANONICAL_NAMES = {
    FISCAL_YEAR: "Fiscal Year",
    UNIT: "Business Unit",
    ENTRY: "Journal Entry Number",
    PERIOD: "Period",
    EFFECTIVE_DATE: "Effective Date",
    SOURCE: "Source",
    ACCOUNT: "GL Account Number",
    ACCOUNT_NAME: "GL Account Name",
    AMOUNT: "Functional Amount",
    CURRENCY: "Functional Currency Code",
    DESCRIPTION: "JE Description",
    PREPARER: "Preparer ID",
    ENTRY_DATE: "Entry Date",
    LINE_NUMBER: "JE Line Number",
    LINE_DESCRIPTION: "JE Line Description",
    DOCUMENT: "User Defined Field 1",
    NOTE: "User Defined Field 2",
    PROJECT: "User Defined Field 3",
}
FIELD_NAMES = {name: field for field, name in CANONICAL_NAMES.items()}
CELLS = tuple(CANONICAL_NAMES)

# Lineage metadata. These columns are never cleaned and are ignored by empty-row checks.
LINEAGE_COLUMNS = ("line_id", "extract_id", "exported_at")

DATE_CELLS = (PERIOD, EFFECTIVE_DATE, ENTRY_DATE)

# The business key that identifies a line across redeliveries.
LINE_KEY = (UNIT, FISCAL_YEAR, ENTRY, LINE_NUMBER)

# Columns that every extract must have. Strict row filtering also requires a value in each.
REQUIRED_CELLS = (FISCAL_YEAR, UNIT, ENTRY, LINE_NUMBER, ACCOUNT)

# Columns where a null needs investigation, because no rule can repair it.
CRITICAL_CELLS = (ENTRY, UNIT, ACCOUNT, EFFECTIVE_DATE)

# Placeholders that repair writes when the true value cannot be determined.
CURRENCY_MARKER = "CHECK_BU_MAPPING"
UNKNOWN = "Unknown"

# Built-in header aliases for each canonical name. Ties are broken by declaration order.
HEADER_ALIASES = {
    "Fiscal Year": ("FY", "fiscal_year", "fiscal yr", "year", "fy"),
    "Business Unit": ("BU", "business_unit", "dept", "department", "bu"),
    "Journal Entry Number": (
        "JE_Number",
        "journal_no",
        "je_no",
        "entry_number",
        "journal_entry_no",
    ),
    "Period": ("period", "accounting_period", "acct_period", "pd"),
    "Effective Date": ("eff_date", "effective_dt", "date", "transaction_date"),
    "Source": ("source", "src", "journal_source", "je_source"),
    "GL Account Number": (
        "account_no",
        "gl_account",
        "account_number",
        "acct_no",
        "gl_acct",
    ),
    "GL Account Name": ("account_name", "gl_account_name", "acct_name", "gl_acct_name"),
    "Functional Amount": ("amount", "func_amount", "functional_amt", "amt", "value"),
    "Functional Currency Code": (
        "currency",
        "curr_code",
        "func_currency",
        "currency_code",
    ),
    "JE Description": ("description", "je_desc", "journal_description", "desc"),
    "Preparer ID": ("preparer", "prepared_by", "user_id", "prep_id"),
    "Entry Date": ("entry_dt", "created_date", "input_date", "entry_date"),
    "JE Line Number": ("line_no", "je_line_no", "line_number", "seq_no"),
    "JE Line Description": (
        "line_desc",
        "line_description",
        "je_line_desc",
        "detail_desc",
    ),
    "User Defined Field 1": ("udf1", "custom1", "field1", "user_field1"),
    "User Defined Field 2": ("udf2", "custom2", "field2", "user_field2"),
    "User Defined Field 3": ("udf3", "custom3", "field3", "user_field3"),
}


def canonical_name(column: str) -> str:
    """Return the column name used in files and reports. Unknown names are returned unchanged."""
    return CANONICAL_NAMES.get(column, column)


def field_name(column: str) -> str:
    """Return the column name used in DataFrames. Unknown names are returned unchanged."""
    return FIELD_NAMES.get(column, column)
