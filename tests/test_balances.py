from ledgerprep.operators import balances
from ledgerprep.operators.repair import coerce_amount
from ledgerprep.schema import AMOUNT, DESCRIPTION, ENTRY
from tests.support.compare import assert_rows
from tests.support.tables import journal


def journals(spark, **amounts):
    rows = [
        {ENTRY: entry, AMOUNT: text}
        for entry, texts in amounts.items()
        for text in texts
    ]
    return journal(spark, rows)


def test_sums_are_exact_for_string_and_double_amounts(spark):
    lines = journals(
        spark,
        tenths=["0.1", "0.2", "-0.3"],
        cent=["100.00", "-99.99"],
        nan=["NaN", "0"],
        bad=["x"],
    )
    for df in (lines, coerce_amount(lines), lines.repartition(5)):
        assert_rows(balances.unbalanced_journals(df), [("cent", 0.01), ("nan", None)])


def test_balance_tolerance_is_inclusive(spark):
    lines = journals(spark, on=["0.01"], over=["-0.010001"])
    assert_rows(
        balances.unbalanced_journals(lines, tolerance=0.01), [("over", -0.010001)]
    )


def test_classifies_each_imbalance_cause(spark):
    lines = journals(
        spark,
        zeroed_amount=["5", "(5)"],
        single_line=["5"],
        repeated_line=["5", "5", "-5"],
        rounding=["5", "-4.95"],
        wrong_sign=["5", "2", "3"],
        unexplained=["5", "-4.94"],
        balanced=["5", "-5"],
    )
    causes = balances.classify_imbalances(lines).collect()
    assert len(causes) == 6
    assert all(row.cause == row[ENTRY] for row in causes)


def test_null_and_empty_descriptions_are_not_duplicates(spark):
    rows = [(None, "5"), ("", "5"), (None, "-5")]
    lines = journal(
        spark,
        [{ENTRY: "J", DESCRIPTION: text, AMOUNT: amount} for text, amount in rows],
    )
    assert_rows(balances.classify_imbalances(lines), [("J", 5.0, "unexplained")])
