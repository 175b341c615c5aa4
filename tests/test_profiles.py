import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from operator import itemgetter

import pytest

from ledgerprep.operators import profiles
from ledgerprep.queries import profiles as queries
from ledgerprep.schema import AMOUNT, CANONICAL_NAMES, CURRENCY, ENTRY, UNIT
from ledgerprep.sources.tables import load_table
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


@pytest.fixture
def lines(data_dir):
    return read_rows(data_dir, "journal_lines")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, lines):
    values = {
        (unit, name): [line[field] for line in unit_lines if line[field] is not None]
        for unit, unit_lines in slow.group_by(lines, itemgetter(UNIT)).items()
        for field, name in CANONICAL_NAMES.items()
    }
    rows = queries.approx_distinct_profile(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(values))
    for unit, name, non_null_count, estimate in rows:
        distinct_count = len(set(values[unit, name]))
        assert non_null_count == len(values[unit, name])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_reports_frequent_values_and_excludes_rare_values(spark, data_dir, lines):
    counts = Counter(
        (name, line[field])
        for line in lines
        for field, name in CANONICAL_NAMES.items()
        if line[field] is not None
    )
    actual = {
        row[:2]: row[2]
        for row in queries.approx_frequent_values(spark, data_dir).collect()
    }
    assert set(actual) >= {
        value for value, count in counts.items() if count >= 0.01 * len(lines)
    }
    for value, estimate in actual.items():
        assert counts[value] >= 0.005 * len(lines) >= abs(estimate - counts[value])


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        f"'BU1' AS {UNIT}",
        f"'USD' AS {CURRENCY}",
        f"string(-id) AS {AMOUNT}",
        f"CASE WHEN id % 100 = 0 THEN 'common' WHEN id % 250 = 1 THEN 'rare' "
        f"ELSE string(id) END AS {ENTRY}",
    )
    (frequent,) = profiles.frequent_values(df, [ENTRY]).collect()
    assert (
        frequent.cell_value == "common" and abs(frequent.count_estimate - 4000) <= 2000
    )
    estimate = profiles.distinct_profile(df, [ENTRY]).first().distinct_estimate
    assert estimate == pytest.approx(394_402, rel=0.05)
    quantiles = profiles.amount_quantiles(df).first()[2:]
    assert quantiles == pytest.approx((200_000, 360_000, 396_000), abs=400)


def test_quantile_rank_error_is_within_tolerance(spark, data_dir, lines):
    number_re = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*", re.ASCII | re.IGNORECASE
    )
    numeric_lines = (line for line in lines if number_re.fullmatch(line[AMOUNT] or ""))
    by_currency = slow.group_by(numeric_lines, itemgetter(CURRENCY))
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(by_currency)
    for currency, count, *estimates in rows:
        magnitudes = sorted(abs(float(line[AMOUNT])) for line in by_currency[currency])
        assert count == len(magnitudes)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            first = bisect_left(magnitudes, estimate) + 1
            last = bisect_right(magnitudes, estimate)
            tolerance = 0.001 * count + 1
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )


def test_sample_contains_complete_journals(spark, data_dir, lines):
    journals = Counter(line[ENTRY] for line in lines if line[ENTRY] is not None)
    sample = Counter(
        row[ENTRY] for row in queries.sample_whole_journals(spark, data_dir).collect()
    )
    assert sample.items() <= journals.items()
    assert abs(len(sample) - 0.05 * len(journals)) <= math.sqrt(len(journals))


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    journal_df = load_table(spark, sample_dir, "journal_lines").select("line_id", ENTRY)
    sample = profiles.sample_journals(journal_df, seed=1).collect()
    assert_rows(profiles.sample_journals(journal_df.repartition(7), seed=1), sample)
    assert set(profiles.sample_journals(journal_df, seed=2).collect()) != set(sample)
