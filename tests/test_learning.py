import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerprep.learning import classifier, suggestions
from ledgerprep.learning.suggestions import (
    is_holdout,
    suggest_account_groups,
    suggest_header_names,
    suggest_sources,
)
from ledgerprep.learning.unusual import find_anomalous_journals
from ledgerprep.queries import predictions
from ledgerprep.schema import (
    ACCOUNT,
    AMOUNT,
    CELLS,
    CURRENCY,
    DESCRIPTION,
    EFFECTIVE_DATE,
    ENTRY,
    ENTRY_DATE,
    LINE_DESCRIPTION,
    SOURCE,
    UNIT,
)
from ledgerprep.sources.tables import load_table
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import make_dataframe, journal, read_rows


def lowered(text):
    return text and text.lower()


def header_examples(data_dir):
    """Return (id, label, holdout split key, baseline lookup key) for each header sample."""
    return [
        (
            row["sample_id"],
            row["confirmed_name"],
            row["sample_id"],
            lowered(row["header_text"]),
        )
        for row in read_rows(data_dir, "header_samples")
    ]


def read_non_blank_lines(data_dir):
    lines = read_rows(data_dir, "journal_lines")
    return [
        line for line in lines if not all(slow.is_blank(line[field]) for field in CELLS)
    ]


def source_examples(data_dir):
    def get_source(line):
        return (line[SOURCE] or "").strip(" ").upper() or None

    return [
        (
            line["line_id"],
            get_source(line),
            line["extract_id"],
            line[ACCOUNT] and line[ACCOUNT][:4],
        )
        for line in read_non_blank_lines(data_dir)
    ]


def group_examples(data_dir):
    def get_account_group(line):
        match = re.match(r" *([0-9]{4})", line[ACCOUNT] or "")
        return match and match[1]

    return [
        (
            line["line_id"],
            get_account_group(line),
            line["line_id"],
            lowered(line[LINE_DESCRIPTION]),
        )
        for line in read_non_blank_lines(data_dir)
    ]


def most_common_label(examples):
    counts = Counter(label for _, label, _, _ in examples)
    return min(counts, key=lambda label: (-counts[label], label))


@pytest.mark.parametrize(
    ("query", "examples_of"),
    [
        (predictions.learn_header_names, header_examples),
        (predictions.learn_missing_source, source_examples),
        (predictions.learn_account_group, group_examples),
    ],
)
def test_models_cover_targets_and_meet_baseline(
    spark, data_dir, sample_dir, query, examples_of
):
    examples = examples_of(data_dir)
    training = [example for example in examples if example[1] and example[2] % 5]
    targets = set(examples) - set(training)
    result_df = query(spark, data_dir)
    assert_rows(
        result_df.select(result_df.columns[:2]),
        [(e[0], e[1] is not None) for e in targets],
    )
    predicted = {row[0]: row[2] for row in result_df.collect()}
    assert set(predicted.values()) <= {label for _, label, _, _ in training}

    # Check accuracy only on the sample dataset; the others have random labels or none.
    if data_dir == sample_dir:
        by_key = slow.group_by(training, lambda example: example[3])
        lookup = {
            key: most_common_label(group)
            for key, group in by_key.items()
            if key is not None
        }
        default_label = most_common_label(training)
        correct = sum(predicted[row_id] == label for row_id, label, _, _ in targets)
        assert correct >= sum(
            lookup.get(key, default_label) == label for _, label, _, key in targets
        )


def test_holdout_labels_are_used_only_for_evaluation(spark, sample_dir):
    headers_df = load_table(spark, sample_dir, "header_samples")
    holdout = is_holdout("sample_id")
    label = F.col("confirmed_name")
    corrupt_label = F.when(holdout, F.concat(label, F.lit("?"))).otherwise(label)
    baseline = suggest_header_names(headers_df, holdout)
    corrupted = suggest_header_names(
        headers_df.withColumn("confirmed_name", corrupt_label), holdout
    )
    assert_rows(corrupted.rows, baseline.rows.collect())
    assert baseline.held_out_accuracy > 0.95 and corrupted.held_out_accuracy == 0


@pytest.mark.parametrize("label", [None, "Period"])
def test_training_with_zero_or_one_label(spark, label):
    rows = [
        {"sample_id": 1, "confirmed_name": label},
        {"sample_id": 5, "confirmed_name": "none"},
    ]
    result = suggest_header_names(
        make_dataframe(spark, "header_samples", rows), is_holdout("sample_id")
    )
    assert_rows(result.rows.filter("held_out"), [(5, True, label)])


def generate_lines(spark, count, **cells):
    """Generate synthetic journal lines from per-column SQL expressions over ``id``."""
    columns = (f"string({cells.get(field, 'NULL')}) AS {field}" for field in CELLS)
    return spark.range(count).selectExpr("id AS line_id", "id AS extract_id", *columns)


@pytest.mark.parametrize(("groups", "descriptions"), [(3000, 3000), (24, 100_000)])
def test_handles_high_cardinality_labels_and_descriptions(spark, groups, descriptions):
    column_exprs = {
        ACCOUNT: f"1000 + id div 5 % {groups}",
        LINE_DESCRIPTION: "'item ' || id div 5",
        DESCRIPTION: "'run ' || pmod(hash(id), 50000)",
        AMOUNT: "hash(id)",
    }
    lines_df = generate_lines(spark, 5 * descriptions, **column_exprs)
    assert (
        suggest_account_groups(lines_df, is_holdout("line_id")).held_out_accuracy == 1
    )


def test_source_model_uses_all_other_fields_as_features(spark):
    features = [field for field in CELLS if field != SOURCE]
    column_exprs = {
        field: f"if(id div 20 = {n}, id % 2, NULL)" for n, field in enumerate(features)
    }
    lines_df = generate_lines(
        spark, 20 * len(features), **column_exprs, **{SOURCE: "id % 2"}
    )
    assert suggest_sources(lines_df, is_holdout("extract_id")).held_out_accuracy == 1


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    def get_partition_stats(examples_df, *_):
        sizes_df = examples_df.groupBy(F.spark_partition_id()).count()
        return sizes_df.agg(F.max("count")).first()[0], int(spark.conf.get(conf_key))

    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr(suggestions, "train_and_predict", get_partition_stats)
    lines_df = generate_lines(spark, 1_200_000, **{SOURCE: "id % 2"}).coalesce(1)
    max_partition_rows, shuffle_partitions = suggest_sources(
        lines_df, is_holdout("extract_id")
    )
    assert max_partition_rows < 200_000
    assert shuffle_partitions >= 12
    assert spark.conf.get(conf_key) == original_value


def test_selects_most_reliable_rule_across_common_and_rare_rules(spark, monkeypatch):
    monkeypatch.setattr(classifier, "_MAX_COMMON_RULES", 5)
    training = [("A", "k:sure")] * 20 + [("B", "k:mixed")] * 12 + [("A", "k:mixed")] * 8
    training += [("C", "k:rare")] * 3
    targets = [
        ["k:sure", "k:rare"],
        ["k:mixed", "k:rare"],
        ["k:mixed", "k:new"],
        ["k:new"],
    ]
    rows = [(None, features) for features in targets] + [
        (label, [feature]) for label, feature in training
    ]
    examples_df = spark.createDataFrame(
        [(n, n, False, *row) for n, row in enumerate(rows)],
        "id bigint, batch bigint, hold_out boolean, label string, clues array<string>",
    )
    result = classifier.train_and_predict(examples_df, "id", "predicted")
    assert_rows(result.rows.drop("held_out"), list(enumerate(["A", "C", "B", None])))


def test_detects_injected_anomalies(spark):
    def make_entry(
        number, amount, pairs=1, entry_date="2024-03-02", source="AP", imbalance=0
    ):
        fields = {ENTRY: number, UNIT: "BU1", SOURCE: source, ACCOUNT: "1010"}
        fields |= {EFFECTIVE_DATE: "2024-03-01", ENTRY_DATE: entry_date}
        return [
            fields | {AMOUNT: str(value)} for value in (amount, imbalance - amount)
        ] * pairs

    # Synthetic journals: invoices near 100, payroll near a million, and a few outliers.
    rows = [line for n in range(600) for line in make_entry(f"AP{n}", 80 + n % 40)]
    rows += [
        line
        for n in range(25)
        for line in make_entry(f"PAY{n}", 10**6 + n, source="PAYROLL")
    ]
    rows += make_entry("large", 10**6) + make_entry("long", 2, pairs=50)
    rows += make_entry("day first", 100, entry_date="02/03/2024")
    rows += make_entry("late", 100, entry_date="2025-03-01") + make_entry(
        "unbalanced", 10**7, imbalance=1
    )
    rows += [line | {ACCOUNT: "7900-X"} for line in make_entry("misposted", 100)]
    # These would be false positives if their amounts, unit or currency were misinterpreted.
    rows += [make_entry("single", 0)[0] | {AMOUNT: "(104708)"}]
    rows += [line | {AMOUNT: "n/a"} for line in make_entry("unreadable", 100)]
    rows += [
        line | {AMOUNT: a}
        for line, a in zip(make_entry("bracketed", 0), ["$100.00", "(100)"])
    ]
    rows += [line | {UNIT: "BU2"} for line in make_entry("AP1", 10**6, pairs=40)]
    rows += [line | {CURRENCY: "JPY"} for line in make_entry("in yen", 10**6)]
    assert_rows(
        find_anomalous_journals(journal(spark, rows)).select(
            ENTRY, "reason", "score_rank"
        ),
        [
            ("large", "debit_total", 1),
            ("late", "entry_lag_days", 2),
            ("long", "line_count", 3),
            ("misposted", "rarest_account_share", 4),
        ],
    )


def test_anomalous_journals_are_ranked_by_score(spark, data_dir):
    rows = predictions.score_unusual_journals(spark, data_dir).collect()
    assert all(
        row.score_rank == 1 + sum(o.score > row.score for o in rows) for row in rows
    )
