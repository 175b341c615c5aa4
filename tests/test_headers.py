from collections import Counter
from itertools import combinations, count
from operator import itemgetter

import pytest

from ledgerprep.functions.columns import with_field_names
from ledgerprep.operators import headers, vocabulary
from ledgerprep.operators.label_families import expand_aliases
from ledgerprep.operators.vocabulary import BUILT_IN_VOCABULARY, Candidate
from ledgerprep.queries import headers as queries
from ledgerprep.schema import CANONICAL_NAMES, REQUIRED_CELLS
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import make_dataframe, read_rows


@pytest.fixture
def samples(data_dir):
    return read_rows(data_dir, "header_samples")


@pytest.fixture
def aliases(data_dir):
    return slow.load_site_vocabulary(data_dir)


@pytest.fixture
def labels(samples):
    return sorted({slow.label(row["header_text"]) for row in samples} - {None, "", " "})


@pytest.fixture(params=["shipped", "joined"])
def either_way(request, monkeypatch):
    """Run with the vocabulary sent to tasks, then with the join fallback for large vocabularies."""
    if request.param == "joined":
        monkeypatch.setattr(vocabulary, "MAX_SHIPPED_CANDIDATES", 0)


def make_header_samples(spark, texts):
    rows = [
        {
            "sample_id": position,
            "extract_id": 1,
            "column_no": position,
            "header_text": text,
        }
        for position, text in enumerate(texts, start=1)
    ]
    return make_dataframe(spark, "header_samples", rows)


def test_built_in_vocabulary_on_known_cases(spark):
    expected = [
        ("FISCAL  YEAR", "Fiscal Year", 1.0),
        ("B.U.", "Business Unit", 1.0),
        ("Period #", "Period", 1.0),
        ("date", "Effective Date", 1.0),
        ("amout", "Functional Amount", 10 / 11),
        ("Acct No.", "GL Account Number", 6 / 7),
        ("udf", "User Defined Field 1", 6 / 7),
        ("customer", "User Defined Field 1", 0.8),
        ("zzz", None, None),
        (None, None, None),
    ]
    matched = headers.match_headers(
        make_header_samples(spark, [text for text, _, _ in expected])
    )
    assert_rows(matched.select("header_text", "canonical_name", "score"), expected)
    assert len(BUILT_IN_VOCABULARY) == 95


@pytest.mark.parametrize(
    ("text", "threshold", "name"),
    [
        ("customer", 0.8, "User Defined Field 1"),
        ("customer", 0.81, None),
        ("zzz", 0, None),
        ("source", 2, "Source"),
        ("src", 2, None),
    ],
)
def test_match_threshold_boundaries(spark, text, threshold, name):
    matched = headers.match_headers(
        make_header_samples(spark, [text]), threshold=threshold
    )
    assert matched.first().canonical_name == name


def test_label_normalisation_follows_unicode_rules(spark, data_dir, samples):
    expected = [(row["sample_id"], slow.label(row["header_text"])) for row in samples]
    assert_rows(queries.clean_labels(spark, data_dir), expected)


def test_matches_headers_against_built_in_vocabulary(spark, data_dir, samples):
    expected = [
        (row["sample_id"], *slow.match_header(row["header_text"], BUILT_IN_VOCABULARY))
        for row in samples
    ]
    assert_rows(queries.match_header_labels(spark, data_dir), expected)


def test_matches_headers_against_site_aliases(
    spark, data_dir, samples, aliases, either_way
):
    expected = [
        (row["sample_id"], *slow.match_header(row["header_text"], aliases))
        for row in samples
    ]
    assert_rows(queries.match_site_aliases(spark, data_dir), expected)


def test_assigns_canonical_name_to_highest_scoring_column(
    spark, data_dir, samples, aliases
):
    rows_by_id = {
        row.sample_id: row for row in queries.conform_headers(spark, data_dir).collect()
    }
    assert len(rows_by_id) == len(samples)
    for columns in slow.group_by(samples, itemgetter("extract_id")).values():
        columns.sort(key=itemgetter("column_no", "sample_id"))
        texts = [column["header_text"] for column in columns]
        best_matches = {
            position: name
            for name, position in slow.select_best_headers(texts, aliases).items()
        }
        name_counts = Counter(
            (best_matches.get(position, text) or "").lower()
            for position, text in enumerate(texts)
        )
        rows = [rows_by_id[column["sample_id"]] for column in columns]
        for position, (text, row) in enumerate(zip(texts, rows)):
            fallback_outcome = (
                "outscored" if slow.match_header(text, aliases)[0] else "unmatched"
            )
            assert row.outcome == (
                "renamed" if position in best_matches else fallback_outcome
            )
            assert row.canonical_name == best_matches.get(position)
            if position in best_matches or (text and name_counts[text.lower()] == 1):
                assert row.final_name == best_matches.get(position, text)
        assert len({row.final_name.lower() for row in rows} - {""}) == len(rows)


def test_generated_column_names_do_not_collide(spark):
    conformed = headers.conform_headers(
        make_header_samples(spark, ["zz", "ZZ", "zz_2", None, "_4"])
    )
    names = [row.final_name for row in conformed.orderBy("sample_id").collect()]
    assert names == ["zz", "ZZ__2", "zz_2", "__4", "_4"]


def test_conforms_dataframe_columns(spark):
    source_columns = [
        "line_id",
        "FY",
        "amt.",
        "Functional Amount",
        "jrnl.`no`",
        "zzz",
        "je_source",
        "Source",
    ]
    df = spark.createDataFrame([tuple(source_columns)]).toDF(*source_columns)
    conformed = headers.conform_columns(df)
    assert conformed.columns == [
        "line_id",
        "Fiscal Year",
        "Functional Amount",
        "Functional Amount_3",
        "Journal Entry Number",
        "zzz",
        "Source",
        "Source_7",
    ]
    assert list(conformed.first()) == source_columns


def test_outscored_column_does_not_shadow_best_match(spark):
    df = spark.createDataFrame([("won", "lost")], ["Fiscal Year", "fiscal_year"])
    assert with_field_names(headers.conform_columns(df)).first().fiscal_year == "won"


def test_missing_required_columns(spark, data_dir, samples, aliases):
    expected = []
    for extract_id, columns in slow.group_by(samples, itemgetter("extract_id")).items():
        names = {
            slow.match_header(column["header_text"], aliases)[0] for column in columns
        } - {None}
        missing = [
            CANONICAL_NAMES[c]
            for c in REQUIRED_CELLS
            if CANONICAL_NAMES[c] not in names
        ]
        expected.append((extract_id, len(columns), len(names), missing, not missing))
    assert_rows(queries.check_extract_columns(spark, data_dir), expected)


def test_unmatched_labels(spark, data_dir, samples, aliases, either_way):
    by_label = slow.group_by(samples, lambda row: slow.label(row["header_text"]))
    expected = [
        (
            label,
            len(rows),
            len({row["extract_id"] for row in rows}),
            *slow.nearest(label, aliases),
        )
        for label, rows in by_label.items()
        if label is not None and slow.nearest(label, aliases)[1] < 0.7
    ]
    assert_rows(queries.unmatched_label_report(spark, data_dir), expected)


def test_threshold_sweep(spark, data_dir, samples, aliases):
    def classify_match(row, threshold_pct):
        name, _ = slow.match_header(row["header_text"], aliases, threshold_pct / 100)
        if name:
            return 0 if name == row["confirmed_name"] else 1
        return 2 if row["confirmed_name"] == "none" else 3

    expected = []
    for threshold_pct in range(50, 101, 5):
        outcome_counts = Counter(
            classify_match(row, threshold_pct)
            for row in samples
            if row["confirmed_name"]
        )
        expected.append(
            (threshold_pct, *(outcome_counts[outcome] for outcome in range(4)))
        )
    assert_rows(queries.match_threshold_sweep(spark, data_dir), expected)


def test_label_clusters(spark, data_dir, labels):
    components = slow.find_connected_components(
        p for p in combinations(labels, 2) if slow.score(*p) >= 0.85
    )
    cluster_by_label = {label: components.get(label, [label]) for label in labels}
    expected = [
        (label, min(cluster), len(cluster))
        for label, cluster in cluster_by_label.items()
    ]
    assert_rows(queries.label_clusters(spark, data_dir), expected)


def test_alias_expansion(spark, data_dir, labels, aliases):
    direct_matches = {label: slow.nearest(label, aliases) for label in labels}
    resolved = {
        label: (name, 0)
        for label, (name, score) in direct_matches.items()
        if score >= 0.7
    }
    for step in count(1):
        previously_resolved = sorted(resolved)
        for label in set(labels) - set(previously_resolved):
            best_match = max(
                previously_resolved,
                key=lambda candidate, label=label: slow.score(label, candidate),
            )
            if slow.score(label, best_match) >= 0.7:
                resolved[label] = (resolved[best_match][0], step)
        if len(resolved) == len(previously_resolved):
            break
    expected = [(label, *resolved.get(label, (None, None))) for label in labels]
    assert_rows(queries.alias_expansion(spark, data_dir), expected)


def test_alias_expansion_resolves_long_transitive_chain(spark):
    # Synthetic labels, each similar only to its neighbours in the chain.
    letters = "zq" + "".join(map(chr, range(0x4E00, 0x4E0E)))
    chain = [letters[start : start + 4] for start in range(13)]
    expanded_df = expand_aliases(
        make_header_samples(spark, chain[1:]), [Candidate("Period", chain[0])]
    )
    assert_rows(
        expanded_df, [(label, "Period", step) for step, label in enumerate(chain[1:])]
    )
