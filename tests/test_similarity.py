import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerprep.functions.blocking import find_candidate_pairs, profile_texts
from ledgerprep.functions.similarity import ratio, similarity
from ledgerprep.operators import similarity_join
from ledgerprep.operators.similarity_join import candidate_pairs, similar_pairs
from ledgerprep.queries import chart
from tests.support import brute_force as slow
from tests.support.compare import assert_rows
from tests.support.tables import misspell, read_rows

THRESHOLDS = [0.5, 0.7, 0.8, 0.85, 0.9, 0.95, 1.0]
short_texts = st.text("abc_😀", max_size=30)


@settings(max_examples=1000, deadline=None)
@given(short_texts, short_texts, st.sampled_from([0, *THRESHOLDS]))
def test_ratio_matches_difflib(first, second, cutoff):
    expected = slow.score(first, second)
    assert ratio(first, second, cutoff) == (expected if expected >= cutoff else None)


def test_similarity_column(spark):
    long_text = "abc " * 5000
    expected = [
        ("tide", "diet", 0.25),
        ("diet", "tide", 0.5),
        ("\xa0TIDE\t", "tide", 1.0),
        ("", " ", 1.0),
        ("", "a", 0.0),
        (None, "a", None),
        (long_text + "x", long_text + "y", 20000 / 20001),
    ]
    pairs = spark.createDataFrame([row[:2] for row in expected], "a string, b string")
    assert_rows(pairs.withColumn("score", similarity("a", "b")), expected)


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_similar_texts_always_share_a_blocking_key(threshold):
    rng, checked = random.Random(1), 0
    for _ in range(3000):
        length = rng.choice([rng.randrange(12), rng.randrange(70), rng.randrange(260)])
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz_é金", k=length))
        variant = misspell(
            text, rng, rng.randrange(2 + int(3 * length * (1 - threshold)))
        )
        if ratio(text, variant, threshold):
            checked += 1
            text_profile, variant_profile = profile_texts([text, variant], threshold)
            assert set(text_profile["keys"]) & set(variant_profile["partner_keys"]), (
                text,
                variant,
            )
    assert checked > 1000


@pytest.mark.parametrize("threshold", THRESHOLDS)
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(2)
    bases = [
        "",
        "a",
        "gl code",
        "posting_period",
        "Trade Receivables - Harbour Works " * 2,
    ]
    texts = sorted(
        {misspell(rng.choice(bases), rng, rng.randrange(6)) for _ in range(150)}
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    scored = [(a, b, slow.score(a, b)) for a, b in product(texts, texts)]
    assert_rows(
        similar_pairs(df, df, threshold), [row for row in scored if row[2] >= threshold]
    )


@pytest.mark.parametrize(
    ("table", "column", "threshold", "most"),
    [
        ("header_samples", "header_text", 0.7, 0.6),
        ("header_samples", "header_text", 0.85, 0.065),
        ("gl_accounts", "description", 0.9, 0.025),
    ],
)
def test_blocking_limits_join_rows_per_text_pair(
    sample_dir, table, column, threshold, most
):
    texts = {
        slow.label(row[column] or "").strip() for row in read_rows(sample_dir, table)
    }
    profiles = profile_texts(list(texts), threshold)
    key_sets = [
        (set(profile["keys"]), set(profile["partner_keys"])) for profile in profiles
    ]
    right_counts = Counter(key for _, right in key_sets for key in right)
    join_rows = sum(
        right_counts[key] - (key in right) for left, right in key_sets for key in left
    )
    assert join_rows / len(texts) ** 2 < most


def test_common_prefix_yields_few_candidates(spark):
    rng = random.Random(3)
    names = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(2000)
    }
    df = spark.createDataFrame(
        [(f"Trade Receivables - {name}",) for name in names], "text string"
    )
    assert candidate_pairs(df, df, 0.95).filter("first != second").count() < 100


def generate_remarks(rng, count, num_words):
    """Generate unrelated synthetic remarks from a small shared vocabulary."""
    vocabulary = "see attached schedule for open items carried forward pending review by site".split()
    return [" ".join(rng.choices(vocabulary, k=num_words)) for _ in range(count)]


@pytest.mark.parametrize("threshold", [0.75, 0.85])
def test_long_texts_sharing_only_vocabulary_are_not_candidates(spark, threshold):
    df = spark.createDataFrame(
        zip(generate_remarks(random.Random(4), 60, 70)), "text string"
    )
    assert candidate_pairs(df, df, threshold).filter("first != second").count() == 0


@pytest.mark.parametrize(("threshold", "one_table"), [(0.7, False), (0.85, True)])
def test_long_texts_are_matched_across_blocks(spark, monkeypatch, threshold, one_table):
    monkeypatch.setattr(similarity_join, "_BLOCK_CHARACTERS", 1000)
    rng = random.Random(5)
    bases = [
        text.title()
        for num_words in (7, 9, 10, 12, 30)
        for text in generate_remarks(rng, 2, num_words)
    ]
    left_texts = sorted(
        {misspell(rng.choice(bases), rng, rng.randrange(12)) for _ in range(70)}
    )
    right_texts = left_texts if one_table else left_texts[::2]
    left = spark.createDataFrame(zip(left_texts), "text string")
    right = (
        left if one_table else spark.createDataFrame(zip(right_texts), "text string")
    )
    scored = [(a, b, slow.score(a, b)) for a, b in product(left_texts, right_texts)]
    expected = [row for row in scored if row[2] >= threshold]
    assert_rows(similar_pairs(left, right, threshold), expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(short_texts), st.lists(short_texts), st.sampled_from(THRESHOLDS))
def test_candidate_pairs_have_no_false_negatives(left_texts, right_texts, threshold):
    candidates = set(
        find_candidate_pairs(left_texts, right_texts, threshold, threshold)
    )
    for (i, a), (j, b) in product(enumerate(left_texts), enumerate(right_texts)):
        assert (i, j) in candidates or max(ratio(a, b), ratio(b, a)) < threshold


@pytest.fixture
def described(data_dir):
    accounts = read_rows(data_dir, "gl_accounts")
    return {row["account_number"]: row["description"] for row in accounts}


def score_with_cutoff(first, second, cutoff):
    return ratio(first.lower().strip(), second.lower().strip(), cutoff) or 0


def test_account_name_scores(spark, data_dir, described):
    lines = read_rows(data_dir, "journal_lines")
    pairs = {(line["gl_account_number"], line["gl_account_name"]) for line in lines}
    expected = [
        (number, name, slow.score(name, described[number]))
        for number, name in pairs
        if name is not None and described.get(number) is not None
    ]
    assert_rows(chart.similarity_scores(spark, data_dir), expected)


def test_all_similar_account_pairs_are_found(spark, data_dir, described):
    numbers = sorted(
        number for number, text in described.items() if not slow.is_blank(text)
    )
    expected = [
        (a, b, slow.score(described[a], described[b]))
        for a, b in combinations(numbers, 2)
        if score_with_cutoff(described[a], described[b], 0.95)
    ]
    assert_rows(chart.similar_account_pairs(spark, data_dir), expected)


def test_duplicate_account_groups(spark, data_dir, described):
    texts = {
        n: text.lower().strip()
        for n, text in described.items()
        if not slow.is_blank(text)
    }
    pairs = combinations(sorted(texts, key=texts.get), 2)
    groups = slow.find_connected_components(
        (a, b) for a, b in pairs if ratio(texts[a], texts[b], 0.95)
    )
    expected = [(number, min(group), len(group)) for number, group in groups.items()]
    assert_rows(chart.duplicate_account_groups(spark, data_dir), expected)


def test_recovers_account_number_from_best_name_match(spark, data_dir, described):
    names = {
        line["line_id"]: line["gl_account_name"]
        for line in read_rows(data_dir, "journal_lines")
        if slow.is_blank(line["gl_account_number"])
        and not slow.is_blank(line["gl_account_name"])
    }
    texts = [text for text in described.values() if not slow.is_blank(text)]
    rows = chart.recover_account_numbers(spark, data_dir).collect()
    assert sorted(row.line_id for row in rows) == sorted(names)
    for line_id, account, score in rows:
        if best_score := max(
            score_with_cutoff(names[line_id], text, 0.9) for text in texts
        ):
            assert score == best_score
        if account is None:
            assert score is None
        else:
            assert score == slow.score(names[line_id], described[account]) >= 0.7
