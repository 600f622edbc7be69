"""Tests comparing set similarity, frequent itemsets and fuzzy matching with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from logweir.operators import edits, itemsets, similar_sets
from logweir.operators.similar_sets import SetIndex
from tests.support import rows


def make_overlapping_sets():
    """Return item sets keyed by owner, with duplicates, near-duplicates and partial overlaps."""
    rng = random.Random(0)
    sets = {"tiny": {"popular"}, "alone": {f"private{i}" for i in range(9)}}
    for group_id, size in enumerate([5, 5, 10, 16, 33, 70]):
        base_items = rng.sample(range(120), size)
        for member in range(14):
            subset = rng.sample(
                base_items, size - rng.choice([0, 0, 1, size // 5, size // 2])
            )
            extra = rng.sample(range(200), rng.choice([0, 0, 1, 3]))
            sets[f"{rng.random():.3f}-{group_id}-{member}"] = {
                "popular",
                *map(str, subset + extra),
            }
    return sets


def build_set_index(spark, sets, threshold):
    members = [(owner, item) for owner, items in sets.items() for item in items]
    members_df = spark.createDataFrame(members * 2, "owner string, item string")
    return SetIndex(members_df, 4, float(threshold))


def brute_force_similar_pairs(sets, threshold):
    owners = sorted(owner for owner, items in sets.items() if len(items) >= 4)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(owners, 2)
    ]
    return [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= threshold * union_size
    ]


@pytest.fixture(params=["usual limits", "tiny limits"])
def limits(request, monkeypatch):
    if request.param == "tiny limits":
        request.getfixturevalue("narrow_lanes")
        monkeypatch.setattr(similar_sets, "ITEMS_PER_CHUNK", 8)
        monkeypatch.setattr(similar_sets, "PARTNERS_PER_LANE", 2)
        monkeypatch.setattr(similar_sets, "COMPARISONS_PER_POSTING", 2)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_owners(spark, limits, threshold):
    sets = make_overlapping_sets()
    assert rows(
        build_set_index(spark, sets, threshold).similar_owners()
    ) == brute_force_similar_pairs(sets, threshold)


def test_groups_match_connected_components(spark, limits):
    sets = make_overlapping_sets()
    groups = {owner: {owner} for owner, items in sets.items() if len(items) >= 4}
    for a, b, *_ in brute_force_similar_pairs(sets, Fraction(1, 2)):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    index = build_set_index(spark, sets, 0.5)
    labels_df = index.groups().attach(index.owners).select("owner", "label")
    assert dict(rows(labels_df)) == {
        owner: min(group) for owner, group in groups.items()
    }


def test_groups_near_duplicates_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    sets = {f"{i:04d}": set(map(str, rng.sample(range(30), 25))) for i in range(3000)}
    candidate_counts = []
    original_verified = SetIndex._verified

    def verified_spy(index, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(index, candidates_df)

    monkeypatch.setattr(SetIndex, "_verified", verified_spy)
    assert rows(
        build_set_index(spark, sets, 0.5).groups().frame.select("label").distinct()
    ) == [("0000",)]
    assert sum(candidate_counts) < 20 * len(sets)


def test_find_frequent_itemsets(spark, narrow_lanes):
    rng = random.Random(2)
    baskets = [
        {str(int(rng.paretovariate(0.7))) for _ in range(rng.randint(1, 9))}
        for _ in range(296)
    ]
    baskets += [set(map(str, range(40)))] * 4
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )
    members = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    members_df = spark.createDataFrame(members, "basket int, item string")
    result_df = itemsets.find_frequent_itemsets(
        members_df, min_baskets=2, min_support=0.02
    )
    assert rows(result_df) == sorted(
        (list(items), n, n / 300) for items, n in counts.items() if n >= 6
    )


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_best_matches(spark, texts):
    targets = sorted((-weight, text) for text, is_target, weight in texts if is_target)
    expected = []
    for text in sorted(text for text, is_target, _ in texts if not is_target):
        matches = [
            (match, -weight)
            for weight, match in targets
            if is_one_edit_apart(text, match)
        ]
        if matches:
            expected.append((text, len(matches), *matches[0]))
    texts_df = spark.createDataFrame(
        texts, "text string, is_target boolean, weight bigint"
    )
    assert expected and rows(edits.best_match_one_edit_away(texts_df)) == expected


def test_best_match_one_edit_away(spark, narrow_lanes):
    rng = random.Random(3)
    short_texts = {
        "".join(rng.choices("aab\U0001f600", k=rng.randint(1, 9))) for _ in range(900)
    }
    texts = [
        (text, rng.random() < 0.5, rng.randint(1, 3)) for text in sorted(short_texts)
    ]
    texts += [
        ("ab" * 1500, True, 1),
        ("ab" * 1499 + "b", False, 0),
        ("c" + "ab" * 1499, False, 0),
    ]
    assert_best_matches(spark, texts)


def test_edit_keys_for_long_texts_are_bounded_and_omit_full_text(spark, monkeypatch):
    key_dfs, build_keys = [], edits._holes
    monkeypatch.setattr(
        edits, "_holes", lambda df: key_dfs.append(build_keys(df)) or key_dfs[-1]
    )
    base = "".join(random.Random(4).choices("abcdefgh/", k=7000))
    variants = [
        f"{base[: n // 2 * 70]}{n % 2}{base[n // 2 * 70 + 1 :]}" for n in range(200)
    ]
    texts = [(text, n % 3 == 0, n) for n, text in enumerate([base, *variants])]
    assert_best_matches(spark, texts)
    # For each of two widths: one short segment per variant, plus the 100 base segments they edit.
    assert key_dfs[0].count() <= 2 * (200 + 100) * edits._SHORT_PART_LENGTH
    assert "text" not in key_dfs[0].columns
