"""Tests for near-duplicate detection, using brute-force pairwise similarity as the reference."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_df_with_conflicting_columns,
    apply_random_edits,
    make_documents,
    random_text,
    with_edge_case_rows,
    split_on_whitespace,
)
from tests.support import collect_column, collect_rows
from wardlake.llm import near_duplicates
from wardlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from wardlake.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)


def shingle_weights(text: str, width: int) -> Counter:
    words = split_on_whitespace(text.lower())
    counts = Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in pairs.items())
        for (x_i, y_i), count in pairs.items()
        if x_i and y_i
    )


def brute_force_duplicate_classes(texts: list[str]) -> list[int]:
    weights, classes = [shingle_weights(text, 5) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            classes[i] != classes[j]
            and reference_probability_jaccard(weights[i], weights[j]) >= 0.8 - 1e-9
        ):
            labels_to_merge = classes[i], classes[j]
            classes = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in classes
            ]
    return classes


@pytest.mark.parametrize("seed", range(6))
def test_signature_match_rate_approximates_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(
            rng.choices("abcdefghij", [rng.random() ** 6 for _ in range(10)], k=300)
        )
        for _ in range(2)
    ]
    expected = reference_probability_jaccard(
        *(shingle_weights(text, 1) for text in texts)
    )
    shingles = weighted_shingles(pa.array(texts), 1)
    assert probability_jaccard(shingles.of(0), shingles.of(1)) == pytest.approx(
        expected
    )
    left_signature, right_signature = compute_signatures(shingles, 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert (compute_signatures(shingles.of(1), 4000)[0] == right_signature).all()


@pytest.mark.parametrize("block_docs", [256, 4])
def test_duplicate_classes_match_brute_force(cluster_like, block_docs):
    rng = random.Random(3)
    # Each text is an edit of an earlier one, so buckets hold several classes and most edges bypass the bucket leader.
    variants = [random_text(rng, 150).split()]
    for _ in range(70):
        variants.append(
            apply_random_edits(
                rng, rng.choice(variants), rng.randrange(7), random_text(rng, 9).split()
            )
        )
    texts = (
        [" ".join(words) for words in variants]
        + [random_text(rng, 40) for _ in range(10)]
        + ["a b", "A\nB", "a b c"]
    )
    rng.shuffle(texts)
    expected_classes = brute_force_duplicate_classes(texts)

    result_df = find_duplicate_classes(
        make_df_with_conflicting_columns(cluster_like, make_documents(texts)),
        SimilarityConfig(block_docs=block_docs),
    )
    assert sorted(result_df.collect()) == list(enumerate(expected_classes))
    assert 20 < len(set(expected_classes)) < 70


def test_overlaps_bound_similarity():
    rng = random.Random(5)
    for _ in range(500):
        x, y = (
            Counter(
                {shingle: rng.uniform(1, 5) for shingle in rng.sample(range(12), 10)}
            )
            for _ in range(2)
        )
        overlaps = [
            sum(weights[shingle] for shingle in x & y) / weights.total()
            for weights in (x, y)
        ]
        min_overlap_both, min_overlap_either = SimilarityConfig(
            reference_probability_jaccard(x, y)
        ).least_overlaps
        assert min(overlaps) >= min_overlap_both and max(overlaps) >= min_overlap_either


def test_pages_sharing_a_template_skip_tiling_without_missing_duplicates(
    spark, monkeypatch
):
    rng = random.Random(6)
    captured_tiles = []
    make_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    dissimilar_prefix = random_text(rng, 160)
    mixed_prefix = random_text(rng, 160)
    texts = [
        f"{dissimilar_prefix} {random_text(rng, rng.choice([22, 30, 45]))}"
        for _ in range(60)
    ]
    # The longest texts come first and become bucket leaders. Those with 25 extra words connect only via the shortest.
    texts += [
        f"{mixed_prefix} {random_text(rng, n_words)}"
        for n_words in [45] * 20 + [35] * 20 + [25] * 20 + [10]
    ]
    expected_classes = brute_force_duplicate_classes(texts)

    result_df = find_duplicate_classes(
        make_df_with_conflicting_columns(spark, make_documents(texts)),
        SimilarityConfig(block_docs=1),
    )
    assert sorted(result_df.collect()) == list(enumerate(expected_classes))
    assert len(set(expected_classes)) == 101
    assert (
        captured_tiles[0]
        .filter("doc_id < 60")
        .groupBy("bucket")
        .count()
        .filter("count > 3")
        .isEmpty()
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = random_text(random.Random(4), 50)
    rows = with_edge_case_rows(make_documents([text, text.upper(), "alone"]))
    base_id = 2**62
    docs = make_df_with_conflicting_columns(spark, rows)
    duplicate_to_canonical = {
        1: 0,
        base_id + 1: base_id,
        base_id + 2: base_id,
        base_id + 3: base_id,
        base_id + 8: base_id + 7,
    }
    ids = [row["doc_id"] for row in rows]
    assert Counter(find_duplicate_classes(docs).collect()) == Counter(
        (n, duplicate_to_canonical.get(n, n)) for n in ids
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(collect_column(deduplicated_df, "doc_id")) == Counter(
        [*set(ids) - set(duplicate_to_canonical), None]
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_rows(
            find_duplicate_classes(make_df_with_conflicting_columns(spark, []))
        )
        == []
    )
