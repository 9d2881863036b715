"""Tests for SimHash fingerprints, the anchor-key join and near-duplicate grouping."""

import random
from itertools import combinations

import pytest

from offerloom.llm import jobs, simhash
from offerloom.llm.components import connected_components
from offerloom.operators.reshaping import literal_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def signed(word: int) -> int:
    return word - (word >> 63 << 64)


def expected_groups(rows):
    """Return each row's ``doc_id``, unsigned fingerprint and component by comparing all pairs."""
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    pairs = combinations(set(fingerprints), 2)
    roots = brute_force.components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 2]
    )
    members = {}
    for (doc_id, _), fp in zip(rows, fingerprints):
        members.setdefault(roots[fp], set()).add(doc_id)
    min_doc_ids = {
        root: min(ids - {None}, default=None) for root, ids in members.items()
    }
    return [
        (doc_id, fp, min_doc_ids[roots[fp]])
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected_groups(rows)
    ]
    assert to_sorted_tuples(
        jobs.group_similar_documents(spark, sample_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("distance", "halfway"), [(0, False), (1, False), (2, False), (2, True), (3, True)]
)
def test_anchor_join_finds_all_pairs_within_hamming_distance(spark, distance, halfway):
    rng, fingerprints = random.Random(distance), set()
    for base_fp in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(80):
            fingerprints.add(
                base_fp
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            )
    rows = [{"fingerprint": signed(fp)} for fp in fingerprints]
    df = literal_rows(spark, rows, {"fingerprint": "bigint"})
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    expected = [sorted(map(signed, pair)) for pair in near_pairs]
    assert to_sorted_tuples(
        simhash.find_near_duplicate_pairs(df, distance, halfway)
    ) == to_sorted_tuples(expected)


def test_rejects_distance_exceeding_bit_flip_table(spark):
    with pytest.raises(ValueError, match="meet_halfway"):
        simhash.find_near_duplicate_pairs(spark.range(1).toDF("fingerprint"), 4)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    awkward_session,
):
    path = random.Random(2).sample(range(-50, 50), 60)
    edges = [
        *zip(path, path[1:]),
        *[(900, leaf) for leaf in range(100, 140)],
        (7000, 7000),
    ]
    rows = [dict(zip("ab", edge)) for edge in edges]
    components_df = connected_components(
        literal_rows(awkward_session, rows, dict.fromkeys("ab", "bigint"))
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(components_df.collect()) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_grouping_handles_edge_cases_and_skewed_near_duplicates(awkward_session):
    rng = random.Random(3)
    text = generate_text(rng, 400)
    rows = make_edge_case_documents() + [(100 + n, text) for n in range(20)]
    rows += [
        (200 + n, f"{text.title()} {generate_text(rng, n % 5)}") for n in range(30)
    ]
    docs_df = with_conflicting_columns(documents(awkward_session, rows))
    expected = [
        (doc_id, signed(fp), group) for doc_id, fp, group in expected_groups(rows)
    ]
    assert to_sorted_tuples(simhash.group_near_duplicates(docs_df)) == to_sorted_tuples(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (0, "ONE"), (None, rows[6][1])])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[0], rows[3], rows[4], *rows[6:9], rows[10], (0, "ONE")]
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
