import random
import re
from itertools import combinations

import pytest
import xxhash

from tallymill.llm import queries
from tallymill.llm.corpus import load
from tallymill.llm.dedup.hamming_trie import find_spanning_edges
from tallymill.llm.dedup.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.helpers import (
    row_multiset,
    reference_components,
    physical_plan,
    collect_rows,
)
from tests.llm.helpers import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(words[n : n + 4]), 42):064b}"
        for n in shingle_starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_near_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    component_ids = {}
    for members in reference_components(
        [*find_pairs_within_distance(fingerprints, 4), *zip(fingerprints, fingerprints)]
    ):
        ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in members and doc_id is not None
        ]
        component_ids |= dict.fromkeys(members, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in doc_fingerprints]


def signed(value):
    return value - (value >> 63 << 64)


def get_components_and_edge_count(table, fingerprints, *options):
    edges_df = find_spanning_edges(
        table("fingerprint bigint", zip(map(signed, fingerprints))), *options
    )
    edges = [(a % 2**64, b % 2**64) for a, b in collect_rows(edges_df)]
    return reference_components(edges), len(edges)


@pytest.mark.parametrize(
    ("distance", "node_capacity"), [(0, 9), (4, 4096), (4, 1), (7, 4096)]
)
def test_trie_join_matches_brute_force(table, distance, node_capacity):
    # Use isolated pairs at and just above the threshold so no other edge can mask a missed match.
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(400):
        value, bits = rng.getrandbits(64), rng.sample(
            range(64), distance + rng.randrange(2)
        )
        fingerprints |= {value, value ^ sum(1 << bit for bit in bits)}
    components, _ = get_components_and_edge_count(
        table, fingerprints, distance, node_capacity
    )
    assert components == reference_components(
        find_pairs_within_distance(fingerprints, distance)
    )


def test_splits_dense_cluster_without_emitting_all_edges(table):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(20), 11)
    fingerprints = {
        centre ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(1500)
    }
    all_edges = find_pairs_within_distance(fingerprints, 4)
    components, edge_count = get_components_and_edge_count(table, fingerprints, 4, 200)
    assert components == reference_components(all_edges)
    assert edge_count < len(all_edges) / 10


def test_fingerprints_match_reference_for_edge_case_texts(documents):
    texts = [None, "", " \t\r\n", "One", "a\vB\fc", "É é\xa0x\x1fy z w", "a b " * 9]
    texts.append(generate_text(1, 70_000))
    fingerprints_df = documents(enumerate(texts)).select(fingerprint("text"))
    assert collect_rows(fingerprints_df) == [
        (signed(reference_fingerprint(text)),) for text in texts
    ]


def test_query_matches_brute_force(spark, larger_dir, stored):
    expected = reference_near_duplicate_groups(
        (row["doc_id"], row["text"]) for row in stored("documents")
    )
    assert row_multiset(
        queries.near_duplicate_groups(spark, larger_dir)
    ) == row_multiset(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )


def test_handles_near_duplicates_duplicate_rows_and_null_ids(documents):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [(n, f"{text_a} {n}") for n in range(5, 25)] + [
        (5, f"{text_a} 5"),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (31, None), (30, " ")]
    docs_df = with_conflicting_columns(documents(rows))

    assert row_multiset(group_near_duplicates(docs_df)) == row_multiset(
        (doc_id, signed(value), component_id)
        for doc_id, value, component_id in reference_near_duplicate_groups(rows)
    )
    expected = [(5, f"{text_a} 5"), (5, text_b), (None, text_c), (30, " ")]
    assert row_multiset(drop_near_duplicates(docs_df)) == row_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(drop_near_duplicates(load(spark, sample_dir, "documents")))
    # Expect two shuffles on the join key: one for the documents and one for the keys to keep.
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?!fingerprint|node|component)", plan
            )
        )
        == 2
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
