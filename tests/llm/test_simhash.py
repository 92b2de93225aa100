import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartwise.llm import queries, simhash
from cartwise.llm.components import find_connected_components
from tests.comparison import assert_rows, group_by_key
from tests.llm.corpus import ODD_TEXTS, random_text, read_records, table


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = [
        sum(count for h, count in hashes.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("text", ODD_TEXTS, ids=range(len(ODD_TEXTS)))
def test_fingerprint_matches_reference_on_edge_cases(text):
    assert simhash.fingerprint(
        (text or "").encode()
    ) % 2**64 == reference_fingerprint(text)


def test_groups_match_all_pairs_comparison(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(data_dir, "documents")}
    fingerprints = {
        doc_id: simhash.fingerprint(text.encode()) % 2**64
        for doc_id, text in texts.items()
    }
    assert all(
        fingerprints[doc_id] == reference_fingerprint(texts[doc_id])
        for doc_id in list(texts)[:100]
    )
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (a, b)
        for a, hash_a in zip(ids, hashes)
        for b in ids[np.bitwise_count(hashes ^ hash_a) <= 3]
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected)


@pytest.mark.parametrize("bucket_size", [2, simhash.BUCKET_SIZE])
def test_splitting_oversized_buckets_preserves_components(spark, bucket_size):
    rng, fingerprints = Random(5), set()
    for variable_bits in (range(64), range(32), range(40, 64), range(5)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(120):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(2, 5))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    df = table(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.find_near_duplicate_edges(df, bucket_size=bucket_size).collect()
    reference_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= 3
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_dense_cluster_produces_sparse_edge_list(spark):
    edges = simhash.find_near_duplicate_edges(
        spark.range(1_024).toDF("fingerprint")
    ).collect()
    assert set(reference_connected_components(range(1_024), edges).values()) == {0}
    assert len(edges) < 8 * 1_024


def test_connected_components_merge_long_chains_across_tasks(spark):
    edges = [(n, n + 1) for n in range(400) if n != 250] + [
        (-1, -n) for n in range(2, 100)
    ]
    labels = find_connected_components(
        table(spark, edges, "left long, right long"), links_per_task=170
    )
    components = group_by_key(
        (label, node) for node, label in labels.collect()
    ).values()
    assert sorted(map(sorted, components)) == [
        [*range(-99, 0)],
        [*range(251)],
        [*range(251, 401)],
    ]


def test_deduplication_keeps_one_row_per_group_on_edge_cases(spark, no_broadcast):
    long_text = random_text(1, 3_000)
    short_text = random_text(2, 50)
    rows = [(doc_id, long_text, "copy") for doc_id in range(10, 300)]
    rows += [
        (5, f"{long_text.upper()} end", "near"),
        (1, None, "null"),
        (2, "", "empty"),
    ]
    rows += [
        (3, short_text, "twice"),
        (3, short_text, "twice"),
        (None, random_text(3, 50), "no id"),
    ]
    docs = table(spark, rows, "doc_id long, text string, identity string")
    docs = docs.selectExpr("*", "7 AS component_id", "8 AS fingerprint", "9 AS _salt")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, "near"), (1, "null"), (3, "twice"), (None, "no id")]
    assert_rows(deduplicated.drop("text"), [(*row, 7, 8, 9) for row in expected])


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(
        table(spark, [], "doc_id long, text string")
    ).isEmpty()
