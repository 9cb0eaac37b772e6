"""Tests that SimHash fingerprints, similar pairs and clusters match a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.llm import queries
from screenmart.llm.components import find_component_roots
from screenmart.llm.corpus import filter_documents, salted_join
from screenmart.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_by_simhash,
)
from tests.comparing import row_multiset
from tests.llm.made_up import Doc, ascii_lower, split_words


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        merged_roots = {roots[left], roots[right]}
        roots = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in roots.items()
        }
    return roots


def expected_groups(docs):
    fingerprints = [fingerprint(doc.text) for doc in docs]
    roots = roots_of(fingerprints, find_near_duplicate_pairs(fingerprints, 2))
    for doc, doc_hash in zip(docs, fingerprints):
        ids = [
            other.doc_id
            for other, other_hash in zip(docs, fingerprints)
            if roots[other_hash] == roots[doc_hash]
        ]
        min_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield doc.doc_id, f"{doc_hash:016x}", min_id, doc.doc_id == min_id


def test_query_matches_brute_force(spark, small_tables, sample_docs):
    assert row_multiset(queries.simhash_dedup(spark, small_tables)) == Counter(
        expected_groups(sample_docs)
    )


def test_clusters_and_deduplicates_edge_case_rows(odd_table, odd_docs):
    clusters = cluster_by_simhash(odd_table)
    expected = list(expected_groups(odd_docs))
    assert row_multiset(clusters.drop("key", "root")) == Counter(expected)
    deduplicated = filter_documents(odd_table, clusters, "root").select(*Doc._fields)
    assert row_multiset(deduplicated) == {
        doc: 1 for doc, result in zip(odd_docs, expected) if result[3]
    }


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(1, 1024), (2, 1024), (3, 1024), (2, 8)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_overflow(
    spark, max_distance, bucket_limit
):
    rng, fingerprints = random.Random(0), set()
    for centre, size in [
        (0, 150),
        (2**64 - 1, 12),
        *((rng.getrandbits(64), 12) for _ in range(20)),
    ]:
        for _ in range(size):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
                )
                - 2**63
            )
    pairs = find_similar_pairs(
        create_summary_df(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
        bucket_limit,
    )
    assert {
        tuple(sorted(pair)) for pair in pairs.collect()
    } == find_near_duplicate_pairs(fingerprints, max_distance)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = roots_of({node for edge in edges for node in edge}, edges)
    actual = find_component_roots(
        create_summary_df(spark, edges, "left bigint, right bigint")
    )
    assert row_multiset(actual) == {
        (node, root): 1 for node, root in expected.items() if node != root
    }


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    skewed_df = session.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS value")
    joined = salted_join(
        skewed_df, session.range(9_000).toDF("value"), "value", spread_by="id"
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 1_200


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
