import numpy as np
import xxhash

from parcelmart.llm.components import connected_components
from parcelmart.llm.simhash import link_fingerprints, near_duplicates, simhash


def components(prints, radius):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in prints:
        for b in prints:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= radius:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {p: root(p) for p in prints}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"one two three four five".split()
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert simhash(words, 3) % 2**64 == expected
    assert simhash(words[:2], 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash([], 3) == 0


def test_links_lose_no_near_pair(spark):
    random = np.random.default_rng(3)
    prints = set()
    for centre in random.integers(-(2**63), 2**63 - 1, 12):  # dense groups, chains and single ones
        at = int(centre)
        for _ in range(25):
            for bit in random.integers(0, 63, random.integers(0, 5)):
                at ^= 1 << int(bit)
            prints.add(at)
    df = spark.createDataFrame([(p,) for p in prints], "bits long")
    for tree_size in (4096, 3):  # the second cuts shards into slices
        links = connected_components(link_fingerprints(df, tree_size=tree_size))
        found = {p: p for p in prints} | {r.node: r.root for r in links.collect()}
        assert found == components(prints, 3)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7), (3, 2)], "node long, root long")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 201)}


def test_groups_of_odd_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [
        (5, text, 1), (3, text.upper(), 1), (9, text.replace("w150 ", "other "), 1), (4, "quite another text here", 1),
        (8, "", 1), (6, None, 1), (7, " \n", 1), (None, text, 1), (4, "quite another text here", 1), (None, "no id and no partner", 1),
    ]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in found)
    assert groups == [(0, 0), (0, 3), (3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
