import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.simhash.components import connected_components
from tallyhouse.llm.simhash.dedup import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.simhash.fingerprints import compute_fingerprint
from tallyhouse.llm.simhash.links import find_near_duplicate_edges
from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.scratch import ScratchSpace
from tests.comparing import rows_of
from tests.llm.corpora import documents, random_text, with_clashing_columns


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left].update(components[right])
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_implementation(chance):
    texts = [
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "Äb c\x0bD\x1ce  f",
        "x y z " * 9,
        random_text(chance, 70_000),
    ]
    assert [compute_fingerprint(text.encode(), 3) % 2**64 for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(2, 1000), (2, 40), (3, 1000), (5, 1000), (1, 1000)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    scattered, chance, distance, shard_size
):
    fingerprints = {chance.getrandbits(64) for _ in range(12)}
    for centre, cluster_size in zip(list(fingerprints), (150, 40, 40, 9, 9)):
        bit_flips = (
            chance.sample(range(64), chance.randint(1, 6)) for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = [value - 2**63 for value in fingerprints]
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]

    with ScratchSpace(scattered) as scratch:
        fingerprints_df = create_small_df(
            scattered, zip(fingerprints), "fingerprint long"
        )
        edges = rows_of(
            find_near_duplicate_edges(fingerprints_df, distance, shard_size, scratch)
        )
    assert near_pairs and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_finds_components_spanning_multiple_partitions(scattered, chance):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, 1001 + leaf) for leaf in range(100)]
        + [(-5, -7)]
    )
    chance.shuffle(edges)
    with ScratchSpace(scattered) as scratch:
        roots = rows_of(
            connected_components(
                create_small_df(scattered, edges, "left long, right long"), scratch, 30
            )
        )
    nodes = [node for node, _ in roots]
    assert len({root for _, root in roots}) == 3 and len(nodes) == 254
    assert reference_connected_components(
        nodes, roots
    ) == reference_connected_components(nodes, edges)


def test_handles_edge_case_rows(scattered, chance):
    long_text = random_text(chance, 30_000)
    short_text = random_text(chance, 50)
    null_id_text = random_text(chance, 50)
    rows = [
        (9, long_text),
        (4, long_text.upper() + " end"),
        (None, long_text),
        (7, None),
        (6, ""),
        (8, " \n"),
    ]
    rows += [
        (2, short_text),
        (2, short_text),
        (2, random_text(chance, 50)),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = with_clashing_columns(documents(scattered, rows))

    groups = rows_of(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [(None, None)] * 2 + [(None, 4)] + [(2, 2)] * 3 + [
        (4, 4),
        (6, 6),
        (7, 6),
        (8, 6),
        (9, 4),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (None, 2, 2, 4, 6)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    expected = [
        (key, f"{fingerprints[key]:016x}", component_id)
        for key, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert rows_of(queries.simhash_groups(spark, sample_dir)) == expected
