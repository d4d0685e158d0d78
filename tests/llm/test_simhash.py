"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import math
import random
import re
from itertools import combinations, product, starmap

import numpy as np
import pytest
import xxhash

from stridelake.llm import jobs
from stridelake.llm.golay import NONE, TOLERANCES, GolayKeys
from stridelake.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from stridelake.session import create_dataframe
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    make_documents,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def test_golay_indices_cover_word_and_its_one_bit_neighbours():
    golay = GolayKeys(4)
    for word in random.Random(1).sample(range(2**23), 200):
        neighbourhood = np.array([word, *(word ^ 1 << bit for bit in range(23))])
        indices = golay.indices(neighbourhood, 2)
        word_indices = set(indices[0]) - {NONE}
        assert (
            word_indices == set(indices[:, 0])
            and len(word_indices) in (1, 6)
            and max(word_indices) < 4096
        )


@pytest.mark.parametrize("distance", TOLERANCES)
def test_tolerances_cover_every_error_distribution(distance):
    def tolerates(table: tuple, errors: tuple) -> bool:
        return all(
            limit is None or count <= limit for count, limit in zip(errors, table)
        )

    for errors in product(range(distance + 1), repeat=3):
        rotations = [errors[n:] + errors[:n] for n in range(3)]
        covered = any(starmap(tolerates, product(TOLERANCES[distance], rotations)))
        assert covered or sum(errors) > distance


def test_random_fingerprints_have_low_key_collision_rate():
    keys, _ = GolayKeys(4).keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    collisions = np.count_nonzero(np.diff(np.sort(keys)) == 0)
    assert collisions / math.comb(20_000, 2) < 2.5e-6


@pytest.mark.parametrize("distance", TOLERANCES)
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    golay = GolayKeys(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3000)]
    flip_counts = [distance] * 2000 + [rng.randint(0, distance) for _ in range(1000)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count)) for count in flip_counts
    ]
    left = np.array(fingerprints, np.uint64).view(np.int64)
    right = left ^ np.array(flip_masks, np.uint64).view(np.int64)
    keys = {}
    for key, fingerprint in zip(
        *(array.tolist() for array in golay.keys(np.append(left, right)))
    ):
        keys.setdefault(fingerprint, set()).add(key)
    assert all(keys[a] & keys[b] for a, b in zip(left.tolist(), right.tolist()))


@pytest.mark.parametrize("part_size", [2048, 8], ids=["whole keys", "tiles"])
def test_spanning_edges_preserve_connected_components(spark, part_size):
    rng = random.Random(7)
    centre = rng.getrandbits(63)
    # These fingerprints share their two upper segments, and therefore the same hot keys.
    cluster = {centre ^ rng.getrandbits(21) for _ in range(300)}
    chain = [-(2**63)]
    for _ in range(50):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
    fingerprints = {
        value: value for value in {*cluster, *chain, chain[-1] ^ 0b11111, -1, 0}
    }
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in fingerprints] * 2, "fingerprint bigint"
    )
    edges = collect_sorted(find_spanning_edges(fingerprints_df, part_size=part_size))
    expected = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 20 < len(set(expected.values())) < 250
    assert reference_components(fingerprints, edges) == expected


def test_simhash_groups_job_matches_reference(spark, medium_snapshot):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts_by_id(medium_snapshot).items()
    }
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    result_df = jobs.simhash_groups(spark, medium_snapshot)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        collect_sorted(result_df, "doc_id", "fingerprint", "component_id") == expected
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = generate_text("long", 70_000)
    rows = [
        (None, "Two\x0bwords"),
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "ÉA\xa0b"),
    ]
    rows += [
        (5, "two WORDS"),
        (5, "two WORDS"),
        (5, "other"),
        (7, long_text),
        (6, f"{long_text} more"),
    ]
    return with_clashing_columns(make_documents(spark, rows))


def test_groups_edge_case_rows(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        reference_fingerprint(row.text or "") for row in odd_docs.collect()
    )
    assert {(row.doc_id, row.component_id, row.component_size) for row in actual} == {
        *((None, 5, 3), (None, None, 1), (1, 1, 3), (2, 1, 3), (3, 1, 3)),
        *((4, 4, 1), (5, 5, 3), (5, 5, 1), (6, 6, 2), (7, 6, 2)),
    }


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (5,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows_and_unsupported_distance_raises(spark):
    empty_df = make_documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        near_duplicate_groups(empty_df, max_distance=6)
