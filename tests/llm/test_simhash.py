import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from basketry.llm.covering import MAX_BUCKET_ROWS, covering_masks, near_links
from basketry.llm.queries import near_duplicate_groups
from basketry.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    sorted_rows,
    make_clean_text,
    query_rows,
    with_extra_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if ((fingerprints[left_id] ^ fingerprints[right_id]) % 2**64).bit_count() <= 3:
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


def test_query_matches_brute_force(spark, sample_dir):
    doc_rows = query_rows(sample_dir, "SELECT doc_id, text FROM documents", "documents")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in doc_rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_components(fingerprints).items()
    ]
    assert sorted_rows(
        near_duplicate_groups(spark, sample_dir).drop("component_size")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for parent_mask in (0, *covering_masks(radius)):
        masks = covering_masks(radius, parent_mask)
        assert all(mask & parent_mask == parent_mask for mask in masks)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not parent_mask >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_rows", [8, MAX_BUCKET_ROWS])
def test_components_match_brute_force_for_clusters_and_chains(spark, bucket_rows):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [
        flip_random_bits(centre, rng.randrange(6))
        for centre in (0, rng.getrandbits(64))
        for _ in range(150)
    ]
    for _ in range(60):
        values.append(flip_random_bits(values[-1], rng.choice([3, 3, 3, 3, 4])))
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in enumerate(rng.sample(values, len(values)))
    }
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id bigint, fingerprint bigint"
    )
    components_df = group_fingerprints(fingerprints_df, bucket_rows=bucket_rows)
    assert dict(
        components_df.select("doc_id", "component_id").collect()
    ) == reference_components(fingerprints)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(4096).toDF("fingerprint")
    assert 4095 <= near_links(cluster_df, 3).count() <= 15 * 4096


def test_deduplication_handles_edge_cases(spark):
    long_text = make_clean_text(0, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "É b"),
        (5, "É\tB"),
        (6, "é b"),
        (None, "É b"),
        (None, "alone"),
    ]
    rows += [
        (7, make_clean_text(1)),
        (7, make_clean_text(1)),
        (7, make_clean_text(2)),
        (9, long_text),
        (8, f"{long_text} more"),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        "fingerprint component_id row_key root key row",
    )
    components = [1, 1, 1, 4, 4, 6, 4, None, 7, 7, 7, 8, 8]
    expected = [
        (doc_id, reference_simhash(text), component)
        for (doc_id, text), component in zip(rows, components, strict=True)
    ]
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component, _ in find_near_duplicates(docs_df).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        [rows[index] for index in (0, 3, 5, 7, 8, 10, 12)]
    )
    assert (
        find_near_duplicates(docs_df.limit(0)).isEmpty()
        and drop_near_duplicates(docs_df.limit(0)).isEmpty()
    )
