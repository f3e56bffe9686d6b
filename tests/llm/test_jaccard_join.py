import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import bitmap_tiles, jaccard_join, queries
from aislerank.llm.components import connected_components
from tests.llm.corpora import (
    create_documents_df,
    mutate_text,
    find_connected_components,
    generate_text,
)
from tests.support import NO_BROADCASTS, assert_matches_sql, configured, create_df, rows


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(texts, width, threshold):
    shingle_sets = [get_shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if len(a & b) >= threshold * len(a | b)]
    return find_connected_components(len(shingle_sets), edges)


def make_near_duplicate_texts():
    """Generate near-duplicates around threshold and size-band boundaries, chains and boilerplate."""
    rng, texts = random.Random(0), []
    for base_seed, num_words in enumerate([7, 12, 20, 36, 68, 132, 260]):
        base_words = generate_text(base_seed, num_words + 40).split()
        for seed in range(40):
            length = max(num_words + rng.randint(-num_words // 4, num_words // 4), 1)
            texts.append(
                mutate_text(
                    " ".join(base_words[:length]), seed, rng.randint(0, num_words // 25)
                )
            )
    chain_words = generate_text(50, 900).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 11)]
    texts += [
        f"{generate_text(60, 30)} {generate_text(seed, seed % 12)}"
        for seed in range(1000, 1100)
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, corpus), corpus, "ngram_jaccard_join"
    )


@pytest.mark.parametrize(
    ("width", "threshold", "blocks", "session"),
    [(5, "0.75", (300, 300), NO_BROADCASTS), (2, "0.9", (10_000, 10_000), {})],
)
def test_components_match_brute_force_across_block_sizes(
    spark, width, threshold, blocks, session
):
    texts = make_near_duplicate_texts()
    with patch.object(jaccard_join, "BLOCK_SHINGLES", blocks), configured(
        spark, session
    ):
        docs = create_documents_df(spark, list(enumerate(texts)))
        result = jaccard_join.find_near_duplicates(
            docs, width, float(threshold)
        ).collect()
    expected = brute_force_clusters(texts, width, Fraction(threshold))
    assert [row.component_id for row in sorted(result)] == expected


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    expected = [
        (1, "a b c d e f g h"),
        (3, "a b c d e f x y"),
        (5, ""),
        (6, None),
        (None, "alone"),
    ]
    duplicates = [
        (2, "A b c d e f g"),
        (3, "a b c d e f x y"),
        (None, "a b c d e f g h"),
    ]
    deduplicated = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, duplicates + expected)
    )
    assert rows(deduplicated) == rows(create_documents_df(spark, expected))


@settings(deadline=None)
@given(st.lists(st.text("aAbé\x00 \n\x1c", max_size=60), max_size=5), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(row)
        for row in jaccard_join.build_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    raw_sets = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


def test_bitmap_tiles_skip_intersections_for_dissimilar_or_already_connected_sets():
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 50)}" for seed in range(1, 50)
    ]
    texts += [mutate_text(generate_text(99, 150), seed, 1) for seed in range(50)]
    shingle_sets = jaccard_join.build_shingle_sets(pa.array(texts), 5)
    with patch.object(
        bitmap_tiles, "overlap", wraps=bitmap_tiles.overlap
    ) as overlap_spy:
        edges = bitmap_tiles.find_tile_edges(
            shingle_sets, np.arange(len(shingle_sets)), 7, Fraction(3, 4)
        )
    assert len(edges) == overlap_spy.call_count == 49


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((299, node) for node in range(100, 299))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = connected_components(
        create_df(spark, edges, "node long, root long"), links_per_task
    )
    expected = enumerate(find_connected_components(500, edges))
    assert sorted(rows(components)) == [
        (node, root) for node, root in expected if node != root
    ]
