"""Tests for greedy string tiling and contamination detection against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import documents, odd_rows, generate_text, table, words
from tests.support import collect_rows
from wardstar.llm import decontamination
from wardstar.llm.decontamination import (
    find_benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from wardstar.llm.tiling import greedy_string_tiling

BENCHMARK_WORDS = words(100, 40)


def benchmark(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def compute_reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p: int, t: int) -> int:
        matches = [a is not None and a == b for a, b in zip(pattern[p:], text[t:])]
        return [*matches, False].index(False)

    while True:
        starts = product(range(len(pattern)), range(len(text)))
        neg_length, p, t = min(
            ((-get_match_length(p, t), p, t) for p, t in starts), default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        pattern[p : p - neg_length] = text[t : t - neg_length] = [None] * -neg_length
        tiles.append((p, t, -neg_length))


def test_greedy_string_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        pattern = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 30))
        text = rng.choices(range(3), k=10) + pattern[rng.randint(0, 9) :] + pattern[:12]
        min_match = rng.randint(1, 5)
        assert greedy_string_tiling(
            pattern, text, min_match
        ) == compute_reference_tiles(pattern, text, min_match)


@pytest.mark.parametrize("crowded", [False, True])
def test_benchmark_overlaps_match_all_pairs_reference(
    spark, request, monkeypatch, crowded
):
    if crowded:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    rng = random.Random(2)
    phrases = [generate_text(n, rng.randint(2, 6)) for n in range(12)]
    benchmark_rows = [(n, " ".join(rng.choices(phrases, k=3))) for n in range(15)]
    doc_rows = [(n, ", ".join(rng.choices(phrases, k=4)).upper()) for n in range(40)]
    expected = []
    for (doc_id, text), (item_id, item_text) in product(doc_rows, benchmark_rows):
        tiles = compute_reference_tiles(
            item_text.split(), re.findall(r"\w+", text.lower()), 4
        )
        if (
            coverage := sum(length for *_, length in tiles) / len(item_text.split())
        ) >= 0.5:
            expected.append((doc_id, item_id, coverage, tiles))
    actual = find_benchmark_overlaps(
        documents(spark, doc_rows), benchmark(spark, benchmark_rows)
    ).collect()
    assert (
        sorted((*row[:3], list(map(tuple, row.tiles))) for row in actual)
        == expected
        != []
    )


def test_detects_reordered_passages_and_preserves_edge_case_rows(spark):
    passages = [
        " ".join(BENCHMARK_WORDS[start : start + 5]) for start in range(0, 40, 5)
    ]
    contaminated_rows = [
        (1, " filler ".join(reversed(passages))),
        *[(2, " ".join(BENCHMARK_WORDS[:20]))] * 2,
        (3, generate_text(3, 200_000) + "\n" + " ".join(BENCHMARK_WORDS)),
    ]
    clean_rows = [
        (4, " ".join(BENCHMARK_WORDS[:19])),
        (5, " ".join(BENCHMARK_WORDS[:10] * 9)),
        *odd_rows(),
    ]
    items = [
        *[(7, " ".join(BENCHMARK_WORDS))] * 2,
        (8, " ".join(BENCHMARK_WORDS)),
        (9, None),
        (10, "x"),
        (None, ""),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    items = benchmark(spark, items)

    expected = [
        (doc_id, True, 2, 7, 0.5 if doc_id == 2 else 1.0)
        for doc_id, _ in contaminated_rows
    ]
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    assert Counter(collect_rows(detect_contamination(docs, items))) == Counter(expected)
    clean_df = drop_contaminated(docs, items)
    assert Counter(collect_rows(clean_df)) == Counter(
        collect_rows(documents(spark, clean_rows))
    )


def test_drops_contaminated_documents_with_null_ids(spark):
    rows = [(None, " ".join(BENCHMARK_WORDS))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, rows)).isEmpty()


def test_handles_empty_documents_or_benchmark_table(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    assert detect_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
