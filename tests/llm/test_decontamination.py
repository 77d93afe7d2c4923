import random
import re

import pytest

from sluiceway.llm import queries
from tests.support import assert_matches_sql, rows_of

_rng = random.Random(4)
ITEMS = [(n, ", ".join(_rng.choices("abcé", k=2 + n))) for n in range(12)]
ITEMS += [
    ITEMS[3],
    (20, None),
    (21, " ?"),
    (None, "c c c"),
    (22, "a unheard"),
    (23, "456"),
]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def covered(doc_words, item_words, window, max_skips):
    """Return the word positions covered by the shortest match of each n-gram from each start."""
    width = min(window or len(item_words), len(item_words))
    positions = set()
    for offset in range(len(item_words) - width + 1 if item_words else 0):
        for start in (
            pos for pos, word in enumerate(doc_words) if word == item_words[offset]
        ):
            lookahead = enumerate(doc_words[start : start + width + max_skips], start)
            ngram = item_words[offset : offset + width]
            matches = [
                next((i for i, word in lookahead if word == target), None)
                for target in ngram
            ]
            if None not in matches:
                positions.update(range(start, matches[-1] + 1))
    return positions


def test_benchmark_overlap_matches_sql(spark, small_data):
    result_df = queries.benchmark_overlap(spark, small_data)
    assert_matches_sql(result_df, small_data, queries.BENCHMARK_OVERLAP_SQL)
