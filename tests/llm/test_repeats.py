import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.arrays import Ragged
from sluiceway.llm.repeats import remove_repeated_substrings
from sluiceway.llm.suffix_array import _SuffixGroups, build_suffix_array
from tests.support import assert_same_rows, read_dataset_rows

SMALL_ALPHABET_BYTES = st.text("ab\x00", max_size=60).map(str.encode)


def brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + width]) for t in texts for i in range(len(t) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=20), max_size=5))
def test_suffix_array_is_sorted(texts):
    suffixes = [(text[i:], n) for n, text in enumerate(texts) for i in range(len(text))]
    order = build_suffix_array(Ragged.of_bytes(pa.array(texts, pa.binary())))
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_first_phase_computes_longest_lyndon_prefixes(symbols):
    text = [0, *symbols, 0]
    groups = _SuffixGroups(np.array(text, np.uint16))
    for block in reversed(groups.blocks):
        groups.grow_lyndon_prefixes(block)
    for start in range(1, len(text) - 1):
        next_smaller = next(
            i for i in range(start + 1, len(text)) if text[i:] < text[start:]
        )
        assert groups.end[start] == next_smaller


def test_repeated_bytes_match_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows(small_data, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(rows, 200)
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_data), expected)


def test_texts_are_shuffled_once(spark, small_data):
    result_df = remove_repeated_substrings(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    result_df.toArrow()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    # A reused stage appears more than once with the same plan ID, so count distinct IDs.
    assert (
        len(set(re.findall(r"\[plan_id=(\d+)\]\n.*partial_first\(struct\(id", plan)))
        == 1
    )
