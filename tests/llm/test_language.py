import math
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from sluiceway.llm import queries
from sluiceway.llm.language import CharNgramHasher
from tests.support import read_dataset_rows, rows_of

TRAINING = [(0, "abba baab", "x"), (1, "ab ba", "x"), (2, "Äb, cc 1", "y")]
IGNORED = [(3, None, "z"), (4, "ccc", None)]


def count_ngrams(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    padded = " ".join(["", *letters.split(), ""])
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["ab", None, "", "É1é  x", "b"]
    buckets, counts = CharNgramHasher().counts(pa.array(texts))
    for row, text in enumerate(texts):
        expected = [] if text is None else sorted(count_ngrams(text).values())
        assert (
            sorted(counts[buckets.offsets[row] : buckets.offsets[row + 1]]) == expected
        )


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_empty_or_null_input_returns_no_ngrams(texts):
    buckets, counts = CharNgramHasher().counts(pa.array(texts, pa.string()))
    assert (len(buckets), len(buckets.values), len(counts)) == (len(texts), 0, 0)


def test_holdout_accuracy(spark, small_data):
    label_by_id = {
        row["doc_id"]: row["lang"] for row in read_dataset_rows(small_data, "documents")
    }
    rows = rows_of(queries.document_languages(spark, small_data))
    is_correct = [
        label_by_id[doc_id] == language
        for doc_id, is_holdout, language, _ in rows
        if is_holdout
    ]
    assert len(rows) == len(label_by_id) and len(is_correct) > len(rows) / 4
    assert sum(is_correct) >= 0.98 * len(is_correct)
