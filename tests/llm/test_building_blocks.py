import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.batches import rebatch_by_key
from sluiceway.llm.words import NOT_WHITE_SPACE, Words
from tests.support import rows_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉ\x00 \n", max_size=40)))
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    words = Words.of(pa.array(texts, pa.string()), NOT_WHITE_SPACE)
    tokens = words.spellings.to_binary().to_pylist()
    hashes = words.hashes()
    assert tokens == sum(expected, [])
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


def test_groups_are_not_split_between_batches():
    batches = (
        pa.record_batch({"k": pa.array(keys, "int8")})
        for keys in ([1, 2], [2], [], [2, 3])
    )
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")] == [
        [1],
        [2, 2, 2],
        [3],
    ]
