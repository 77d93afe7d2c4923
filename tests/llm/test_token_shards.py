import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.byte_pairs import WordEncoder
from sluiceway.llm.feistel import FeistelPermutation
from tests.support import read_dataset_rows, rows_of

SHAPE = {"sequence_length": 128, "sequences_per_shard": 300}


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return WordEncoder(vocabulary, {}), vocabulary.encoding()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    permuted = permutation.apply(indices)
    assert np.array_equal(np.sort(permuted), indices)
    assert np.array_equal(permutation.invert(permuted), indices)


def test_permutations_with_different_keys_are_uncorrelated():
    indices = np.arange(20_000)
    perm_a, perm_b = (
        FeistelPermutation(len(indices), key).apply(indices) for key in "ab"
    )
    assert (
        np.abs(
            np.triu(np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]), 1)
        ).max()
        < 0.03
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("a1 's\n  é."), max_size=4))
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encode, reference = encoders
    tokens = encode(pa.array(texts, pa.string()))
    assert tokens.to_lists().to_pylist() == list(map(reference.encode_ordinary, texts))


def test_long_character_runs_round_trip(encoders):
    encode, reference = encoders
    text = " " * 1_200_000 + "x" + "é" * 150_000
    assert reference.decode(encode(pa.array([text])).values.tolist()) == text


def test_training_sequences_cover_all_tokens_and_documents(spark, small_data, encoders):
    docs = read_dataset_rows(small_data, "documents")
    rows = queries.training_sequences(spark, small_data).collect()
    n_tokens = sum(len(encoders[1].encode_ordinary(doc["text"])) + 1 for doc in docs)
    assert sum(row.n_tokens for row in rows) == n_tokens
    assert {doc_id for row in rows for doc_id in row.doc_ids} == {
        doc["doc_id"] for doc in docs
    }
