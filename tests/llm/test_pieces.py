import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.arrays import Ragged
from sluiceway.llm.pieces import load_piece_model
from tests.support import read_dataset_rows, rows_of


@pytest.fixture(scope="module")
def model(piece_model_path):
    return load_piece_model(piece_model_path)


@pytest.fixture(scope="module")
def library(piece_model_path):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model_path)


def encode(model, texts, alpha):
    keys = np.arange(len(texts), dtype=np.uint64)
    return model.encode(Ragged.of_bytes(pa.array(texts, pa.string())), keys, alpha)


def segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest) for rest in segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("text", ["unrelated", "né  à"])
def test_sampling_matches_segmentation_distribution(model, library, text):
    candidates = list(segmentations(library, "▁" + text.replace(" ", "▁")))
    weights = {
        ids: math.exp(0.2 * model.log_probabilities[list(ids)].sum())
        for ids in candidates
    }
    n_samples = 40_000
    observed = Counter(
        map(tuple, encode(model, [text] * n_samples, 0.2).to_lists().to_pylist())
    )
    assert set(observed) <= set(candidates)
    for ids, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 3
    assert tuple(encode(model, [text], None).values) == max(candidates, key=weights.get)


def test_repeated_words_are_sampled_independently(model):
    ids = encode(model, ["unrelated " * 200], 0.2).values
    assert len(set(ids.tolist())) > 15


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("▁ a\n"), min_size=1), st.sampled_from([0, 1, None])
)
def test_arbitrary_text_round_trips(model, library, texts, alpha):
    pieces = encode(model, texts, alpha)
    assert model.decode(pieces).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]
    assert [library.decode(ids) for ids in pieces.to_lists().to_pylist()] == texts


def test_all_documents_round_trip(spark, small_data, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(small_data, "documents")
    }
    rows = rows_of(queries.sampled_pieces(spark, small_data))
    assert {doc_id: library.decode(ids) for doc_id, ids, _, _ in rows} == texts
    assert all(lossless and n_pieces == len(ids) for _, ids, n_pieces, lossless in rows)
