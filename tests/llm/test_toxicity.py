"""Toxicity classifier tests. The toxic examples are synthetic."""

import copy
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from sluiceway.llm import datasets, queries, toxicity
from sluiceway.llm.convolution import NetworkSettings
from sluiceway.llm.stems import Forms
from tests.support import data_folder, read_dataset_rows, rows_of

LABEL_COLUMNS = ", toxic int, lang string"


def make_forms(texts):
    return Forms.of([pa.array(texts)])


def train_classifier(texts, labels, **settings):
    """Fit a classifier and return a function that predicts which texts are toxic."""
    stemmer, network = toxicity.fit_classifier(
        make_forms(texts), labels, NetworkSettings(**settings)
    )
    return (
        lambda eval_texts: network.margins(stemmer.hashes(make_forms(eval_texts))) > 0
    )


def test_classifier_learns_from_few_toxic_examples(small_data):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_dataset_rows(small_data, "labels")
    }
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(small_data, "documents")
    }
    texts = np.array([text_by_id[doc_id] for doc_id in label_by_id], object)
    labels = np.array(list(label_by_id.values()))
    folds = np.array([zlib.crc32(b"%d" % doc_id) % 5 for doc_id in label_by_id])
    predictions = np.zeros_like(labels)
    for is_holdout in (folds == fold for fold in range(5)):
        predictions[is_holdout] = train_classifier(
            texts[~is_holdout], labels[~is_holdout]
        )(texts[is_holdout])
    assert predictions[labels == 1].mean() >= 0.8
    assert predictions[labels == 0].mean() <= 0.01


def test_holdout_f1_score(spark):
    data_dir = data_folder("sf0.1")
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_dataset_rows(data_dir, "labels")
    }
    rows = rows_of(queries.toxicity_scores(spark, data_dir))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_holdout, _, _ in rows
    )
    pairs = [
        (label_by_id[doc_id], predicted)
        for doc_id, is_holdout, _, predicted in rows
        if is_holdout and doc_id in label_by_id
    ]
    assert 2 * pairs.count((1, 1)) / np.sum(pairs) >= 0.9


def test_holdout_labels_and_languages_do_not_leak_into_scores(
    spark, small_data, tmp_path
):
    is_holdout = datasets.is_toxicity_holdout()
    for table, column, value in (("labels", "toxic", 1), ("documents", "lang", "xx")):
        replacement = when(is_holdout, value).otherwise(col(column))
        df = datasets.read_table(spark, small_data, table).withColumn(
            column, replacement
        )
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (
        dict(
            rows_of(queries.toxicity_scores(spark, data_dir).select("doc_id", "score"))
        )
        for data_dir in (small_data, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)
