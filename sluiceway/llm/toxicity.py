"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from sluiceway.llm.batches import add_batch_columns, column, slice_batches
from sluiceway.llm.convolution import (
    TextCNN,
    NetworkSettings,
    get_deduplicated_indices,
    sigmoid,
    train_network,
)
from sluiceway.llm.language import CharNgramHasher, LanguageModel, fit_language_model
from sluiceway.llm.stems import Evidence, Forms, Stemmer
from sluiceway.workspace import Workspace

# Candidate thresholds are the multiples of 1/8 from -16 to 16, in log-odds.
_BINS_PER_UNIT, _MAX_BIN = 8, 128
# Weight, in rows, of the overall error curve used as a prior to smooth each language's curve.
_PRIOR_ROWS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A stemmer, network weights, a language detector and rejection thresholds in log-odds."""

    stemmer: Stemmer
    weights: Broadcast
    languages: LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.0

    def score(
        self,
        docs: DataFrame,
        *,
        text_col: str = "text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` to the columns in ``keep`` (default all).

        The score depends only on the full text: the language is detected from the text, and the
        score is 0.5 at that language's threshold. Null text is scored as empty text. Every input
        row produces one output row, and the new columns replace any with the same name.
        """

        def score_batch(texts: pa.Array) -> list:
            scores = self._scores(texts)
            return [scores, (scores >= 0.5).astype(np.int32)]

        text = make_valid_utf8(column(text_col))
        return add_batch_columns(
            docs, [text], score_batch, "score double, predicted int", keep
        )

    def without_toxic(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Return the rows that score below 0.5, with their original columns unchanged."""
        renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
        scored = self.score(
            renamed, text_col=renamed.columns[docs.columns.index(text_col)]
        )
        return (
            scored.where("predicted = 0").select(*renamed.columns).toDF(*docs.columns)
        )

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the detected language and the network's log-odds for each text in a batch."""
        stems = self.stemmer.hashes(Forms.of([texts]))
        return self.languages.predict(texts)[0], TextCNN(**self.weights.value).margins(
            stems
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        languages, margins = self.margins(texts)
        thresholds = [
            self.thresholds.get(lang, self.default_threshold) for lang in languages
        ]
        return sigmoid(margins - thresholds)


def fit_toxicity_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 6000,
    sample_bytes: int = 16 << 20,
    settings: NetworkSettings = NetworkSettings(),
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
) -> ToxicityModel:
    """Fit a toxicity model on the rows labelled 0 or 1, ignoring all others.

    The stemmer and network are fitted on a sample of distinct texts, selected by text hash and
    capped at ``sample_rows`` and ``sample_bytes`` per label. The language detector and thresholds
    are fitted on all labelled rows. If there are no labelled rows, the model rejects nothing.
    """
    spark = labelled_df.sparkSession
    train_df = Workspace(spark).keep(
        labelled_df.select(
            coalesce(make_valid_utf8(column(text_col)), lit("")).alias("text"),
            column(label_col).cast("int").alias("label"),
            column(lang_col).cast("string").alias("lang"),
        )
        .where("label IN (0, 1)")
        .withColumns({"lot": xxhash64("text"), "n_bytes": octet_length("text")})
    )
    stemmer, network = fit_classifier(
        *_sample(train_df, sample_rows, sample_bytes), settings
    )
    weights = spark.sparkContext.broadcast(vars(network))
    language_detector = fit_language_model(
        train_df, grams=CharNgramHasher(longest=2, bits=14)
    )
    return _calibrate_thresholds(
        ToxicityModel(stemmer, weights, language_detector), train_df
    )


def fit_classifier(
    forms: Forms, labels: np.ndarray, settings: NetworkSettings
) -> tuple[Stemmer, TextCNN]:
    """Fit the stemmer and network on a sample after removing near-duplicates."""
    deduped_indices = get_deduplicated_indices(forms.hashes, labels)
    forms = forms.take(deduped_indices)
    labels = labels[deduped_indices]
    distinct_forms = forms.once_per_text()
    stemmer = Stemmer.fit(distinct_forms, labels)
    evidence = Evidence.of(stemmer.hashes(distinct_forms), labels)
    return stemmer, train_network(stemmer.hashes(forms), labels, evidence, settings)


def _sample(df: DataFrame, max_rows: int, max_bytes: int) -> tuple[Forms, np.ndarray]:
    """Return the word forms and labels of the lowest-hash texts within the per-label limits."""
    df = df.where(col("n_bytes") <= max_bytes)
    is_sampled = lit(False)
    for label in (0, 1):
        label_df = df.where(col("label") == label).select("lot", "n_bytes").distinct()
        candidates = label_df.orderBy("lot").limit(max_rows).toArrow()
        n_selected = int(
            (np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes).sum()
        )
        if n_selected:
            max_hash = candidates["lot"][n_selected - 1].as_py()
            is_sampled |= (col("label") == label) & (col("lot") <= max_hash)
    sample = df.where(is_sampled).select("text", "label", "lot").distinct().toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("label", "ascending")])
    texts = (batch[0] for batch in slice_batches(sample.to_batches(), 0))
    return Forms.of(texts), sample["label"].to_numpy()


def _calibrate_thresholds(model: ToxicityModel, df: DataFrame) -> ToxicityModel:
    """Choose the thresholds that minimize errors, using a histogram of all rows' log-odds."""
    margin_bin = floor(col("margin") * _BINS_PER_UNIT)
    histogram = (
        add_batch_columns(
            df, [col("text")], model.margins, "lang string, margin double", ["label"]
        )
        .groupBy(
            "lang",
            "label",
            greatest(lit(-_MAX_BIN), least(lit(_MAX_BIN - 1), margin_bin)),
        )
        .count()
        .collect()
    )
    if len({row.label for row in histogram}) < 2:
        return model
    candidates = np.arange(-_MAX_BIN, _MAX_BIN + 1)
    errors = {row.lang: np.zeros(len(candidates)) for row in histogram}
    for language, label, margin_bin, n_rows in histogram:
        errors[language] += n_rows * ((margin_bin >= candidates) != label)
    prior = sum(errors.values()) / sum(row["count"] for row in histogram)

    def select_threshold(error_curve: np.ndarray) -> float:
        """Return the threshold closest to zero among those within one error of the minimum."""
        near_optimal = candidates[error_curve <= error_curve.min() + 1]
        return float(near_optimal[np.abs(near_optimal).argmin()] / _BINS_PER_UNIT)

    return replace(
        model,
        thresholds={
            lang: select_threshold(curve + _PRIOR_ROWS * prior)
            for lang, curve in errors.items()
        },
        default_threshold=select_threshold(sum(errors.values())),
    )
