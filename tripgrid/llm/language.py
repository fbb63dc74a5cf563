"""Language identification using sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams (n = 1 to 3), with document frequencies
computed over all training documents. Each task runs FTRL-Proximal on a shard of a bounded sample,
and the optimizer states are averaged. Elastic net regularization keeps the weights sparse; see
McMahan et al., "Ad click prediction: a view from the trenches" (2013). Probabilities are calibrated
by temperature scaling on held-out examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripgrid.llm import arrays
from tripgrid.llm.batches import bounded_slices, named, sanitize_text, with_text_columns
from tripgrid.llm.training import MAX_TRAINING_ROWS
from tripgrid.scaling.groups import map_numbered_groups
from tripgrid.scaling.workspace import checkpoint_and_measure, written_copy

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_NUM_FEATURES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 256 << 10
_SHARD_BYTES = 6 << 20
_CALIBRATE_EVERY = 8
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, its smoothing ``beta`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def weights(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / ((self.beta + np.sqrt(squared)) / self.alpha + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has shape (features, languages)."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    docs: DataFrame,
    language: str = "lang",
    *,
    text: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Fit a classifier on rows with a non-null language and at least one letter in the text.

    The weights are fitted on at most ``max_training_rows`` distinct texts, split evenly across
    languages with a minimum of one per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select(
        sanitize_text(text).alias("text"),
        named(language).cast("string").alias("language"),
    ).filter(F.isnotnull("language") & F.col("text").rlike(r"\p{L}"))
    stats = sorted(_language_stats(labelled_df).limit(MAX_LANGUAGES + 1).collect())
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    if not stats:
        return LanguageModel(
            (UNDETERMINED,), np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 1))
        )
    languages = tuple(stat.language for stat in stats)
    num_docs = sum(stat.rows for stat in stats)
    idf = (
        1 + np.log((1 + num_docs) / (1 + _document_frequencies(labelled_df)))
    ).astype("f4")
    sample, sample_bytes = _stratified_sample(labelled_df, stats, max_training_rows)
    held_out = F.col("rank") % _CALIBRATE_EVERY == 0
    num_shards = math.ceil(sample_bytes / _SHARD_BYTES)
    weights = _train(sample.filter(~held_out), num_shards, idf, len(languages), ftrl)
    return _calibrate_temperature(
        LanguageModel(languages, idf, weights), sample.filter(held_out)
    )


def with_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``.

    Ties resolve to the first language in sort order. Null texts and texts without letters get
    ``und`` with a score of 0, as do all texts if the model had no training data.
    """
    vectorizer = _NgramVectorizer()

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        logits, has_letters = _logits(vectorizer, model, texts)
        predictions = np.where(
            has_letters, np.take(model.languages, logits.argmax(1)), UNDETERMINED
        )
        scores = _softmax(logits / model.temperature).max(axis=1)
        return {
            "lang_pred": predictions,
            "score": scores * (predictions != UNDETERMINED),
        }

    return with_text_columns(
        docs, text, predict, "lang_pred string, score double", _BATCH_BYTES
    )


class _NgramVectorizer:
    """Counts hashed n-grams of lowercased text, treating all non-letters as the same separator."""

    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(arrays.all_characters())

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature indices, their counts, and per-text offsets into both arrays."""
        code_points, offsets = arrays.code_points(
            pc.binary_join_element_wise(
                "", pc.utf8_lower(texts), "", " " * (_MAX_NGRAM_LENGTH - 1)
            )
        )
        letters = code_points * self._is_letter[code_points]
        features = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.uint16)
        hashes = np.zeros(len(code_points), np.uint32)
        for lag in range(_MAX_NGRAM_LENGTH):
            hashes += np.roll(letters, lag)
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            features[:, lag] = hashes
        indices, counts, bounds = arrays.distinct_per_text(
            features.ravel(), offsets * _MAX_NGRAM_LENGTH
        )
        # Drop separator-only n-grams, which hash to zero.
        nonzero = np.flatnonzero(indices)
        return indices[nonzero], counts[nonzero], np.searchsorted(nonzero, bounds)

    def weighted(
        self, texts: pa.Array, idf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature indices and L2-normalized TF-IDF weights of each text."""
        for chunk in bounded_slices(texts, _BATCH_BYTES):
            features, counts, offsets = self.counts(texts[chunk])
            tfidf = (1 + np.log(counts, dtype=np.float32)) * idf[features]
            for start, end in pairwise(offsets.tolist()):
                vector = tfidf[start:end]
                yield features[start:end], vector / math.sqrt(vector @ vector or 1)


def _logits(
    vectorizer: _NgramVectorizer, model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text logits and a mask of texts with at least one feature."""
    vectors = list(vectorizer.weighted(texts, model.idf))
    logits = [
        values @ model.weights.take(features, axis=0) for features, values in vectors
    ]
    return np.array(logits, np.float64), np.array(
        [len(features) > 0 for features, _ in vectors]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = _NgramVectorizer()
        totals = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in bounded_slices(batch["text"], _BATCH_BYTES):
                totals += np.bincount(
                    vectorizer.counts(batch["text"][chunk])[0], minlength=_NUM_FEATURES
                )
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch({"feature": nonzero, "texts": totals[nonzero]})

    partial_counts = docs.select("text").mapInArrow(
        count_features, "feature long, texts long"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(features.to_numpy(), doc_counts.to_numpy(), _NUM_FEATURES)


def _sampling_key() -> Column:
    """Hash the text to a sampling key in [0, 1), so duplicate texts get the same key."""
    return (F.pmod(F.xxhash64("text"), 1 << 53) / (1 << 53)).alias("draw")


def _language_stats(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, distinct text count and minimum sampling key per language."""
    text_counts = labelled_df.groupBy("language", _sampling_key()).count()
    return text_counts.groupBy("language").agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("texts"),
        F.min("draw").alias("least_draw"),
    )


def _stratified_sample(
    labelled_df: DataFrame, stats: list[Row], max_rows: int
) -> tuple[DataFrame, int]:
    """Return a sample of distinct texts, stratified by language, and its size in bytes.

    Each text gets a ``label`` and a pseudorandom ``rank`` within its language. Languages are first
    downsampled to slightly above their quota, and only the sampling keys are ranked, not the texts.
    The text with the smallest key in each language is always included.
    """
    quota = max(1, max_rows // len(stats))
    languages = [stat.language for stat in stats]
    label = (F.array_position(F.lit(languages), F.col("language")) - 1).alias("label")
    padded_quota = quota + 4 * math.sqrt(quota) + 16
    fractions = F.lit(
        [max(padded_quota / stat.texts, stat.least_draw) for stat in stats]
    )
    candidates = labelled_df.select("text", label, _sampling_key()).filter(
        F.col("draw") <= F.get(fractions, "label")
    )
    texts = written_copy(candidates.distinct())
    rank = (
        F.row_number().over(Window.partitionBy("label").orderBy("draw")).alias("rank")
    )
    ranked_keys = texts.select(
        "label", "draw", F.octet_length("text").alias("bytes"), rank
    )
    sampled_keys, metrics = checkpoint_and_measure(
        ranked_keys.filter(F.col("rank") <= quota), size=F.sum("bytes")
    )
    return (
        texts.join(F.broadcast(sampled_keys), ["label", "draw"]),
        metrics["size"] or 1,
    )


def _train(
    sample: DataFrame, num_shards: int, idf: np.ndarray, width: int, ftrl: FtrlParams
) -> np.ndarray:
    states = map_numbered_groups(
        sample.withColumn("shard", F.pmod(F.xxhash64("draw"), num_shards)),
        "shard",
        partial(_train_shard, idf, width, ftrl),
        "cell long, linear float, squared float",
        num_shards,
    )
    totals = states.groupBy("cell").sum("linear", "squared").toArrow()
    indices, linear, squared = (column.to_numpy() for column in totals.columns)
    weights = np.zeros((_NUM_FEATURES, width), np.float32)
    weights.flat[indices] = ftrl.weights(linear / num_shards, squared / num_shards)
    return weights


def _train_shard(
    idf: np.ndarray, width: int, ftrl: FtrlParams, shard: pa.Table
) -> dict:
    shard = shard.sort_by([("rank", "descending"), ("label", "ascending")])
    vectors = _NgramVectorizer().weighted(shard["text"].combine_chunks(), idf)
    examples = list(zip(vectors, shard["label"].to_pylist()))
    linear, squared = np.zeros((2, _NUM_FEATURES, width), np.float32)
    for (features, values), label in examples * ftrl.epochs:
        old_squared = squared[features]
        weights = ftrl.weights(linear[features], old_squared)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared[features] = new_squared = old_squared + gradient**2
        linear[features] += (
            gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared)) / ftrl.alpha * weights
        )
    indices = np.flatnonzero(squared)
    return {
        "cell": indices,
        "linear": linear.flat[indices],
        "squared": squared.flat[indices],
    }


def _calibrate_temperature(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Select the temperature that minimizes log loss. Label smoothing keeps it above zero."""
    vectorizer = _NgramVectorizer()
    num_classes = len(model.languages)
    scored_df = with_text_columns(
        sample,
        "text",
        lambda texts: {"logits": list(_logits(vectorizer, model, texts)[0])},
        "logits array<double>",
    )
    table = scored_df.select("label", "logits").toArrow()
    if not table.num_rows:
        return model
    logits = np.stack(table["logits"].to_numpy())
    targets = (np.eye(num_classes)[table["label"].to_numpy()] * len(logits) + 1) / (
        len(logits) + num_classes
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).mean()

    return replace(model, temperature=float(min(_TEMPERATURES, key=log_loss)))
