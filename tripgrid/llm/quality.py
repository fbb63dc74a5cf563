"""Text quality classification using an additive model over document-level features.

Features are extracted in Spark, and only those of a bounded sample are collected for training.
Scoring sums lookup table entries in a single pass with no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm import arrays
from tripgrid.llm.additive import AdditiveModel, fit_additive_model
from tripgrid.llm.batches import with_text_columns
from tripgrid.llm.training import MAX_TRAINING_ROWS, labelled_sample, sigmoid
from tripgrid.scaling.ragged import group_sums, group_ids_from_offsets

CHARACTER_CLASSES = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "full_stop",
    "punctuation",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "word_concentration",
    "stutter_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)

_FULL_STOPS = ".!?。！？"
_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，"
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit a binary quality classifier on at most ``max_training_rows`` labelled documents.

    Model terms refer to ``FEATURES`` by index. Null ids and labels are ignored, and duplicates are
    counted once. Unless both classes are present, every text is scored with the smoothed positive
    rate, which is 0.5 when there are no labels.
    """
    sample = labelled_sample(docs, labels, label, max_training_rows, key, text)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = with_text_columns(
        sample, "text", partial(_extract_features, _character_class_table()), schema
    )
    table = features_df.select(
        F.xxhash64("text").alias("draw"), "label", *FEATURES
    ).toArrow()
    table = table.sort_by("draw")
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(feature_matrix, table["label"].to_numpy())


def with_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    text: str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add an ``output`` column with the probability of label 1. Null texts are treated as empty."""
    class_table = _character_class_table()

    def score(texts: pa.Array) -> dict[str, np.ndarray]:
        features = _extract_features(class_table, texts)
        feature_matrix = np.column_stack([features[name] for name in FEATURES])
        return {output: sigmoid(model.log_odds(feature_matrix))}

    return with_text_columns(docs, text, score, f"{output} double")


def _character_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its index in ``CHARACTER_CLASSES``."""
    characters = arrays.all_characters()
    selectors = {
        "letter": np.strings.isalpha(characters),
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "full_stop": list(map(ord, _FULL_STOPS)),
        "punctuation": list(map(ord, _PUNCTUATION)),
    }
    class_table = np.zeros(len(characters), np.uint8)
    for char_class, selector in selectors.items():
        class_table[selector] = CHARACTER_CLASSES.index(char_class)
    return class_table


def _extract_features(
    class_table: np.ndarray, texts: pa.Array
) -> dict[str, np.ndarray]:
    code_points, offsets = arrays.code_points(texts)
    num_classes = len(CHARACTER_CLASSES)
    counts = np.bincount(
        group_ids_from_offsets(offsets) * num_classes + class_table[code_points],
        None,
        len(texts) * num_classes,
    )
    char_features = {
        f"{char_class}_share": _divide_by_group_size(counts[i::num_classes], offsets)
        for i, char_class in enumerate(CHARACTER_CLASSES)
    }
    words = arrays.split_on_whitespace(texts)
    return (
        char_features
        | _word_features(words)
        | _line_features(texts, np.diff(words.offsets))
    )


def _word_features(words: arrays.ByteSpans) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    lengths = words.ends - words.starts
    offsets = words.offsets
    _, counts, distinct_offsets = arrays.distinct_per_text(hashes, offsets)
    trigrams, trigram_offsets = arrays.hash_word_ngrams(hashes, offsets, 3)
    _, _, distinct_trigram_offsets = arrays.distinct_per_text(trigrams, trigram_offsets)
    equals_previous = np.append(hashes == np.roll(hashes, 1), False)
    equals_previous[offsets] = False
    equal_pairs = group_sums(counts * (counts - 1), distinct_offsets)
    return {
        "log_words": np.log1p(np.diff(offsets)),
        "mean_word_bytes": _group_means(lengths, offsets),
        "short_word_share": _group_means(lengths <= _SHORT_WORD_BYTES, offsets),
        "long_word_share": _group_means(lengths >= _LONG_WORD_BYTES, offsets),
        "distinct_word_share": _divide_by_group_size(
            np.diff(distinct_offsets), offsets
        ),
        "word_concentration": _divide_by_group_size(
            _divide_by_group_size(equal_pairs, offsets), offsets
        ),
        "stutter_share": _group_means(equals_previous, offsets),
        "distinct_trigram_share": _divide_by_group_size(
            np.diff(distinct_trigram_offsets), trigram_offsets
        ),
    }


def _line_features(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = arrays.to_utf8_buffers(texts)
    lines = arrays.spans_from_mask(
        (data != ord("\n")) & (data != ord("\r")), data, offsets
    )
    _, _, distinct_offsets = arrays.distinct_per_text(lines.hashes(), lines.offsets)
    has_terminal_punctuation = np.isin(data[lines.ends - 1], list(b'.!?"'))
    return {
        "words_per_line": _divide_by_group_size(word_counts, lines.offsets),
        "distinct_line_share": _divide_by_group_size(
            np.diff(distinct_offsets), lines.offsets
        ),
        "finished_line_share": _group_means(has_terminal_punctuation, lines.offsets),
    }


def _group_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _divide_by_group_size(group_sums(values, offsets), offsets)


def _divide_by_group_size(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)
