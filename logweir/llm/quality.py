"""A text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from logweir.llm.calibration import Calibration, base_rate_logit, sigmoid
from logweir.llm.corpus import apply_to_text
from logweir.llm.sampling import Examples, sample_labelled_texts

# In long frames, zstd matches earlier text instead of the dictionary. Short frames keep the dictionary relevant.
FRAME_BYTES = 256

# Smoothing term added to each text's length, so a one-byte difference cannot dominate a very short text's score.
_PRIOR_BYTES = 64

_COMPRESSION_LEVEL = 3
_FOLDS = 3
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class QualityClassifier:
    """Dictionaries trained on `good` and `bad` text, with a calibration curve from compression gain to probability."""

    good: bytes
    bad: bytes
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null or empty text favours neither dictionary."""
        return apply_to_text(self.predict, text, "double", _SLICE_BYTES)

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                compute_compression_gains(
                    texts.cast(pa.binary()).to_pylist(), self.good, self.bad
                )
            )
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 64 << 10,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
) -> QualityClassifier:
    """Fit a classifier on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has columns `doc_id` and `label` (1 for good, 0 for bad). Null labels are ignored, and texts are
    deduplicated per label. If either class is missing, every text is scored with the smoothed base rate of good labels.
    """
    return train(
        sample_labelled_texts(documents, labels, max_rows, max_bytes), dictionary_bytes
    )


def train(sample: dict[int, Examples], dictionary_bytes: int) -> QualityClassifier:
    """Train both dictionaries and fit the calibration on out-of-fold scores."""
    if not {0, 1} <= sample.keys():
        return QualityClassifier(
            b"",
            b"",
            Calibration(np.zeros(1), sigmoid(np.array([base_rate_logit(sample)]))),
        )
    labels = np.repeat([0, 1], [len(sample[label].texts) for label in (0, 1)])
    texts = np.array(
        [text.encode() for label in (0, 1) for text in sample[label].texts], object
    )

    def train_dictionaries(train_mask: np.ndarray | bool) -> list[bytes]:
        return [
            _train_dictionary(texts[train_mask & (labels == label)], dictionary_bytes)
            for label in (1, 0)
        ]

    folds = np.arange(len(texts)) % _FOLDS
    scores = np.zeros(len(texts))
    for fold in range(_FOLDS):
        scores[folds == fold] = compute_compression_gains(
            texts[folds == fold], *train_dictionaries(folds != fold)
        )
    class_weights = np.array(
        [sample[label].labelled / len(sample[label].texts) for label in (0, 1)]
    )
    return QualityClassifier(
        *train_dictionaries(True),
        Calibration.fit(scores, labels, class_weights[labels]),
    )


def compute_compression_gains(
    texts: list[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    """Return the bytes saved by `good_dict` relative to `bad_dict`, divided by each text's smoothed length."""
    bytes_saved = _compressed_sizes(texts, bad_dict) - _compressed_sizes(
        texts, good_dict
    )
    return bytes_saved / (np.array([len(text) for text in texts]) + _PRIOR_BYTES)


def _split_into_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + FRAME_BYTES] for start in range(0, len(text), FRAME_BYTES)
    ]


def _train_dictionary(texts: list[bytes], dictionary_bytes: int) -> bytes:
    frames = [frame for text in texts for frame in _split_into_frames(text)]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, frames, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data to select segments, so fall back to a raw-content dictionary.
        return b"".join(frames)[:dictionary_bytes]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return np.array(
        [
            sum(len(compress(frame)) for frame in _split_into_frames(text))
            for text in texts
        ]
    )
