"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import lengths_to_bounds, find_run_bounds, segment_sums
from logweir.llm.corpus import apply_to_text, slice_texts
from logweir.llm.sampling import sample_labelled_texts
from logweir.llm.words import SPACE, normalize_to_bytes

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang string, score double, rejected boolean"

_NGRAM_BYTES = (3, 4)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_CLUSTERING_STEPS = 5
_SLICE_BYTES = 1 << 17


class Vectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) layout."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        spans = pairwise(self.bounds.tolist())
        return np.array(
            [
                self.weights[start:end] @ matrix.take(self.features[start:end], 0)
                for start, end in spans
            ]
        )

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Return the vectors weighted by `idf` and L2-normalized."""
        weights = self.weights * idf[self.features]
        return self._replace(
            weights=weights
            / np.repeat(
                np.sqrt(segment_sums(weights**2, self.bounds)), np.diff(self.bounds)
            )
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A nearest-centroid language classifier.

    `centroids` has one unit-length column per entry of `languages`, which lists each language once per centroid.

    A short text contains few of a language's n-grams, so it has low similarity to every centroid. Similarity is
    therefore compared with the expected value for a text with n distinct n-grams: a squared cosine of
    1 / (a + b / n). `usual` has one row of (a, b) per centroid.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray
    min_closeness: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest `lang`, its cosine similarity `score`, and `rejected` if that is too low.

        A text that is null or has no letters is labelled `und`, scores 0 and is rejected. Ties are broken by language
        name. If the model has no languages, all texts are `und`, and those containing a letter are not rejected.
        """
        return apply_to_text(self.predict, text, PREDICTION_SCHEMA, _SLICE_BYTES)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        vectors = term_frequencies(texts).weighted(self.idf)
        cosines = vectors.times(self.centroids).astype(np.float64)
        nearest = cosines.argmax(axis=1)
        max_cosine = cosines.max(axis=1).clip(0, 1)
        a, b = self.usual[nearest].T
        below_threshold = (
            max_cosine * np.sqrt(a + b / np.maximum(np.diff(vectors.bounds), 1))
            < self.min_closeness
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = pc.if_else(
            has_letter, pa.array(self.languages).take(nearest), UNDETERMINED
        )
        fields = {
            "lang": language,
            "score": max_cosine * has_letter,
            "rejected": below_threshold | ~has_letter,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_identifier(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    min_closeness: float = 0.3,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
) -> LanguageIdentifier:
    """Fit a model on the `lang` labels, using a sample of at most `max_rows` documents and `max_bytes` of text.

    Rows without a `lang` are skipped. The model rejects a text if its cosine similarity is below `min_closeness`
    times the expected similarity for its length.
    """
    sample = sample_labelled_texts(
        labelled_df,
        labelled_df.select("doc_id", F.col("lang").alias("label")),
        max_rows,
        max_bytes,
    )
    model = train(
        {language: examples.texts for language, examples in sample.items()},
        centroids_per_language,
    )
    return (
        replace(model, min_closeness=min_closeness) if model.centroids.any() else model
    )


def drop_unidentified(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Filter out the documents that the model rejects, keeping all columns."""
    return documents.filter(~model.identify("text")["rejected"])


def train(
    examples: dict[str, list[str]], centroids_per_language: int
) -> LanguageIdentifier:
    """Train a model with no similarity threshold, so it accepts any text containing a letter."""
    tf_by_lang = {
        lang: _concat_nonempty_vectors(
            [term_frequencies(batch) for batch in slice_texts(texts)]
        )
        for lang, texts in examples.items()
    }
    tf_by_lang = {
        lang: vectors
        for lang, vectors in sorted(tf_by_lang.items())
        if len(vectors.features)
    }
    if not tf_by_lang:
        zero_centroid = np.zeros((_NUM_FEATURES, 1), np.float32)
        return LanguageIdentifier(
            [UNDETERMINED],
            np.ones(_NUM_FEATURES, np.float32),
            zero_centroid,
            np.ones((1, 2)),
            0,
        )

    doc_freq = sum(
        np.bincount(vectors.features, minlength=_NUM_FEATURES)
        for vectors in tf_by_lang.values()
    )
    idf = (1 + np.log((1 + sum(map(len, examples.values()))) / (1 + doc_freq))).astype(
        np.float32
    )
    languages = []
    centroids = []
    similarity_coeffs = []
    for lang, vectors in tf_by_lang.items():
        vectors = vectors.weighted(idf)
        centroids.append(_spherical_kmeans(vectors, centroids_per_language))
        languages += [lang] * centroids[-1].shape[1]
        similarity_coeffs += [
            _fit_expected_similarity(vectors, centroids[-1])
        ] * centroids[-1].shape[1]
    return LanguageIdentifier(
        languages,
        idf,
        np.ascontiguousarray(np.hstack(centroids)),
        np.array(similarity_coeffs),
        0,
    )


def term_frequencies(texts: pa.Array) -> Vectors:
    """Return sublinear term frequencies (1 + log count) of hashed byte n-grams, ignoring case, digits and punctuation."""
    data, bounds = normalize_to_bytes(texts)
    np.putmask(data, data <= ord("9"), SPACE)
    keep_mask = data != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[bounds[:-1]] = True
    lengths = segment_sums(keep_mask[: bounds[-1]], bounds)
    data = np.append(data[keep_mask], np.zeros(3, np.uint8))
    bounds = lengths_to_bounds(lengths)

    four_grams = np.ndarray(bounds[-1], "<u4", data, strides=(1,)).copy()
    text_prefix = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    keys = []
    for size in _NGRAM_BYTES:
        hashes = (four_grams & np.uint32((1 << 8 * size) - 1)) * np.uint32(0x9E3779B1)
        keys.append(text_prefix | hashes >> (32 - _FEATURE_BITS))
        # N-grams that cross a text boundary get an out-of-range text index and are dropped below.
        keys[-1][
            np.maximum(bounds[1:, None] - np.arange(1, size), bounds[:-1, None])
        ] = (len(texts) << _FEATURE_BITS)
    keys = np.sort(np.concatenate(keys))
    run_bounds = find_run_bounds(
        keys[: np.searchsorted(keys, np.uint32(len(texts) << _FEATURE_BITS))]
    )
    keys = keys[run_bounds[:-1]]
    bounds = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return Vectors(
        keys.astype(np.uint16),
        1 + np.log(np.diff(run_bounds).astype(np.float32)),
        bounds,
    )


def _concat_nonempty_vectors(batches: list[Vectors]) -> Vectors:
    """Concatenate batches of vectors, dropping empty vectors."""
    features, weights, bounds = zip(*batches)
    lengths = np.concatenate([np.diff(batch_bounds) for batch_bounds in bounds])
    return Vectors(
        np.concatenate(features),
        np.concatenate(weights),
        lengths_to_bounds(lengths[lengths > 0]),
    )


def _spherical_kmeans(vectors: Vectors, num_clusters: int) -> np.ndarray:
    """Run spherical k-means, initialized from quantiles of similarity to the mean so atypical texts get a centroid."""
    num_vectors = len(vectors.bounds) - 1
    similarity = vectors.times(
        _compute_centroids(vectors, np.zeros(num_vectors, np.int64))
    )[:, 0]
    assignments = np.argsort(np.argsort(similarity)) * num_clusters // num_vectors
    for _ in range(_CLUSTERING_STEPS):
        assignments = vectors.times(_compute_centroids(vectors, assignments)).argmax(
            axis=1
        )
    return _compute_centroids(vectors, assignments)


def _compute_centroids(vectors: Vectors, assignments: np.ndarray) -> np.ndarray:
    clusters, assignments = np.unique(assignments, return_inverse=True)
    flat_indices = vectors.features.astype(np.int64) * len(clusters) + np.repeat(
        assignments, np.diff(vectors.bounds)
    )
    totals = np.bincount(
        flat_indices, vectors.weights, _NUM_FEATURES * len(clusters)
    ).reshape(_NUM_FEATURES, -1)
    return (totals / np.linalg.norm(totals, axis=0)).astype(np.float32)


def _fit_expected_similarity(
    vectors: Vectors, centroids: np.ndarray
) -> tuple[float, float]:
    """Fit a and b in cosine^2 = 1 / (a + b / n) by minimizing the absolute error in log space."""
    ngram_counts = np.diff(vectors.bounds)
    log_targets = -2 * np.log(vectors.times(centroids).max(axis=1))
    ratios = np.geomspace(1, 1e5, 101)
    log_a = log_targets - np.log1p(ratios[:, None] / ngram_counts)
    medians = np.median(log_a, axis=1)
    best_idx = np.abs(log_a - medians[:, None]).sum(axis=1).argmin()
    return np.exp(medians[best_idx]), np.exp(medians[best_idx]) * ratios[best_idx]
