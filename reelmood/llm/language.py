"""Language identification with a nearest-centroid classifier, using several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each
language's examples are clustered with spherical k-means, so one label may cover several scripts or
styles. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is far below what is expected for that language and text length.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.columns import with_struct_fields
from reelmood.llm.tasks import prepare_python_tasks, returning_memory
from reelmood.llm.words import sanitize_text
from reelmood.operators.ordering import top_k
from reelmood.scratch import broadcast_if_small, materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM = 4

_FEATURE_BITS = 17
_N_FEATURES = 2**_FEATURE_BITS
_CENTROID_BYTES = 4 * _N_FEATURES
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR_CODE = ord(" ")
# Chunk size in characters; limits how many n-grams are held in memory at once.
_STRETCH = 2**20
# Smaller clusters are more likely to be mislabelled data or noise than a real language variant.
_MIN_CLUSTER_SHARE = 0.1
_MIN_CLUSTER_SIZE = 5
_MAX_ITERATIONS = 10

_EXAMPLE_SCHEMA = (
    "lang string, draw long, length long, features array<int>, counts array<long>"
)
_FIT_SCHEMA = "lang string, centroids array<float>, ceiling double, half_length double"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class LanguageCalibration(NamedTuple):
    """A language label and the expected cosine similarity of its texts to their centroid.

    Short texts are noisy samples of a language, so the similarity approaches `ceiling` only as
    length grows. The squared similarity reaches half its limit at `half_length` letters.
    """

    name: str
    ceiling: float
    half_length: float

    def usual_cosine(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.ceiling * np.sqrt(length / (length + self.half_length))


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    # One column per centroid; `languages[i]` is the language of column i.
    centroids: np.ndarray
    languages: list[LanguageCalibration]

    def classify(
        self, text: str, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        length, features, counts = _count_ngrams(text)
        if not length or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return (
            language.name,
            cosine,
            bool(cosine <= min_similarity_ratio * language.usual_cosine(length)),
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 1000,
    n_centroids: int = 4,
    seed: int = 0,
    max_model_bytes: int = 512 * 1024**2,
) -> LanguageModel:
    """Fit up to `n_centroids` centroids per `lang` on the full text of its training examples.

    Each language is sampled by hash to at most `max_examples` examples and clustered in its own
    task. Rows with a null `lang` or no letters are ignored. The model is sent to every executor,
    so a ValueError is raised before fitting if it could exceed `max_model_bytes`.
    """
    prepare_python_tasks(docs.sparkSession)
    examples = materialize(
        _sample_per_language(docs, max_examples, seed).mapInArrow(
            _featurize_batches, _EXAMPLE_SCHEMA
        )
    )
    n_examples, n_languages = examples.agg(
        F.count("*"), F.count_distinct("lang")
    ).first()
    if n_languages * n_centroids * _CENTROID_BYTES > max_model_bytes:
        raise ValueError(
            f"{n_languages} languages need fewer centroids or more max_model_bytes"
        )
    idf = _compute_idf(examples, n_examples)

    def fit_group(table: pa.Table) -> pa.Table:
        return _fit_language(table, idf, n_centroids)

    fit_results = (
        examples.groupBy("lang")
        .applyInArrow(fit_group, _FIT_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    languages = [
        LanguageCalibration(*params.values())
        for params, weights in zip(
            fit_results.drop_columns("centroids").to_pylist(), fit_results["centroids"]
        )
        for _ in range(len(weights) // _N_FEATURES)
    ]
    centroids = (
        fit_results["centroids"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), languages)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.4
) -> DataFrame:
    """Classify each full text independently, adding `lang_pred`, `score` and `rejected` columns.

    `score` is the cosine similarity to the nearest centroid. A text is rejected if its score is at
    most `min_similarity_ratio` times the expected similarity. Rejected texts still get the nearest
    language, with ties broken by name. If a text has no letters or the model has no languages, the
    text is labelled `und`, scores 0 and is rejected. Duplicate rows are preserved.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        predictions = [
            model.classify(text, min_similarity_ratio) for text in texts.to_pylist()
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    prepare_python_tasks(docs.sparkSession)
    return with_struct_fields(docs, classify(sanitize_text("text")))


def _sample_per_language(docs: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Sample up to `max_examples` per language, prefiltering to about twice that to cut shuffle."""
    sample_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", sanitize_text("text").alias("text"), sample_hash.alias("draw"))
    doc_counts = broadcast_if_small(
        labelled.groupBy("lang").agg(F.count("*").alias("n_docs"))
    )
    uniform_draw = F.col("draw") / 2.0**64 + 0.5
    downsampled = labelled.join(doc_counts, "lang").filter(
        uniform_draw * F.col("n_docs") <= 2 * max_examples + 20
    )
    return top_k(downsampled, ["lang"], ["draw"], max_examples).select(
        "lang", "draw", "text"
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, features, counts = zip(*map(_count_ngrams, batch["text"].to_pylist()))
        columns = {
            "lang": batch["lang"],
            "draw": batch["draw"],
            "length": pa.array(lengths, pa.int64()),
            "features": pa.array(features, pa.list_(pa.int32())),
            "counts": pa.array(counts, pa.list_(pa.int64())),
        }
        yield pa.record_batch(columns).filter(np.array(lengths) > 0)


def _compute_idf(examples: DataFrame, n_examples: int) -> np.ndarray:
    feature_counts = (
        examples.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
    )
    features, counts = feature_counts.toArrow().columns
    doc_freq = np.bincount(features.to_numpy(), counts.to_numpy(), _N_FEATURES)
    return (1 + np.log((1 + n_examples) / (1 + doc_freq))).astype(np.float32)


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build is-letter and lowercase lookup tables. Non-word code points map to the separator."""
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    lowercase = np.full(sys.maxunicode + 1, _SEPARATOR_CODE, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            is_letter[code], lowercase[code] = category == "L", ord(
                chr(code).lower()[0]
            )
    return is_letter, lowercase


def _count_ngrams(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the text's letter count, its distinct n-gram features and their counts."""
    is_letter, lowercase = _build_code_point_tables()
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    length, codes = int(np.count_nonzero(is_letter.take(codes))), lowercase.take(codes)
    in_word = codes != _SEPARATOR_CODE
    codes = codes[in_word | np.append(True, in_word[:-1])]
    if len(codes) <= _STRETCH:
        return length, *np.unique(_hash_ngrams(codes, 0), return_counts=True)
    counts = sum(
        np.bincount(_hash_ngrams(codes, start), minlength=_N_FEATURES)
        for start in range(0, len(codes), _STRETCH)
    )
    return length, np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _hash_ngrams(codes: np.ndarray, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the chunk at offset `start`."""
    codes = codes[start : start + _STRETCH + MAX_NGRAM - 1]
    hashes = [codes * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ codes[offset:]) * _HASH_MULTIPLIER
        )
    chunk_hashes = np.concatenate([ngrams[:_STRETCH] for ngrams in hashes])
    return (chunk_hashes >> (32 - _FEATURE_BITS)).view(np.int32)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


class _TrainingExamples:
    """Sparse unit vectors and text lengths of the training examples, sorted by sampling hash."""

    def __init__(self, table: pa.Table, idf: np.ndarray):
        order = table["draw"].to_numpy().argsort()
        self.n = len(table)
        self.lengths = table["length"].to_numpy()[order]
        self._vectors = []
        for row in order.tolist():
            features, counts = (
                table[column][row].values.to_numpy()
                for column in ("features", "counts")
            )
            self._vectors.append((features, _normalized_tfidf(features, counts, idf)))

    def total(self, row_weights: np.ndarray) -> np.ndarray:
        weighted_sum = np.zeros(_N_FEATURES)
        for row in np.flatnonzero(row_weights):
            features, weights = self._vectors[row]
            weighted_sum[features] += row_weights[row] * weights
        return weighted_sum

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.array(
            [weights @ vector.take(features) for features, weights in self._vectors]
        )

    def centroid(self, mask: np.ndarray) -> np.ndarray:
        cluster_sum = self.total(mask)
        return cluster_sum / np.linalg.norm(cluster_sum)

    def scatter(self, mask: np.ndarray) -> float:
        """Return the within-cluster sum of squared distances to the mean."""
        return mask.sum() - np.linalg.norm(self.total(mask)) ** 2 / mask.sum()

    def halves(self, mask: np.ndarray) -> list[np.ndarray]:
        """Bisect a cluster on its first principal component, computed by power iteration."""
        projections = np.sin(np.arange(self.n))
        for _ in range(_MAX_ITERATIONS):
            projections = self.dot(
                self.total(mask * (projections - projections[mask].mean()))
            )
        above_mean = projections > projections[mask].mean()
        return [half for half in (mask & above_mean, mask & ~above_mean) if half.any()]

    def cosine_with_others(self, mask: np.ndarray) -> np.ndarray:
        """Return each example's leave-one-out cosine similarity to the cluster mean."""
        cluster_sum = self.total(mask)
        dots = self.dot(cluster_sum)
        squared_norms = cluster_sum @ cluster_sum - mask * (2 * dots - 1)
        return (dots - mask) / np.sqrt(np.maximum(squared_norms, 1))


@returning_memory()
def _fit_language(table: pa.Table, idf: np.ndarray, n_centroids: int) -> pa.Table:
    examples = _TrainingExamples(table, idf)
    clusters = _spherical_kmeans(examples, n_centroids)
    centroids = np.array([examples.centroid(mask) for mask in clusters], np.float32)
    cosines = np.max([examples.cosine_with_others(mask) for mask in clusters], axis=0)
    calibration = _fit_calibration_curve(
        table["lang"][0].as_py(), examples.lengths, np.maximum(cosines, 0)
    )
    return pa.table(
        {
            "lang": [calibration.name],
            "centroids": [centroids.ravel()],
            "ceiling": [calibration.ceiling],
            "half_length": [calibration.half_length],
        }
    )


def _spherical_kmeans(examples: _TrainingExamples, n_clusters: int) -> np.ndarray:
    """Run spherical k-means and return a membership mask for each cluster.

    Clusters are initialized by bisection. Undersized ones are dropped and their members reassigned.
    """
    min_size = max(_MIN_CLUSTER_SIZE, _MIN_CLUSTER_SHARE * examples.n)
    clusters = [np.ones(examples.n, bool)]
    for _ in range(min(n_clusters, int(examples.n / min_size)) - 1):
        split_idx = np.argmax([examples.scatter(mask) for mask in clusters])
        clusters += examples.halves(clusters.pop(split_idx))
    for _ in range(_MAX_ITERATIONS):
        cosines = np.array([examples.dot(examples.centroid(mask)) for mask in clusters])
        previous, clusters = clusters, _assign_clusters(cosines, min_size)
        if np.array_equal(previous, clusters):
            break
    return clusters


def _assign_clusters(cosines: np.ndarray, min_size: float) -> np.ndarray:
    clusters = cosines.argmax(axis=0) == np.arange(len(cosines))[:, None]
    sizes = clusters.sum(axis=1)
    if len(clusters) == 1 or sizes.min() >= min_size:
        return clusters
    return _assign_clusters(np.delete(cosines, sizes.argmin(), axis=0), min_size)


def _fit_calibration_curve(
    name: str, lengths: np.ndarray, cosines: np.ndarray
) -> LanguageCalibration:
    """Return the candidate curve with the least absolute error, which is robust to outliers."""
    base_curves = [
        LanguageCalibration(name, 1.0, float(half_length))
        for half_length in np.geomspace(16, 16_384, 21)
    ]
    curves = [
        base_curve._replace(
            ceiling=float(np.median(cosines / base_curve.usual_cosine(lengths)))
        )
        for base_curve in base_curves
    ]
    return min(
        curves, key=lambda curve: np.abs(cosines - curve.usual_cosine(lengths)).sum()
    )
