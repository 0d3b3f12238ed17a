"""Language identification with a nearest-centroid classifier over character n-gram vectors.

Each text is encoded as an L2-normalized TF-IDF vector of hashed letter n-grams. Spherical k-means fits several
centroids per language, so that different scripts or registers are not averaged together. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that score is far below what is
typical for texts of its length.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from casemill.llm.arrays import Batches
from casemill.llm.frames import stored
from casemill.operators.keyed import top_per_key
from casemill.sources.tables import create_small_df

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MAX_LANGUAGES = 256

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHARACTERS_PER_STEP = 1 << 20

# Clusters with a smaller fraction of a language's texts are dropped: more likely noise or mislabelled than a variety.
_MIN_CLUSTER_FRACTION = 0.1

# A cosine is rejected if it is both under this fraction of the median and this many standard deviations below it.
_TYPICAL_COSINE_RATIO = 0.65
_DEVIATIONS = 5

# Rejection thresholds are calibrated at these n-gram counts and interpolated in between.
_CALIBRATION_SIZES = 4 ** np.arange(1, 7)
_CALIBRATION_TEXTS = 100

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

# A text's feature indices and their counts or weights.
_SparseVector = tuple[np.ndarray, np.ndarray]


class CentroidModel(NamedTuple):
    """A fitted nearest-centroid model.

    Each centroid has an entry in ``languages``, a column in ``vectors`` and a row of rejection thresholds in ``floors``.
    """

    idf: np.ndarray
    languages: list[str]
    vectors: np.ndarray
    floors: np.ndarray

    def predict(self, ngrams: _SparseVector) -> tuple[str, float, bool]:
        features, counts = ngrams
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _normalized_tfidf(ngrams, self.idf) @ self.vectors[features]
        nearest = cosines.argmax()
        threshold = np.interp(
            np.log(counts.sum()), np.log(_CALIBRATION_SIZES), self.floors[nearest]
        )
        return (
            self.languages[nearest],
            min(float(cosines[nearest]), 1.0),
            bool(cosines[nearest] < threshold),
        )


class _NgramCounter:
    """Counts hashed n-grams of lowercased letters and Unicode marks. Runs of other characters become one separator."""

    def __init__(self):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter_or_mark = np.strings.isalpha(codes.view("U1"))
        is_letter_or_mark[
            [
                code
                for code in range(0x20000)
                if unicodedata.category(chr(code))[0] == "M"
            ]
        ] = True
        self._code_or_gap = np.where(is_letter_or_mark, codes, 0)

    def __call__(self, text: str | None) -> _SparseVector:
        text = f"{text} " if text and any(map(str.isalpha, text)) else ""
        counts = np.zeros(_FEATURES, np.int64)
        previous_codes = np.zeros(_MAX_NGRAM_LENGTH - 1, np.uint32)
        for offset in range(0, len(text), _CHARACTERS_PER_STEP):
            chunk = (
                text[offset : offset + _CHARACTERS_PER_STEP].lower().encode("utf-32-le")
            )
            codes = self._code_or_gap.take(np.frombuffer(chunk, np.uint32))
            codes = codes[codes | np.concatenate((previous_codes[-1:], codes[:-1])) > 0]
            padded = np.concatenate((previous_codes, codes))
            hashes = np.ones(len(codes), np.uint32)
            for start in reversed(range(_MAX_NGRAM_LENGTH)):
                hashes = (hashes + padded[start : start + len(codes)]) * 0x9E3779B1
                np.add.at(counts, hashes >> 32 - _FEATURE_BITS, 1)
            previous_codes = padded[len(codes) :]
        features = np.flatnonzero(counts > 0)
        return features, counts[features]


def _normalized_tfidf(ngrams: _SparseVector, idf: np.ndarray) -> np.ndarray:
    features, counts = ngrams
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _cosine_similarities(
    vectors: Sequence[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array([weights @ centroids[features] for features, weights in vectors])


def _compute_unit_centroids(
    vectors: Sequence[_SparseVector], clusters: Sequence[int]
) -> np.ndarray:
    unique_clusters, clusters = np.unique(clusters, return_inverse=True)
    sums = np.zeros((_FEATURES, len(unique_clusters)), np.float32)
    for (features, weights), cluster in zip(vectors, clusters):
        sums[features, cluster] += weights
    return sums / np.linalg.norm(sums, axis=0)


def _spherical_k_means(
    vectors: Sequence[_SparseVector], k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``k`` unit centroids as columns, seeded as in k-means++ and refined until convergence."""
    seeds = [vectors[0]]
    for _ in range(k - 1):
        distances = np.maximum(
            1
            - _cosine_similarities(
                vectors, _compute_unit_centroids(seeds, range(len(seeds)))
            ).max(axis=1),
            1e-6,
        )
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
    cosines = _cosine_similarities(vectors, _compute_unit_centroids(seeds, range(k)))
    mean_cosine = -1.0
    while cosines.max(axis=1).mean() > mean_cosine + 1e-4:
        mean_cosine = cosines.max(axis=1).mean()
        centroids = _compute_unit_centroids(vectors, cosines.argmax(axis=1))
        cosines = _cosine_similarities(vectors, centroids)
    sizes = np.bincount(cosines.argmax(axis=1), minlength=centroids.shape[1])
    return centroids[:, sizes >= min(_MIN_CLUSTER_FRACTION * len(vectors), sizes.max())]


def _calibrate_thresholds(
    count_vectors: Sequence[_SparseVector],
    centroids: np.ndarray,
    idf: np.ndarray,
    rng: np.random.Generator,
) -> list:
    """Return the minimum accepted cosine at each calibration size, simulating short texts by downsampling n-grams."""

    def downsample(ngrams: _SparseVector, size: int) -> _SparseVector:
        features, counts = ngrams
        if counts.sum() > size:
            counts = rng.multinomial(size, counts / counts.sum())
        return features[counts > 0], _normalized_tfidf(
            (features[counts > 0], counts[counts > 0]), idf
        )

    thresholds = []
    for size in _CALIBRATION_SIZES:
        vectors = [
            downsample(count_vectors[i % len(count_vectors)], size)
            for i in range(_CALIBRATION_TEXTS)
        ]
        low, median, high = np.quantile(
            _cosine_similarities(vectors, centroids).max(axis=1), (0.16, 0.5, 0.84)
        )
        thresholds.append(
            min(_TYPICAL_COSINE_RATIO * median, median - _DEVIATIONS * (high - low) / 2)
        )
    # Correct for in-sample bias: centroids fit their training texts better than unseen ones, especially with few texts.
    return [
        threshold * (1 - centroids.shape[1] / len(count_vectors))
        for threshold in thresholds
    ]


def _sample_per_language(docs: DataFrame, texts_per_language: int) -> DataFrame:
    """Materialize a hash-based sample of up to ``texts_per_language`` distinct texts per language.

    Rows outside the sampled hash range are filtered out before the shuffle. If a language is undersampled because its
    rows are mostly duplicates, it is resampled from a wider hash range.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter(col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / (1 << 53)
    )
    fractions = {lang: 2 * texts_per_language / count for lang, count in counts}
    while True:
        fractions_df = broadcast(
            create_small_df(
                docs.sparkSession, fractions.items(), "lang string, share double"
            )
        )
        candidates = hashed.join(fractions_df, "lang").filter("draw < share").distinct()
        sample = stored(
            top_per_key(
                candidates, ["lang"], ["draw"], texts_per_language, "place"
            ).drop("draw", "share")
        )
        sample_counts = dict(sample.groupBy("lang").count().collect())
        undersampled = [
            lang
            for lang, fraction in fractions.items()
            if fraction < 1 and 2 * sample_counts.get(lang, 0) < texts_per_language
        ]
        if not undersampled:
            return sample
        fractions |= {
            lang: fractions[lang] * 2 * texts_per_language / sample_counts.get(lang, 1)
            for lang in undersampled
        }


def fit_centroids(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> CentroidModel:
    """Fit a model on ``text`` and ``lang``. Rows with a null label or no letters are ignored; duplicates count once.

    The model is fitted on a sample of at most ``texts_per_language`` untruncated texts per language, with one task per
    language. It uses 128 KB per centroid and supports at most ``MAX_LANGUAGES`` languages.
    """

    def count_ngrams(batches: Batches) -> Batches:
        ngram_counter = _NgramCounter()
        for batch in batches:
            features, counts = zip(
                *(ngram_counter(text.as_py()) for text in batch["text"])
            )
            columns = {
                "lang": batch["lang"],
                "place": batch["place"],
                "features": features,
                "counts": counts,
            }
            yield pa.record_batch(columns)

    schema = "lang string, place int, features array<bigint>, counts array<bigint>"
    sample = stored(
        _sample_per_language(docs, texts_per_language)
        .mapInArrow(count_ngrams, schema)
        .filter("size(features) > 0")
    )
    doc_frequencies = np.zeros(_FEATURES)
    for feature, count in (
        sample.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .collect()
    ):
        doc_frequencies[feature] = count
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_frequencies))).astype(np.float32)

    def fit_language(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        rng = np.random.default_rng(0)
        count_vectors = list(
            zip(table["features"].to_numpy(), table["counts"].to_numpy())
        )
        vectors = [
            (ngrams[0], _normalized_tfidf(ngrams, idf)) for ngrams in count_vectors
        ]
        centroids = _spherical_k_means(vectors, centroids_per_language, rng)
        language_fields = {
            "lang": table["lang"][0].as_py(),
            "floors": np.array(
                _calibrate_thresholds(count_vectors, centroids, idf, rng), float
            ),
        }
        return pa.Table.from_pylist(
            [{**language_fields, "vector": vector} for vector in centroids.T.copy()]
        )

    fitted = sample.groupBy("lang").applyInArrow(
        fit_language, "lang string, floors array<double>, vector array<float>"
    )
    fitted = fitted.toArrow().sort_by("lang")
    vectors, thresholds = (
        np.array(list(fitted[column].to_numpy())) for column in ("vector", "floors")
    )
    return CentroidModel(idf, fitted["lang"].to_pylist(), vectors.T.copy(), thresholds)


def predict_language(spark: SparkSession, text: Column, model: CentroidModel) -> Column:
    """Return a struct of the predicted language ``lang_pred``, its cosine ``score`` from 0 to 1, and ``rejected``.

    The prediction uses the full text and no other column. A null text or one without letters is labelled ``und``,
    scores 0 and is rejected. Ties are broken by language sort order. A model with no languages always predicts ``und``
    but rejects no other texts.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngram_counter = _NgramCounter()
        local_model = CentroidModel(*broadcast_model.value)
        for texts in batches:
            yield pa.array(
                [local_model.predict(ngram_counter(text.as_py())) for text in texts],
                _PREDICTION_TYPE,
            )

    return nearest_centroid(text.cast("string"))


def drop_rejected(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Filter out rows whose text is rejected by :func:`predict_language`, leaving the others unchanged."""
    return docs.filter(
        ~predict_language(docs.sparkSession, col("text"), model)["rejected"]
    )
