"""Nearest-centroid language identification.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams. A language has
several centroids, since prose, lists and headlines form separate clusters. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is
below a threshold learned from the language's training texts.
"""

import sys
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homereach.llm.expressions import sanitize_text
from homereach.llm.tasks import make_model_udf, count_cells
from homereach.llm.words import Ragged
from homereach.operators.ordering import top_n_per_group
from homereach.workspace import materialize

UNDETERMINED = "und"

_LONGEST_NGRAM, _BUCKET_BITS = 4, 15
_BUCKETS = 1 << _BUCKET_BITS
_SPARSE_ENTRY_DTYPE = np.dtype([("bucket", "<u2"), ("weight", "<f4")])
_OTHER, _MARK, _LETTER = range(3)

_MAX_LANGUAGES = 256
_CLUSTERING_ROUNDS = 10
_LENGTH_CLASSES = 10
_PREDICTION_SCHEMA = (
    "nearest string, similarity double, length_class int, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per column), their languages, and the IDF of each n-gram bucket.

    Short texts are less similar to every centroid, so the minimum accepted cosine similarity is
    stored per language and length class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_similarity: dict[tuple[str, int], float] = field(default_factory=dict)


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 500,
    rejection_rate: float = 0.005,
) -> LanguageModel:
    """Fit a model of up to 256 languages on the ``text`` of rows with a non-null ``lang``.

    IDF weights and rejection thresholds are computed from all of those rows. Only clustering uses
    a sample, of up to ``sample_per_language`` distinct texts, and it runs in one task per language.
    """
    spark = docs.sparkSession
    labelled = docs.select("lang", sanitize_text().alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    if docs.select("lang").dropna().distinct().count() > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values; is it a language?"
        )
    *doc_freqs, n_docs = count_cells(
        labelled.select("text"), _document_frequency_cells, None, _BUCKETS + 1
    )
    idf = (1 + np.log((1 + n_docs) / (1 + np.array(doc_freqs)))).astype(np.float32)

    sample = _sample_by_language(labelled, sample_per_language)
    vectorize_udf = make_model_udf(spark, _serialize_vectors, idf, "binary")

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = Ragged.of_bytes(
            group.sort_by("lot")["vector"].combine_chunks(), _SPARSE_ENTRY_DTYPE
        )
        serialized = Ragged.of_rows(
            spherical_k_means(vectors, centroids_per_language)
        ).to_bytes()
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(serialized)),
                "centroid": serialized,
            }
        )

    by_language = sample.select(
        "lang", "lot", vectorize_udf("text").alias("vector")
    ).groupBy("lang")
    rows = sorted(
        by_language.applyInArrow(
            fit_centroids, "lang string, centroid binary"
        ).collect()
    )
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    model = LanguageModel(
        idf, centroids.reshape(-1, _BUCKETS).T.copy(), [row.lang for row in rows]
    )

    predict_udf = make_model_udf(spark, _classify, model, _PREDICTION_SCHEMA)
    predictions = labelled.select("lang", predict_udf("text").alias("verdict")).select(
        "lang", "verdict.*"
    )
    # Round down to three decimals to keep the exact percentile's aggregation state small.
    threshold = F.percentile(F.floor(F.col("similarity") * 1000) / 1000, rejection_rate)
    thresholds = (
        predictions.filter("nearest = lang")
        .groupBy("lang", "length_class")
        .agg(threshold)
        .collect()
    )
    return replace(
        model,
        least_similarity={
            (lang, length_class): value for lang, length_class, value in thresholds
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, the ``nearest`` language, its ``similarity``, a ``rejected`` flag, and
    ``language``, which is the nearest language or ``und`` if rejected. Text that is null or has no
    letters is ``und`` with similarity 0, as is every text if the model was fitted on no data. Ties
    are broken by language name, ascending. Rows are not deduplicated; other columns are ignored.
    """
    predict_udf = make_model_udf(
        docs.sparkSession, _classify, model, _PREDICTION_SCHEMA
    )
    predictions = docs.select("doc_id", predict_udf(sanitize_text()).alias("verdict"))
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
    flattened = predictions.select("doc_id", "verdict.*").drop("length_class")
    return flattened.withColumn("language", language)


def spherical_k_means(vectors: Ragged, n_clusters: int) -> np.ndarray:
    """Return up to ``n_clusters`` unit-norm centroids as rows, given shuffled sparse unit vectors."""
    buckets = vectors.values["bucket"].astype(np.int64)
    weights = vectors.values["weight"]
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_ROUNDS):
        cells = np.repeat(assignments, vectors.sizes) * _BUCKETS + buckets
        sums = np.bincount(cells, weights, n_clusters * _BUCKETS).reshape(
            n_clusters, -1
        )
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        nearest = np.argmax(
            [vectors.totals(c[buckets] * weights) for c in centroids], axis=0
        )
        if np.array_equal(nearest, assignments):
            break
        assignments = nearest
    return centroids.astype(np.float32)


def _sample_by_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, with the hash in ``lot``."""
    texts = labelled.withColumn("lot", F.xxhash64("text"))
    hashes = materialize(texts.drop("text").distinct())
    # Hashes are uniformly distributed, so only the lowest range needs sorting for a large language.
    with_counts = hashes.join(F.broadcast(hashes.groupBy("lang").count()), "lang")
    candidates = with_counts.filter(
        F.col("lot") / 2.0**64 + 0.5 <= (2 * sample_size + 50) / F.col("count")
    )
    sampled_keys = top_n_per_group(candidates, ["lang"], [F.asc("lot")], sample_size)
    return texts.join(
        F.broadcast(sampled_keys), ["lang", "lot"], "left_semi"
    ).distinct()


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_chars = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for kind, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram buckets and counts, collapsing each non-word run to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    kinds = _character_kinds().take(code_points)
    if kinds.max() < _LETTER:
        return np.empty(0, np.uint16), np.empty(0, np.int64)
    in_word = kinds != _OTHER
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> (32 - _BUCKET_BITS))
    return np.unique(np.concatenate(buckets), return_counts=True)


def _normalized_tf_idf(
    idf: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return weights / (np.linalg.norm(weights) or 1)


def _document_frequency_cells(_: None, texts: pa.Array) -> np.ndarray:
    """Return each text's distinct buckets, plus one extra cell per text for the document count."""
    buckets = [_count_ngrams(text)[0] for text in texts.to_pylist()]
    return np.concatenate([*buckets, np.full(len(texts), _BUCKETS)])


def _serialize_vectors(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    vectors = [
        np.rec.fromarrays(
            [buckets, _normalized_tf_idf(idf, buckets, counts)], _SPARSE_ENTRY_DTYPE
        ).tobytes()
        for buckets, counts in map(_count_ngrams, texts.to_pylist())
    ]
    return pa.array(vectors, pa.binary())


def _classify(model: LanguageModel, texts: pa.Array) -> pa.Array:
    def predict(
        buckets: np.ndarray, counts: np.ndarray
    ) -> tuple[str, float, int, bool]:
        if not len(buckets) or not model.languages:
            return UNDETERMINED, 0.0, 0, True
        cosines = _normalized_tf_idf(model.idf, buckets, counts) @ model.centroids.take(
            buckets, axis=0
        )
        nearest = model.languages[cosines.argmax()]
        similarity = min(float(cosines.max()), 1.0)
        length_class = min((int(counts.sum()) >> 5).bit_length(), _LENGTH_CLASSES - 1)
        # A length class unseen in training uses the threshold of the next shorter one, else longer.
        lookup_order = (
            *range(length_class, -1, -1),
            *range(length_class, _LENGTH_CLASSES),
        )
        thresholds = (
            model.least_similarity.get((nearest, candidate))
            for candidate in lookup_order
        )
        return (
            nearest,
            similarity,
            length_class,
            similarity < next(filter(None, thresholds), 0),
        )

    columns = zip(*(predict(*_count_ngrams(text)) for text in texts.to_pylist()))
    types = (pa.string(), pa.float64(), pa.int32(), pa.bool_())
    names = ["nearest", "similarity", "length_class", "rejected"]
    return pa.StructArray.from_arrays(list(map(pa.array, columns, types)), names)
