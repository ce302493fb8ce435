"""Document quality classifier trained on graded ratings, using ordinal regression on hashed text features."""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, lit, size, xxhash64

from loanprism import scratch
from loanprism.llm.arrays import hash_all, release_memory, iter_utf8_texts
from loanprism.llm.joins import Lookup
from loanprism.llm.ordinal import fit_ordinal

_PUNCTUATION = string.punctuation.encode()
_WORDS_ONLY = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_MARKS_ONLY = bytes(byte if byte in _PUNCTUATION else ord(" ") for byte in range(256))
_CHARACTER_KINDS = {
    b"marks": _PUNCTUATION,
    b"digits": string.digits.encode(),
    b"capitals": string.ascii_uppercase.encode(),
}

_STEM_BYTES = (4, 6)
_STEM_SHARE = 0.01
_WINDOW_WORDS = 1_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample is the first ``max_examples`` rated documents ordered by id hash, truncated to ``max_entries``
    features in total. Only this sample is collected to the driver, using about 20 bytes per entry during training.
    The L1 penalty selects the few predictive words from a large, mostly uninformative vocabulary.
    """

    buckets: int = 1 << 20
    max_examples: int = 20_000
    max_entries: int = 5_000_000
    l1: float = 0.3
    l2: float = 0.01
    max_rounds: int = 12


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model: ``P(grade > grades[k]) = sigmoid(score - thresholds[k])``, where score sums feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Sum each text's feature weights. The weights are broadcast and sized by ``TrainingConfig.buckets``."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def sum_feature_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = broadcast_weights.value
            for texts in batches:
                scores = [
                    weights[text_features(text, len(weights))].sum(dtype=float)
                    for text in iter_utf8_texts(texts)
                ]
                yield pa.array(scores, pa.float64())

        return sum_feature_weights(text)

    def tail_probability(self, score: Column, min_grade: float) -> Column:
        """Return the probability that the grade is at least ``min_grade``."""
        n_lower_grades = sum(grade < min_grade for grade in self.grades)
        if n_lower_grades in (0, len(self.grades)):
            return lit(float(n_lower_grades == 0))
        return 1 / (1 + exp(self.thresholds[n_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        expected = lit(self.grades[0] if self.grades else None).cast("double")
        for prev_grade, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected


def fit_grade_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> GradeModel:
    """Fit a model on a bounded sample of ``docs``, labelled by joining the numeric ``ratings.grade`` on ``doc_id``.

    Null ids and grades are ignored, and a document with multiple ratings gets the lowest. With only one distinct
    grade, the model predicts it for every text. With no grades, the expected grade is null and nothing is rejected.
    """
    id_hash = xxhash64("doc_id")
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    min_grades = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    labels = scratch.stage(
        min_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Hashes are uniform, so the smallest fall below this cutoff. Prefiltering avoids sending the rest to one task.
    fraction = min(1.0, (2 * config.max_examples + 100) / max(labels.count(), 1))
    sample = Lookup.of(
        labels.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(id_hash)
        .limit(config.max_examples)
    )

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(text, config.buckets) for text in iter_utf8_texts(texts)],
            pa.list_(pa.int32()),
        )

    featurized = sample.join(docs.select("doc_id", "text"), "doc_id").withColumn(
        "features", extract_features("text")
    )
    examples = scratch.stage(
        featurized.groupBy("doc_id", "grade").agg(F.max("features").alias("features"))
    )
    running_totals = examples.select(
        "doc_id", F.sum(size("features")).over(Window.orderBy(id_hash)).alias("entries")
    )
    max_hash = (
        running_totals.filter(col("entries") <= config.max_entries)
        .agg(F.max(id_hash))
        .first()[0]
    )
    model = _fit(
        examples.filter(id_hash <= lit(max_hash)).toArrow().sort_by("doc_id"), config
    )
    release_memory()
    return model


def grade_documents(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for every row.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a row is kept if it is at least ``min_probability``. Null
    text is treated as empty, and long text is not truncated. Rows are scored independently, so duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, col("text")).alias("score")
    )
    probability = model.tail_probability(col("score"), min_grade)
    return scored.select(
        "doc_id",
        model.expected_grade(col("score")).alias("expected_grade"),
        probability.alias("tail_probability"),
        (probability >= min_probability).alias("kept"),
    )


def drop_low_grades(
    docs: DataFrame, model: GradeModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, preserving all columns. Requires no shuffle."""
    score = model.score(docs.sparkSession, col("text"))
    return docs.filter(model.tail_probability(score, min_grade) >= min_probability)


def text_features(text: bytes, buckets: int) -> np.ndarray:
    """Return the distinct hash buckets of a text's words, stems, punctuation runs and cumulative statistic bins."""
    words = text.lower().translate(_WORDS_ONLY).split()
    stems = (
        stem
        for window in _word_windows(words)
        for length in _STEM_BYTES
        for stem in _common_stems(window, length)
    )
    tokens = {*words, *stems, *text.translate(_MARKS_ONLY).split()}
    stat_bins = [
        b"%s %d" % (name, bin_id)
        for name, value in _text_statistics(text).items()
        for bin_id in range(int(value) + 1)
    ]
    bucket_ids = np.sort(
        (hash_all([*tokens, *stat_bins]) % np.uint64(buckets)).astype(np.int32)
    )
    return bucket_ids[np.append(True, bucket_ids[1:] != bucket_ids[:-1])]


def _word_windows(words: list[bytes]) -> Iterator[list[bytes]]:
    """Yield fixed-size sliding windows over all words, with at least 50% overlap. A short text yields one window.

    Stems are extracted per window so that a passage's stems are not diluted by the surrounding text.
    """
    last_start = max(len(words) - _WINDOW_WORDS, 0)
    return (
        words[start : start + _WINDOW_WORDS]
        for start in (*range(0, last_start, _WINDOW_WORDS // 2), last_start)
    )


def _common_stems(words: list[bytes], length: int) -> list[bytes]:
    """Return the frequent prefixes shared by at least two distinct words.

    Stems let the model generalize to unseen forms of a word. A stem's count must reach ``_STEM_SHARE`` of the
    vocabulary size, so that long texts do not match every stem by chance. The count includes repeated occurrences,
    because a stem has only a limited number of distinct forms.
    """
    stems = [word[:length] if len(word) > length else None for word in words]
    min_count = max(2, _STEM_SHARE * len(set(words)))
    frequent_stems = {
        stem for stem, count in Counter(stems).items() if count >= min_count
    } - {None}
    words_per_stem = Counter(
        word[:length]
        for word in set(compress(words, map(frequent_stems.__contains__, stems)))
    )
    return [stem + b"-" for stem, count in words_per_stem.items() if count >= 2]


def _text_statistics(text: bytes) -> dict[bytes, float]:
    """Compute features a bag of words misses: log2 word count, and character and repetition ratios scaled to 0-10."""
    words, lines = text.split(), text.splitlines()
    bigrams = set(zip(words, words[1:]))
    ratios = {
        name: 1 - len(text.translate(None, chars)) / len(text)
        for name, chars in _CHARACTER_KINDS.items()
        if text
    }
    ratios[b"repeated pairs"] = 1 - (len(bigrams) + 1) / max(len(words), 1)
    ratios[b"repeated lines"] = 1 - len(set(lines)) / len(lines) if lines else 0
    return {b"length": math.log2(len(words) + 1)} | {
        name: 10 * ratio for name, ratio in ratios.items()
    }


def _fit(examples: pa.Table, config: TrainingConfig) -> GradeModel:
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(config.buckets, np.float32)
    if len(grades) < 2:
        return GradeModel(grades.tolist(), [], weights)
    row_indices, col_indices, is_used = _to_sparse_entries(
        examples["features"], config.buckets
    )
    del examples
    release_memory()
    weights[is_used], thresholds = fit_ordinal(
        row_indices, col_indices, levels, config.l1, config.l2, config.max_rounds
    )
    return GradeModel(grades.tolist(), thresholds.tolist(), weights)


def _to_sparse_entries(
    feature_lists: pa.ChunkedArray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO row and column indices as narrow integers, and a mask of the used buckets that form the columns."""
    release_memory()
    chunk_buckets = [chunk.flatten().to_numpy() for chunk in feature_lists.chunks]
    is_used = np.zeros(buckets, bool)
    for bucket_ids in chunk_buckets:
        is_used[bucket_ids] = True
    bucket_to_col = np.cumsum(is_used, dtype=np.int32) - 1
    row_indices = np.arange(
        len(feature_lists), dtype=np.min_scalar_type(len(feature_lists))
    )
    col_indices = np.concatenate(
        [bucket_to_col[bucket_ids] for bucket_ids in chunk_buckets]
    )
    return (
        np.repeat(row_indices, pc.list_value_length(feature_lists).to_numpy()),
        col_indices,
        is_used,
    )
