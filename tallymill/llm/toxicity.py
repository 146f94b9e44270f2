"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernels of their words, so the SVM margin
is a sum of word scores, and each distinct word is scored once per task. Sentence labels are derived
from document labels as in multiple-instance learning: the highest-scoring sentences of a toxic
document are positives, and those of a clean document are hard negatives.
A document's probability is a logistic function of the largest terms in its sentences' margins, so
that the small scores of many harmless words don't add up in a long or repetitive text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.common.arrays import (
    distinct_per_segment,
    offsets_to_segment_ids,
    pack_binary,
    segment_sums,
    unpack_binary,
)
from tallymill.llm.common.documents import sample_labelled_documents
from tallymill.llm.common.texts import map_texts
from tallymill.llm.linear_models import fit_logistic, fit_svm, sigmoid
from tallymill.llm.sentences import Sentences
from tallymill.llm.string_kernel import Landmarks
from tallymill.scratch import store_with_metrics

WordScores = Callable[[pa.Array], np.ndarray]

_SLICE_BYTES = 2 << 20
_MAX_CACHED_WORDS = 500_000
_SENTENCES_PER_DOCUMENT = 3
_N_EVIDENCE = 5
_SHORT_TEXT_WORDS = 500
_MINING_ROUNDS = 2
_SVM_COST = 3.0
_CALIBRATION_COST = 1.0
# A cue word occurs in toxic documents far more often than expected by chance.
_MIN_CUE_LIKELIHOOD = 3.5
_CANDIDATES_PER_CUE = 8
_CUES_PER_DOCUMENT = 4
_MIN_CUE_CREDIT = 0.2
# Initial score for non-cue words, just enough to select long clean sentences in the first round.
_DEFAULT_WORD_SCORE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A word scorer and the logistic calibration that maps a text's top scores to a probability."""

    word_scores: WordScores
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 12_000,
    n_landmarks: int = 768,
) -> ToxicityModel:
    """Train a model on at most ``sample_size`` documents labelled in ``labels.toxic``.

    The SVM is fitted on at most ``sample_size`` sentences. If either class is missing, the model
    learns only the base rate of toxicity and how it varies with text length.
    """
    sample, metrics = store_with_metrics(
        sample_labelled_documents(documents, labels, "toxic", sample_size),
        "labelled",
        toxic_share=F.avg(F.col("label").cast("double")),
    )
    cues = _select_cue_words(sample, metrics["toxic_share"] or 0, 2 * n_landmarks // 3)
    initial_scores = np.array([*cues.values(), _DEFAULT_WORD_SCORE])
    word_scores = partial(
        _lookup_word_values, pa.array(cues, pa.binary()), initial_scores
    )
    examples = []
    for _ in range(_MINING_ROUNDS if cues else 0):
        examples.append(
            _select_training_sentences(
                sample, word_scores, sample_size // _MINING_ROUNDS
            )
        )
        word_scores = _fit_word_scorer(
            pa.concat_tables(examples), list(cues), n_landmarks
        )

    features_col = map_texts(
        "text",
        partial(_extract_packed_features, _memoize_word_scores(word_scores)),
        "binary",
        _SLICE_BYTES,
    )
    feature_table = (
        sample.select("doc_id", "label", features_col.alias("evidence"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = unpack_binary(feature_table["evidence"], np.float64)[0].reshape(
        -1, _N_EVIDENCE
    )
    calibration = fit_logistic(
        features, feature_table["label"].to_numpy(), _CALIBRATION_COST
    )
    return ToxicityModel(word_scores, *calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

    All sentences are scored, without truncation. A null or empty text gets the score of an all-zero
    feature vector. The score depends only on the text, so duplicate rows get the same score.
    """
    word_scores = _memoize_word_scores(model.word_scores)

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_extract_features(word_scores, texts) @ model.weights + model.bias)
        )

    score = map_texts("text", predict_proba, "double", _SLICE_BYTES)
    return documents.select("doc_id", score.alias("score"))


def _select_cue_words(
    sample: DataFrame, toxic_share: float, max_cues: int
) -> dict[bytes, float]:
    """Return the words most predictive of toxicity, each with a weight of at most one."""
    if not 0 < toxic_share < 1:
        return {}
    words = map_texts("text", _tokenize_texts, "array<binary>")
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / toxic_share)
    log_likelihood_ratio += F.coalesce(
        clean * F.log((1 - precision) / (1 - toxic_share)), F.lit(0)
    )
    candidates = (
        sample.select("label", F.explode_outer(words).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
        .filter(F.col("word").isNotNull() & (precision > (1 + toxic_share) / 2))
        .select("word", log_likelihood_ratio.alias("strength"))
        .filter(F.col("strength") >= _MIN_CUE_LIKELIHOOD)
        .orderBy(F.desc("strength"), "word")
        .limit(_CANDIDATES_PER_CUE * max_cues)
    )
    toxic_doc_words = sample.filter("label").select(
        "doc_id", F.explode_outer(words).alias("word")
    )
    # A rare word may occur only in toxic documents by chance, or because they are duplicates.
    # Each document therefore distributes a capped credit, weighted toward its strongest words.
    doc_window = Window.partitionBy("doc_id")
    relative_strength = (F.col("strength") / F.max("strength").over(doc_window)) ** 2
    credit = F.col("lead") * F.least(
        _CUES_PER_DOCUMENT / F.sum("lead").over(doc_window), F.lit(1)
    )
    ranked_cues = (
        toxic_doc_words.join(F.broadcast(candidates), "word")
        .withColumn("lead", relative_strength)
        .withColumn("credit", credit)
        .groupBy("word", "strength")
        .agg(F.round(F.avg("credit"), 6).alias("credit"))
        .filter(F.col("credit") >= _MIN_CUE_CREDIT)
        .orderBy(F.desc("strength"), "word")
    )
    return dict(ranked_cues.limit(max_cues).select("word", "credit").collect())


def _lookup_word_values(
    known: pa.Array, values: np.ndarray, words: pa.Array
) -> np.ndarray:
    return values[pc.fill_null(pc.index_in(words, known), len(known)).to_numpy()]


def _select_training_sentences(
    sample: DataFrame, word_scores: WordScores, limit: int
) -> pa.Table:
    """Return up to ``limit`` sentences with their document labels, by descending score."""
    schema = "array<struct<score double, words array<binary>>>"
    top_sentences = map_texts(
        "text",
        partial(_extract_top_sentences, _memoize_word_scores(word_scores)),
        schema,
        _SLICE_BYTES,
    )
    sentences = sample.select(
        "doc_id", "label", F.posexplode_outer(top_sentences).alias("turn", "sentence")
    )
    sentences = sentences.filter("turn IS NOT NULL").select(
        "doc_id", "label", "turn", "sentence.*"
    )
    sentences = sentences.withColumn("words", F.sort_array("words"))
    return sentences.orderBy(F.desc("score"), "doc_id", "turn").limit(limit).toArrow()


def _top_k_per_text(
    scores: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices, text indices and ranks of each text's top ``k`` positive scores."""
    positive_idx = np.flatnonzero(scores > 0)
    offsets = np.searchsorted(positive_idx, offsets)
    text_idx = offsets_to_segment_ids(offsets)
    ranks = np.arange(len(text_idx)) - offsets[text_idx]
    is_top = ranks < k
    return (
        positive_idx[np.lexsort((-scores[positive_idx], text_idx))[is_top]],
        text_idx[is_top],
        ranks[is_top],
    )


def _extract_top_sentences(word_scores: WordScores, texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts)
    word_ids, offsets = distinct_per_segment(sentences.word_at, sentences.word_offsets)
    scores = segment_sums(
        word_scores(sentences.vocabulary)[word_ids], offsets, np.float64
    ).round(6)
    top_idx, text_idx, _ = _top_k_per_text(
        scores, sentences.text_offsets, _SENTENCES_PER_DOCUMENT
    )
    words = pa.ListArray.from_arrays(offsets, sentences.vocabulary.take(word_ids)).take(
        top_idx
    )
    entries = pa.record_batch(
        {"score": scores[top_idx], "words": words}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
    )


def _tokenize_texts(texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts)
    word_ids, offsets = sentences.distinct_words()
    return pa.ListArray.from_arrays(offsets, sentences.vocabulary.take(word_ids))


def _fit_word_scorer(
    examples: pa.Table, cues: list[bytes], n_landmarks: int
) -> WordScores:
    """Fit the SVM, using the cue words and the most similar clean words as kernel landmarks."""
    words = examples["words"].combine_chunks()
    encoded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
    is_toxic = examples["label"].to_numpy()
    train_mask = ~is_toxic | (segment_sums(is_cue[word_ids], offsets) > 0)

    similarity = Landmarks(cues).scorer(np.ones(len(cues)))(vocabulary)
    clean_counts = np.bincount(
        word_ids[~is_toxic[offsets_to_segment_ids(offsets)]], minlength=len(vocabulary)
    )
    ranked_idx = np.argsort(
        -similarity * np.sqrt(clean_counts) * ~is_cue, kind="stable"
    )
    clean_landmarks = vocabulary.take(ranked_idx[: n_landmarks - len(cues)]).to_pylist()
    landmarks = Landmarks(list(dict.fromkeys(cues + clean_landmarks)))

    features = landmarks.summed_kernels(words.filter(train_mask)) @ landmarks.whitening
    weights, _ = fit_svm(features, is_toxic[train_mask], _SVM_COST)
    return landmarks.scorer(landmarks.whitening @ weights)


def _extract_features(word_scores: WordScores, texts: pa.Array) -> np.ndarray:
    """Return each text's top word scores and log length, as longer texts have more false hits."""
    sentences = Sentences.of(texts)
    word_ids, offsets = sentences.distinct_words()
    scores = word_scores(sentences.vocabulary)[word_ids]
    top_idx, text_idx, ranks = _top_k_per_text(scores, offsets, _N_EVIDENCE - 1)
    features = np.zeros((len(texts), _N_EVIDENCE))
    features[text_idx, ranks] = scores[top_idx]
    features[:, -1] = np.log1p(np.diff(offsets) / _SHORT_TEXT_WORDS)
    return features


def _extract_packed_features(word_scores: WordScores, texts: pa.Array) -> pa.Array:
    return pack_binary(
        _extract_features(word_scores, texts).ravel(),
        np.arange(len(texts) + 1) * _N_EVIDENCE,
    )


def _memoize_word_scores(word_scores: WordScores) -> WordScores:
    """Wrap a word scorer in a bounded per-word cache that is cleared when full."""
    cache: dict[bytes, float] = {}

    def score_with_cache(vocabulary: pa.Array) -> np.ndarray:
        words = vocabulary.to_numpy(zero_copy_only=False)
        scores = np.array(list(map(cache.get, words)), np.float64)
        misses = np.flatnonzero(np.isnan(scores))
        scores[misses] = word_scores(vocabulary.take(misses))
        if len(cache) > _MAX_CACHED_WORDS:
            cache.clear()
        cache.update(zip(words[misses], scores[misses].tolist()))
        return scores

    return score_with_cache
