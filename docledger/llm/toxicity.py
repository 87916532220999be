"""Detect toxic passages as maximal-scoring segments of word log-odds.

Words strongly overrepresented in labelled toxic texts are scored by their log-odds, smoothed with
a Dirichlet prior; all other words get the same slightly negative score. A linear scan finds every
maximal segment, so a short toxic passage in a long text is not averaged away. An extreme value
distribution gives each segment a surprise score adjusted for text length, and these scores are
summed per text.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from docledger.llm.batches import (
    Words,
    split_batches_by_bytes,
    enumerate_runs,
    map_texts,
    split_terms,
    sum_runs,
)
from docledger.llm.rows import filter_duplicate_key_rows, select_keyed_texts
from docledger.llm.segments import ExtremeValueLaw, find_maximal_segments, p_value
from docledger.sources.scratch import scratch_table

MAX_TRAINING_DOCUMENTS = 50_000
SIGNIFICANCE_LEVEL = 0.01

# A word takes the maximum score of itself and its stems, which handles unseen inflections.
_STEM_LENGTHS = (6, 4)
_PRIOR_COUNT = 1.0
_MIN_LOG_ODDS = 1.5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# At most 1 / _MIN_SHARE forms can reach this threshold, which bounds the broadcast lexicon's size.
_MIN_SHARE = 1e-6
_CALIBRATION_FOLDS = 4
_NUM_MINHASHES = 3
_COUNTING_BATCH_BYTES = 8 << 20

_SCORE_SCHEMA = (
    "n_words long, evidence double, score double,"
    " passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of discriminative words and stems (``forms``), plus a default score."""

    forms: pa.Array
    log_odds: np.ndarray
    neutral: float

    def segments(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the row, first and last word indices, and score of every maximal segment."""
        unique_words, word_ids = words.encoded()
        form_ids = [
            pc.index_in(forms, self.forms).fill_null(-1)
            for forms in _get_word_forms(unique_words)
        ]
        scores = np.append(self.log_odds, self.neutral)[np.array(form_ids)].max(axis=0)[
            word_ids
        ]
        segments = []
        for row in np.flatnonzero(sum_runs(scores > 0, words.bounds)):
            start, end = words.bounds[row : row + 2]
            totals = np.concatenate([[0], np.cumsum(scores[start:end])])
            hits = np.flatnonzero(scores[start:end] > 0)
            positive_steps = zip(
                (start + hits).tolist(),
                totals[hits].tolist(),
                totals[hits + 1].tolist(),
            )
            segments.extend(
                (row, *segment) for segment in find_maximal_segments(positive_steps)
            )
        *positions, totals = np.array(segments).reshape(-1, 4).T
        return *np.array(positions, np.int64), totals


@dataclass(frozen=True)
class ToxicityModel:
    """Models the log-odds that a text is toxic as ``intercept + slope * evidence``."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float = float(np.log(SIGNIFICANCE_LEVEL))
    slope: float = 1.0


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``evidence``, ``score`` and significant ``passages`` per row.

    ``score`` is the probability that the whole text is toxic, and depends only on that text.
    Passage offsets are in code points, end exclusive. A null or empty text has no passages and the
    minimum score. Null and duplicate ids are preserved, empty input gives empty output, and other
    columns are ignored.
    """
    return _with_scores(select_keyed_texts(documents).drop("text_hash"), model)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) for up to ``max_documents`` ids.

    Ids are sampled by hash. Null ids and labels are ignored, and conflicting labels resolve to
    toxic. An id with several texts uses the lexicographic maximum, and each near-duplicate cluster
    is weighted as one example. The extreme value distribution and calibration are fitted on
    held-out texts. Unless both classes are present, the model flags nothing as toxic.
    """
    examples_df = _build_weighted_examples(documents, labels, max_documents)
    counts_df = scratch_table(_count_forms(examples_df))
    train_lexicon = _learn_lexicon(counts_df.filter("NOT calibrates"))
    holdout_df = examples_df.filter("calibrates").select("toxic", "weight", "text")
    model = ToxicityModel(
        train_lexicon,
        _fit_extreme_value_distribution(holdout_df.filter("NOT toxic"), train_lexicon),
    )
    outcomes_df = (
        _with_scores(holdout_df, model)
        .groupBy(F.round("evidence", 2), "toxic")
        .sum("weight")
    )
    intercept, slope = _fit_calibration(
        np.array(outcomes_df.collect(), float).reshape(-1, 3), model
    )
    return replace(
        model, lexicon=_learn_lexicon(counts_df), intercept=intercept, slope=slope
    )


def _with_scores(df: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batch(texts: pa.Array) -> list:
        words = split_terms(texts)
        rows, first_words, last_words, scores = model.lexicon.segments(words)
        surprise = model.law.surprise(scores, words.counts[rows])
        evidence = np.bincount(rows, np.maximum(surprise, 0), len(texts)).astype(float)
        p_values = p_value(surprise)
        is_significant = p_values <= SIGNIFICANCE_LEVEL
        passages = pa.StructArray.from_arrays(
            [
                words.texts.code_points(rows, words.starts[first_words]),
                words.texts.code_points(rows, words.ends[last_words]),
                scores,
                p_values,
            ],
            ["start", "end", "log_odds", "p_value"],
        ).filter(is_significant)
        offsets = np.searchsorted(rows[is_significant], np.arange(len(texts) + 1))
        score = _logistic(model.intercept + model.slope * evidence)
        return [
            words.counts,
            evidence,
            score,
            pa.ListArray.from_arrays(offsets, passages),
        ]

    return map_texts(df, score_batch, _SCORE_SCHEMA)


def _get_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems for each stem length."""
    wildcard, separator = pa.array(["*", ""], words.type)
    stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
    return [
        words,
        *[pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems],
    ]


def _build_weighted_examples(
    documents: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return examples with ``text``, ``toxic``, ``weight`` and the holdout flag ``calibrates``.

    Near-duplicates would make their ordinary words look discriminative. They usually share a word
    trigram MinHash, which is used to downweight them and keep them in the same split.
    """
    sampled_labels_df = (
        labels.select(labels["doc_id"].cast("long"), labels["toxic"].cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_df = select_keyed_texts(documents).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = scratch_table(
        labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    signatures_df = scratch_table(
        map_texts(sample_df.drop("toxic"), _compute_minhashes, "least array<long>")
    )
    buckets_df = signatures_df.select("doc_id", explode("least").alias("family"))
    near_duplicates_df = filter_duplicate_key_rows(buckets_df, "family", "doc_id")
    cluster_sizes_df = near_duplicates_df.groupBy("doc_id").agg(
        F.max("size").alias("size")
    )
    weights_df = signatures_df.join(cluster_sizes_df, "doc_id", "left").select(
        "doc_id",
        (1 / coalesce("size", lit(1))).alias("weight"),
        (pmod(F.hash(col("least")[0]), lit(_CALIBRATION_FOLDS)) == 0).alias(
            "calibrates"
        ),
    )
    return sample_df.join(broadcast(scratch_table(weights_df)), "doc_id").drop("doc_id")


def _compute_minhashes(texts: pa.Array) -> list[pa.Array]:
    words = split_terms(texts)
    unique_words, word_ids = words.encoded()
    word_bytes = unique_words.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(unique_words)
    )[word_ids]
    rows, _ = enumerate_runs(words.counts)
    last_words = words.bounds[rows + 1] - 1
    next_indices = [
        np.minimum(np.arange(len(word_ids)) + offset, last_words) for offset in (1, 2)
    ]
    trigram_hashes = hashes + 3 * hashes[next_indices[0]] + 5 * hashes[next_indices[1]]
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.int64)
    has_words = words.counts > 0
    for seed in range(_NUM_MINHASHES):
        permuted = (
            trigram_hashes * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)
        ).view(np.int64)
        signatures[has_words, seed] = np.minimum.reduceat(
            permuted, words.bounds[:-1][has_words]
        )
    return [pa.array(signatures.tolist())]


def _count_forms(examples_df: DataFrame) -> DataFrame:
    """Compute each ``form``'s weighted document frequency in ``toxic`` and ``harmless`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _COUNTING_BATCH_BYTES):
            for is_holdout in (False, True):
                yield from _count_batch(
                    batch.filter(pc.equal(batch["calibrates"], is_holdout))
                )

    schema = "form string, calibrates boolean, toxic double, harmless double"
    grouped = examples_df.mapInArrow(count_partition, schema).groupBy(
        "form", "calibrates"
    )
    return grouped.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )


def _count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if not len(batch):
        return
    words = split_terms(batch["text"])
    unique_words, word_ids = words.encoded()
    word_rows, _ = enumerate_runs(words.counts)
    weights = batch["weight"].to_numpy()
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    weights_by_class = weights * is_toxic, weights * ~is_toxic
    for forms in map(pc.dictionary_encode, _get_word_forms(unique_words)):
        n_forms = len(forms.dictionary)
        pairs = np.sort(word_rows << 32 | forms.indices.to_numpy()[word_ids])
        rows, form_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        totals = [
            np.bincount(form_ids, weight[rows], n_forms) for weight in weights_by_class
        ]
        names = forms.dictionary.cast(pa.string())
        is_holdout = pa.repeat(batch["calibrates"][0], n_forms)
        yield pa.record_batch(
            [names, is_holdout, *np.array(totals, float)],
            ["form", "calibrates", "toxic", "harmless"],
        )


def _learn_lexicon(counts_df: DataFrame) -> Lexicon:
    """Fit a lexicon. The prior uses equal class rates, so rare forms stay near zero log-odds."""
    total_toxic, total_harmless = counts_df.agg(
        F.sum("toxic"), F.sum("harmless")
    ).first()
    if not total_toxic or not total_harmless:
        return Lexicon(pa.array([], pa.large_string()), np.empty(0), -1.0)
    toxic_share = total_toxic / (total_toxic + total_harmless)
    toxic = col("toxic")
    harmless = col("harmless")
    log_odds = log(
        (toxic / toxic_share + _PRIOR_COUNT)
        / (harmless / (1 - toxic_share) + _PRIOR_COUNT)
    )
    likelihood_ratio = sum(
        when(count > 0, count * log(count / (toxic + harmless) / expected)).otherwise(0)
        for count, expected in [(toxic, toxic_share), (harmless, 1 - toxic_share)]
    )
    selected_forms = (
        counts_df.groupBy("form")
        .agg(F.sum(toxic).alias("toxic"), F.sum(harmless).alias("harmless"))
        .filter(toxic >= _MIN_SHARE * total_toxic)
        .filter(
            (log_odds >= _MIN_LOG_ODDS)
            & (likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .withColumn("log_odds", F.round(log_odds, 6))
        .toArrow()
    )
    other_toxic = (total_toxic - selected_forms["toxic"].to_numpy().sum()) / toxic_share
    other_harmless = (total_harmless - selected_forms["harmless"].to_numpy().sum()) / (
        1 - toxic_share
    )
    neutral = np.log((other_toxic + _PRIOR_COUNT) / (other_harmless + _PRIOR_COUNT))
    forms = selected_forms["form"].combine_chunks().cast(pa.large_string())
    return Lexicon(
        forms, selected_forms["log_odds"].to_numpy(), min(round(float(neutral), 6), 0.0)
    )


def _fit_extreme_value_distribution(
    harmless_df: DataFrame, lexicon: Lexicon
) -> ExtremeValueLaw:
    def compute_segment_stats(texts: pa.Array) -> list[np.ndarray]:
        words = split_terms(texts)
        rows, _, _, scores = lexicon.segments(words)
        totals = np.bincount(rows, scores, len(texts)).astype(float)
        return [words.counts, np.bincount(rows, minlength=len(texts)), totals]

    stats_df = map_texts(
        harmless_df,
        compute_segment_stats,
        "n_words long, n_segments long, total_score double",
    )
    sums = [F.sum(col("weight") * col(name)) for name in stats_df.columns[-3:]]
    return ExtremeValueLaw.fit(*[total or 0.0 for total in stats_df.agg(*sums).first()])


def _fit_calibration(outcomes: np.ndarray, prior: ToxicityModel) -> tuple[float, float]:
    """Fit a logistic regression of label on evidence, regularized toward ``prior``'s parameters.

    With only two parameters a grid search is feasible, and it cannot diverge on separable data.
    """
    evidence, is_toxic, weights = outcomes.T
    signs = 1 - 2 * is_toxic

    def compute_loss(intercept: float, slope: float) -> float:
        loss = weights @ np.logaddexp(0, signs * (intercept + slope * evidence))
        return (
            loss
            + ((intercept - prior.intercept) ** 2 + np.log(slope / prior.slope) ** 2)
            / 8
        )

    grid = itertools.product(np.linspace(-16, -0.25, 64), np.geomspace(1 / 64, 4, 33))
    return tuple(map(float, min(grid, key=lambda params: compute_loss(*params))))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
