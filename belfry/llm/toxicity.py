"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

The tagger is trained on texts annotated with toxic `spans`. When only document-level labels are
available, `mark_cue_words` derives the spans first. Tagging is a single pass with no shuffle.

A token is a run of letters, digits and combining marks, compared case-insensitively. Offsets are
in code points, and end offsets are exclusive.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from belfry.llm import arrays
from belfry.llm.crf import Crf, fit_crf
from belfry.llm.fitting import fit_logistic, logistic
from belfry.llm.texts import sanitize_text
from belfry.llm.word_tokens import TEMPLATES, WordTokens
from belfry.llm.workers import map_rows, map_values
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize

THRESHOLD = 0.5

# Regularize the word feature far less than the others, since it is the most reliable signal.
_PENALTIES = np.array([0.01 if template == "word" else 1.0 for template in TEMPLATES])
_SCORE_PENALTY = 0.2
_STEM = TEMPLATES.index("stem")
_CHAIN_TOKENS = 16
# Expected fraction of a cue word's occurrences that are in documents labelled toxic.
_CUE_PURITY = 0.95

_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ToxicityTagger:
    """A token-level CRF and the weights that combine its marginals into a document score.

    The score is a logistic model with `score_weights` over an intercept and the document's top
    three marginals, so length alone neither inflates nor dilutes it. With the default uncalibrated
    weights, a single token with a marginal above 0.5 classifies the document as toxic.
    """

    crf: Crf
    score_weights: tuple[float, ...] = (-4.0, 8.0, 4.0, 4.0)


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    chains_per_kind: int = 6000,
) -> ToxicityTagger:
    """Sample labelled documents, annotate cue words, fit a tagger and calibrate its scores."""
    annotated = materialize(
        mark_cue_words(sample_labelled(docs, labels, max_per_class)), "marked"
    )
    return calibrate(fit_tagger(annotated, chains_per_kind), annotated)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return `text` and `toxic` for up to `max_per_class` documents per class, sampled by hash.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels are ignored, and conflicting labels
    resolve to toxic. Duplicate `doc_id`s keep the maximum text. `weight` is the inverse sampling
    rate of the row's class.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    toxic_weight, clean_weight = (
        max(1.0, class_counts.get(toxic, 0) / max(max_per_class, 1))
        for toxic in (True, False)
    )
    weight = when(col("toxic"), toxic_weight).otherwise(clean_weight).alias("weight")
    sampled_labels = union_all(
        doc_labels.filter(col("toxic") == toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for toxic in (True, False)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return materialize(sample.select("text", "toxic", weight), "labelled")


def mark_cue_words(labelled: DataFrame) -> DataFrame:
    """Add the `spans` of cue words in toxic texts to rows of `text` and boolean `toxic`.

    A cue is a word or stem significantly associated with toxic texts, after a multiple-comparison
    correction for the number of words that are at least as frequent. All cues are collected, so
    `labelled` should be a bounded sample, such as the output of `sample_labelled`.
    """
    cues = _find_cue_words(labelled)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = WordTokens(texts)
        return tokens.spans(np.isin(tokens.words, cues) | np.isin(tokens.stems, cues))

    toxic_text = when(col("toxic"), sanitize_text()).otherwise("")
    return labelled.withColumn(
        "spans", map_values(labelled.sparkSession, toxic_text, find_cue_spans, _SPANS)
    )


def fit_tagger(annotated: DataFrame, chains_per_kind: int = 6000) -> ToxicityTagger:
    """Train a tagger on `text` and toxic `spans`. A token is toxic if it starts within a span.

    Texts are split into chains of 16 tokens. Up to `chains_per_kind` are sampled by hash from each
    of three kinds: chains with a toxic token, chains with a non-toxic occurrence of a toxic stem,
    and all others. Null spans are treated as empty; a tagger trained without spans predicts none.
    """
    training_df = annotated.select(
        sanitize_text().alias("text"), col("spans").cast(_SPANS)
    )

    def sample_chains(kind: str, toxic_stems: np.ndarray) -> pa.Table:
        def split_into_chains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chain_batches = (
                _build_chains(batch["text"], batch["spans"], toxic_stems)
                for batch in batches
            )
            return (
                chains.filter(pc.equal(chains["kind"], kind))
                for chains in chain_batches
            )

        schema = "kind string, ticket long, tags array<boolean>, features array<long>"
        sorted_chains = map_rows(training_df, split_into_chains, schema).orderBy(
            "ticket", "features", "tags"
        )
        return sorted_chains.limit(chains_per_kind).toArrow()

    toxic_chains = sample_chains("toxic", np.zeros(0, np.uint64))
    features, tags, _ = _chains_to_arrays(toxic_chains)
    clean_chains = (
        sample_chains(kind, np.unique(features[_STEM, tags]))
        for kind in ("harmless use", "plain")
    )
    return ToxicityTagger(
        fit_crf(
            *_chains_to_arrays(pa.concat_tables([toxic_chains, *clean_chains])),
            _PENALTIES,
        )
    )


def calibrate(tagger: ToxicityTagger, labelled: DataFrame) -> ToxicityTagger:
    """Fit the score weights on a bounded sample of `text` and `toxic`, e.g. from `sample_labelled`.

    If present, `weight` is used as the sample weight, so that scores reflect the prevalence of
    toxic documents in the full label set rather than in the sample.
    """
    inputs = _toxicity_column(labelled, tagger).inputs.alias("inputs")
    weight = col("weight") if "weight" in labelled.columns else lit(1.0).alias("weight")
    sample = labelled.dropna(subset="toxic").select("toxic", weight, inputs).toArrow()
    prior = np.array(tagger.score_weights)
    inputs = pc.list_flatten(sample["inputs"]).to_numpy().reshape(-1, len(prior))
    labels = sample["toxic"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    score_weights = fit_logistic(inputs, labels, sample_weights, prior, _SCORE_PENALTY)
    return replace(tagger, score_weights=tuple(score_weights.tolist()))


def score_toxicity(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Add a `toxicity` struct of `score`, `toxic_tokens` and `spans`, computed on the full text.

    `score` ranges from 0 to 1. `toxic_tokens` is the sum of the marginals, and `spans` are the runs
    of tokens whose marginal is at least `THRESHOLD`. Null texts and texts without tokens score 0.
    All rows are preserved, including duplicates, and empty input gives empty output. Other columns
    pass through, except that an existing `toxicity` column is overwritten.
    """
    return docs.withColumn(
        "toxicity", _toxicity_column(docs, tagger).dropFields("inputs")
    )


def drop_toxic(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Filter to rows whose text scores below `THRESHOLD`. Null and empty texts are kept."""
    return docs.filter(_toxicity_column(docs, tagger).score < THRESHOLD)


def _toxicity_column(docs: DataFrame, tagger: ToxicityTagger) -> Column:
    broadcast_crf = docs.sparkSession.sparkContext.broadcast(tagger.crf)
    weights = np.array(tagger.score_weights)

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens = WordTokens(texts)
        marginals = broadcast_crf.value.marginals(tokens.features(), tokens.offsets)
        inputs = np.zeros((len(texts), len(weights)))
        for doc_inputs, (start, end) in zip(
            inputs, itertools.pairwise(tokens.offsets), strict=True
        ):
            top_marginals = np.sort(marginals[start:end])[: -len(weights) : -1]
            doc_inputs[: 1 + len(top_marginals)] = 1, *top_marginals
        scores = logistic(inputs @ weights) * (np.diff(tokens.offsets) > 0)
        fields = {
            "score": scores,
            "toxic_tokens": np.bincount(tokens.owners, marginals, len(texts)).astype(
                float
            ),
            "spans": tokens.spans(marginals >= THRESHOLD),
            "inputs": arrays.list_array(
                np.arange(len(texts) + 1) * len(weights), inputs.ravel()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    result_type = (
        f"score double, toxic_tokens double, spans {_SPANS}, inputs array<double>"
    )
    return map_values(docs.sparkSession, sanitize_text(), score_texts, result_type)


def _find_cue_words(labelled: DataFrame) -> np.ndarray:
    """Return the hashes of the cue words and stems.

    Occurrences of a word with the same two preceding or two following tokens are deduplicated.
    Otherwise every rare word in a heavily duplicated toxic text would look like a cue.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = WordTokens(batch["text"])
            context = [tokens.neighbours(offset) for offset in (-2, -1, 1, 2)]
            occurrences = pa.record_batch(
                {
                    "word": tokens.words.view(np.int64),
                    "toxic": batch["toxic"].take(tokens.owners),
                    "before": arrays.combine_hashes(*context[:2]).astype(np.int32),
                    "after": arrays.combine_hashes(*context[2:]).astype(np.int32),
                }
            )
            yield occurrences
            stems = occurrences.set_column(
                0, "word", pa.array(tokens.stems.view(np.int64))
            )
            yield stems.filter(tokens.stems != tokens.words)

    texts = labelled.select(sanitize_text().alias("text"), "toxic").dropna()
    occurrences = map_rows(
        texts, extract_occurrences, "word long, toxic boolean, before int, after int"
    )
    occurrences = (
        occurrences.groupBy("word", "toxic", "before")
        .agg(F.min("after"))
        .drop("before")
        .distinct()
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            count("*").alias("uses"), count_if("toxic").alias("toxic")
        ),
        "word-uses",
    )
    total, total_toxic = (
        word_counts.agg(F.sum("uses"), F.sum("toxic")).fillna(0).first()
    )
    base_rate = (total_toxic + 1) / (total + 2)

    # An unpartitioned window is safe here: there are fewer than sqrt(2 * total) distinct counts.
    frequency_rank = F.sum("count").over(Window.orderBy(desc("uses")))
    frequency_rank = (
        word_counts.groupBy("uses")
        .count()
        .select("uses", frequency_rank.alias("rivals"))
    )
    toxic_count = col("toxic")
    clean_count = col("uses") - col("toxic")
    log_odds = (
        toxic_count * math.log(_CUE_PURITY / base_rate)
        + clean_count * math.log((1 - _CUE_PURITY) / (1 - base_rate))
        - log("rivals")
    )
    cues = skew_safe_lookup(word_counts, frequency_rank, ["uses"]).filter(
        (log_odds > 0) & (toxic_count > clean_count)
    )
    return cues.select("word").toArrow()["word"].to_numpy().view(np.uint64)


def _build_chains(
    texts: pa.Array, spans: pa.Array, toxic_stems: np.ndarray
) -> pa.RecordBatch:
    """Split texts into tagged token chains, each with a `kind` and a word hash (`ticket`)."""
    tokens = WordTokens(texts)
    features = tokens.features()
    tags = tokens.start_within(spans)
    position_in_text = np.arange(len(tags)) - tokens.offsets[tokens.owners]
    chain_starts = np.flatnonzero(position_in_text % _CHAIN_TOKENS == 0)
    offsets = np.append(chain_starts, len(tags))
    has_toxic_stem = np.isin(features[_STEM], toxic_stems)
    kind_masks = [
        np.logical_or.reduceat(mask, chain_starts) for mask in (tags, has_toxic_stem)
    ]
    return pa.record_batch(
        {
            "kind": pa.array(
                np.select(kind_masks, ["toxic", "harmless use"], "plain"), pa.string()
            ),
            "ticket": arrays.mix64(np.add.reduceat(features[0], chain_starts)).view(
                np.int64
            ),
            "tags": arrays.list_array(offsets, tags),
            "features": arrays.list_array(
                offsets * len(features), features.T.ravel().view(np.int64)
            ),
        }
    )


def _chains_to_arrays(chains: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token features, token tags and chain offsets as NumPy arrays."""
    features = pc.list_flatten(chains["features"]).to_numpy().view(np.uint64)
    return (
        features.reshape(-1, len(TEMPLATES)).T,
        pc.list_flatten(chains["tags"]).to_numpy().astype(bool),
        arrays.counts_to_offsets(pc.list_value_length(chains["tags"]).to_numpy()),
    )
