"""Train a toxicity lexicon from labelled documents.

Spark counts words and stems by label and selects those overrepresented in toxic text as candidates.
Their weights are then fitted jointly with an L1-regularized noisy-OR model, so a word that merely
co-occurs with toxic terms gets no weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    log,
    substring,
    when,
)

from countscape.llm import corpus
from countscape.llm.toxicity import (
    ALLOWLIST_PHRASES,
    Lexicon,
    normalize_words,
    length_factor,
)
from countscape.session import checkpoint_with_metrics

STEM_LENGTHS = range(4, 9)
WORD_COUNT_BATCH_SIZE = 500_000
MIN_WEIGHT = 0.01


@dataclass(frozen=True)
class LexiconSettings:
    """Size limits and hyperparameters for lexicon training.

    Training uses at most `max_examples` labelled documents and `max_terms` candidate terms. A term
    must occur in at least `min_support` toxic examples and be at least `min_lift` times as frequent
    there as in clean ones. `penalty` is the L1 strength: the log-likelihood gain required per unit
    of weight.
    """

    max_examples: int = 100_000
    max_terms: int = 20_000
    min_support: int = 3
    min_lift: float = 5.0
    penalty: float = 1.0
    steps: int = 400


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
    settings: LexiconSettings = LexiconSettings(),
) -> Lexicon:
    """Fit a lexicon to `labels` (doc_id, toxic), where toxic is 0 or 1.

    Labels with nulls or no matching document are ignored. A document with multiple labels is toxic
    if any of them is. With no toxic examples, the lexicon is empty and scores every text as 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample, n_toxic, n_clean = checkpoint_with_metrics(
        corpus.bounded_sample(valid_labels, "doc_id", settings.max_examples),
        count_if("toxic"),
        count_if(~col("toxic")),
    )
    texts = documents.select("doc_id", corpus.to_utf8_bytes().alias("text"))
    examples = texts.join(broadcast(sample), "doc_id").select("text", "toxic")
    terms = (
        _select_candidate_terms(examples, n_toxic, n_clean, settings) if n_toxic else []
    )
    if not terms:
        return Lexicon({}, allowlist)
    weights = _fit_weights(_match_examples(examples, terms, allowlist), terms, settings)
    term_weights = zip(terms, weights.round(6).tolist())
    return Lexicon(
        {term: weight for term, weight in term_weights if weight >= MIN_WEIGHT},
        allowlist,
    )


def _select_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, settings: LexiconSettings
) -> list[str]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for toxic, counter in counts.items():
                if counter:
                    columns = [
                        list(counter),
                        [toxic] * len(counter),
                        list(counter.values()),
                    ]
                    yield pa.record_batch(columns, names=["word", "toxic", "n"])
                    counter.clear()

        for chunk in corpus.chunks(batches, "text"):
            for text, toxic in zip(*chunk.to_pydict().values()):
                counts[toxic].update(set(normalize_words(corpus.decoded(text))))
            if sum(map(len, counts.values())) > WORD_COUNT_BATCH_SIZE:
                yield from flush()
        yield from flush()

    def sum_counts_if(condition: str) -> Column:
        return F.sum(when(expr(condition), col("n")).otherwise(0))

    word_counts = (
        examples.mapInArrow(count_words, "word string, toxic boolean, n bigint")
        .groupBy("word")
        .agg(
            sum_counts_if("toxic").alias("toxic"),
            sum_counts_if("NOT toxic").alias("clean"),
        )
    )
    stems = [
        when(F.length("word") > length, concat(substring("word", 1, length), lit("+")))
        for length in STEM_LENGTHS
    ]
    term_counts = (
        word_counts.select(
            explode(array("word", *stems)).alias("term"), "toxic", "clean"
        )
        .dropna()
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    lift = col("toxic") / n_toxic * (n_clean + 1) / (col("clean") + 0.5)
    candidates = term_counts.filter(
        (col("toxic") >= settings.min_support) & (lift >= settings.min_lift)
    )
    top_terms = candidates.orderBy((col("toxic") * log(lift)).desc(), "term").limit(
        settings.max_terms
    )
    return [row.term for row in top_terms.collect()]


def _match_examples(
    examples: DataFrame, terms: list[str], allowlist: Sequence[str]
) -> pa.Table:
    """Return each example's label and `hits`, a list of (term index, length-normalized count)."""
    lexicon = Lexicon(dict.fromkeys(terms, 1.0), allowlist)
    term_to_index = {term: index for index, term in enumerate(terms)}

    def match_terms(text: bytes) -> list[tuple[int, float]]:
        words = lexicon.fold(corpus.decoded(text))
        factor = length_factor(len(words))
        return [
            (term_to_index[term], count / factor)
            for term, count in lexicon.hits(words).items()
        ]

    hits_schema = "array<struct<term int, amount float>>"
    hits = corpus.map_texts(
        lambda texts: list(map(match_terms, texts)), hits_schema, col("text")
    )
    return examples.select("toxic", hits.alias("hits")).toArrow()


def _fit_weights(
    examples: pa.Table, terms: list[str], settings: LexiconSettings
) -> np.ndarray:
    """Maximize the penalized likelihood of P(toxic) = 1 - exp(-(bias + weights . hits)).

    The objective is concave. Each step multiplies a weight by a damped ratio of its gain on toxic
    examples to its cost on clean ones. This multiplicative update keeps the weight positive.
    """
    toxic = examples["toxic"].to_numpy()
    hits = examples["hits"].combine_chunks()
    example_ids = pc.list_parent_indices(hits).to_numpy()
    term_ids, values = (field.to_numpy() for field in hits.flatten().flatten())
    toxic_mask = toxic[example_ids]

    # Penalize stems more than whole words, since they also match words unseen in training.
    penalty = settings.penalty * np.where(
        [term.endswith("+") for term in terms], 1.5, 1
    )
    cost = penalty + np.bincount(term_ids[~toxic_mask], values[~toxic_mask], len(terms))
    example_ids = example_ids[toxic_mask]
    term_ids = term_ids[toxic_mask]
    values = values[toxic_mask]
    weights = 0.1 * (
        np.bincount(term_ids, minlength=len(terms)) >= settings.min_support
    )
    bias, n_clean = 0.01, np.count_nonzero(~toxic)
    for _ in range(settings.steps):
        scores = bias + np.bincount(example_ids, weights[term_ids] * values, len(toxic))
        gradient = toxic / np.expm1(np.clip(scores, 1e-9, 50))
        weights *= _damp_ratio(
            np.bincount(term_ids, gradient[example_ids] * values, len(terms)) / cost
        )
        bias *= _damp_ratio(gradient.sum() / (n_clean + 1))
    return weights


def _damp_ratio(ratio: np.ndarray) -> np.ndarray:
    return np.clip(ratio, 0.05, 20) ** 0.15
