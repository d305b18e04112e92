"""Predict the toxicity severity of a text with ordinal regression on its term frequencies.

Terms are lowercased words and their stems. Counts are log-scaled but not length-normalized, and
term weights are non-negative, so surrounding an insult with benign text does not mask it. An
additional log-length feature accounts for terms that occur in long texts by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.columns import sanitize_text
from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.ordinal_regression import CumulativeLink, SparseRows
from claimloom.llm.tasks import (
    Batches,
    apply_arrow_udf,
    list_array,
    map_batches,
    slice_by_size,
)
from claimloom.sources.scratch import materialize

# Word prefixes serve as stems, so rare forms of a word share statistics with its common forms.
_STEM_LENGTHS = (5, 7)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"

# The length feature is near 0 for texts with far fewer terms than this.
_TYPICAL_TERM_COUNT = 1000


class _TermOccurrences(NamedTuple):
    """Distinct ``terms``, and each occurrence's text index (``texts``) and term index (``places``)."""

    terms: pa.Array
    texts: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The ``grades`` seen in training (ascending), the selected ``terms`` and the fitted model."""

    grades: np.ndarray
    terms: pa.Array
    link: CumulativeLink

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_column: str = "toxic",
        *,
        sample_rows: int = 20_000,
        max_terms: int = 4096,
        min_g_statistic: float = 10.8,
        lasso: float = 0.1,
        ridge: float = 0.05,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> ToxicityModel:
        """Train on at most ``sample_rows`` documents, graded 0 (non-toxic), 1, 2 and so on.

        Two grades are sufficient, and negative grades are ignored. Spark counts every term in the
        sample. The features are the top ``max_terms`` terms associated with toxic texts that have
        a G statistic of at least ``min_g_statistic``. If the sample has only one grade, the model
        always predicts it; if the sample is empty, it predicts 0.
        """
        valid_labels = labels.filter(F.col(grade_column).cast("int") >= 0)
        sample = materialize(
            sample_labelled_docs(
                docs, valid_labels, grade_column, sample_rows, id_column, text_column
            )
        )
        terms = _select_predictive_terms(sample, max_terms, min_g_statistic)

        def vectorize(texts: pa.Array) -> pa.Array:
            matrix = _build_features(texts, terms)
            by_row = np.argsort(matrix.rows, kind="stable")
            entries = pa.StructArray.from_arrays(
                [matrix.columns[by_row], matrix.values[by_row]], ["column", "value"]
            )
            return list_array(
                entries, matrix.rows[by_row].searchsorted(np.arange(len(texts) + 1))
            )

        entries = apply_arrow_udf(
            vectorize, "text", "array<struct<column: bigint, value: double>>"
        )
        _, targets, vectors = (
            sample.withColumn("text", entries).toArrow().sort_by("id").columns
        )
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(vectors).flatten()
        )
        rows = pc.list_parent_indices(vectors).to_numpy()
        features = SparseRows((len(targets), len(terms) + 1), rows, columns, values)
        grades, ranks = np.unique(targets.to_numpy(), return_inverse=True)
        link = CumulativeLink.fit(
            features, ranks, np.append(np.full(len(terms), lasso), 0), ridge
        )
        return cls(grades if len(grades) else np.zeros(1, np.int32), terms, link)

    def assess(self, text: Column | str = "text") -> Column:
        """Score a whole text as a struct of expected ``severity``, median ``grade`` and ``p_toxic``.

        ``p_toxic`` is the probability of any grade above 0. A null or empty text has no terms and
        is scored as it would have been in training.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            exceedance = self.link.exceedance(_build_features(texts, self.terms))
            probabilities = -np.diff(exceedance, axis=1, prepend=1, append=0)
            fields = {
                "severity": (probabilities * self.grades).sum(axis=1),
                "grade": self.grades[(exceedance >= 0.5).sum(axis=1)],
                "p_toxic": probabilities[:, self.grades > 0].sum(axis=1),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return_type = "struct<severity: double, grade: int, p_toxic: double>"
        return apply_arrow_udf(score_batch, sanitize_text(text), return_type)

    def keep_harmless(
        self, docs: DataFrame, text: str = "text", max_grade: int = 0
    ) -> DataFrame:
        """Return the rows graded at most ``max_grade`` unchanged, including duplicates."""
        return docs.filter(self.assess(text)["grade"] <= max_grade)


def _select_predictive_terms(
    sample: DataFrame, max_terms: int, min_g_statistic: float
) -> pa.Array:
    """Select terms whose texts have a toxic rate significantly above the base rate (G-test)."""
    base_rate = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return pa.array([], pa.string())
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")

    def g_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    g_statistic = g_component(n_toxic, n_texts * base_rate) + g_component(
        n_texts - n_toxic, n_texts * (1 - base_rate)
    )
    top_terms = (
        map_batches(sample, _count_terms, "term string, texts bigint, toxic bigint")
        .groupBy("term")
        .agg(F.when(n_toxic > n_texts * base_rate, g_statistic).alias("evidence"))
        .filter(F.col("evidence") >= min_g_statistic)
        .orderBy(F.desc("evidence"), "term")
        .take(max_terms)
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's total and toxic document frequency, per slice of texts."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            (terms, text_indices, term_indices), _ = _compute_term_frequencies(
                _extract_terms(batch["text"][row_slice])
            )
            is_toxic = batch["label"][row_slice].to_numpy()[text_indices] > 0
            counts = [
                np.bincount(indices, minlength=len(terms))
                for indices in (term_indices, term_indices[is_toxic])
            ]
            yield pa.record_batch([terms, *counts], names=["term", "texts", "toxic"])


def _build_features(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Build log-scaled counts of vocabulary terms per text, with log length in the last column."""
    terms, text_indices, term_indices = _extract_terms(texts)
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_indices]
    hits = np.flatnonzero(columns >= 0)
    (_, rows, columns), counts = _compute_term_frequencies(
        _TermOccurrences(vocabulary, text_indices[hits], columns[hits])
    )
    log_lengths = np.log1p(
        np.bincount(text_indices, minlength=len(texts)) / _TYPICAL_TERM_COUNT
    )
    return SparseRows(
        (len(texts), len(vocabulary) + 1),
        np.append(rows, np.arange(len(texts))),
        np.append(columns, np.full(len(texts), len(vocabulary))),
        np.append(np.log2(1 + counts), log_lengths),
    )


def _extract_terms(texts: pa.Array) -> _TermOccurrences:
    """Extract words and stems. Slow Unicode steps run once per distinct whitespace-split token."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(dict_encoded.dictionary), _NON_WORD_PATTERN, " "
    )
    words_by_token = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    words = words_by_token.flatten()
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), str(length), "/"
        )
        for length in _STEM_LENGTHS
    ]
    terms = pa.concat_arrays([words, *stems]).dictionary_encode()
    terms_per_word = 1 + len(stems)

    term_indices = terms.indices.to_numpy().reshape(terms_per_word, -1).T.reshape(-1)
    terms_by_token = list_array(
        term_indices, terms_per_word * words_by_token.offsets.to_numpy()
    )
    occurrences = terms_by_token.take(dict_encoded.indices)
    terms_per_text = np.diff(occurrences.offsets.to_numpy()[tokens.offsets.to_numpy()])
    text_indices = np.repeat(np.arange(len(texts)), terms_per_text)
    return _TermOccurrences(
        terms.dictionary, text_indices, occurrences.flatten().to_numpy()
    )


def _compute_term_frequencies(
    occurrences: _TermOccurrences,
) -> tuple[_TermOccurrences, np.ndarray]:
    """Return the distinct (text, term) pairs and their counts."""
    stride = max(len(occurrences.terms), 1)
    pairs, counts = np.unique(
        occurrences.texts * stride + occurrences.places, return_counts=True
    )
    return _TermOccurrences(occurrences.terms, *np.divmod(pairs, stride)), counts
