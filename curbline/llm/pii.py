"""PII detection by weak supervision, using only built-in Spark functions.

1. A single pass over the texts materializes every candidate span with the votes of the three labelers.
2. Spark counts each combination of votes and features across all candidates.
3. Expectation-maximization on those counts estimates each labeler's reliability.
4. A logistic span classifier is trained on the resulting soft labels and scores every candidate.

Candidates stay in an array column on their document's row, so only the counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.documents import select_id_and_text
from curbline.llm.expressions import matches
from curbline.llm.label_model import LabelModel, fit_label_model, fit_logistic, logit
from curbline.llm.pii_labelers import AGAINST, FOR, KINDS, PiiKind
from curbline.scratch import materialize

BASE_KINDS = tuple(kind.name for kind in KINDS if kind.is_base)
LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARACTERS = 48

# The classifier's features and their possible values. Each kind has at most 2,160 combinations.
_FEATURES = {
    **{labeler: range(AGAINST, FOR + 1) for labeler in LABELERS},
    "supported": range(2),
    "length_class": range(5),
    "after_colon": range(2),
    "starts_sentence": range(2),
    "inside_word": range(2),
}

# Initial log-odds offset for a candidate with no positive votes.
_UNSUPPORTED_LOG_ODDS = -8.0


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and one-hot feature weights for each of the ``KINDS``."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def probability(self, candidate: Column) -> Column:
        flat_weights = F.expr(
            f"array({', '.join(f'{weight!r}d' for kind in KINDS for weight in self.weights[kind.name])})"
        )
        *offsets, width = accumulate(map(len, _FEATURES.values()), initial=0)
        terms = [
            flat_weights[
                candidate.kind * width + candidate[name] + (offset - values.start)
            ]
            for offset, (name, values) in zip(offsets, _FEATURES.items())
        ]
        return 1 / (1 + F.exp(-reduce(add, terms)))


def detect_pii(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` of (kind, start, end, is_base, probability).

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
    base spans, reported regardless of probability. Other kinds require a probability of at least
    ``threshold``. Spans are ordered by start, then by kind; spans of different kinds may overlap.

    Null or empty texts have no spans. There is one output row per input row, including those with
    null or duplicate ids, and empty input returns no rows. Other columns are ignored.
    """
    candidates = materialize(label_candidates(docs))
    return classify_candidates(candidates, train_classifier(candidates), threshold)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``: start, kind (an index into ``KINDS``), end and features."""
    hint_cols = {
        hint: f"hint_{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in KINDS))
    }
    with_hints = select_id_and_text(docs).withColumns(
        {name: F.col("text").rlike(hint) for hint, name in hint_cols.items()}
    )
    candidate_arrays = [
        F.when(F.col(hint_cols[kind.hint]), _extract_candidates(kind)).otherwise(
            F.array()
        )
        for kind in KINDS
    ]
    return with_hints.select(
        "doc_id", F.sort_array(F.concat(*candidate_arrays)).alias("candidates")
    )


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """For each kind, fit the label model to all candidates' votes, then train the classifier on its soft labels."""
    count_rows = (
        candidates.select(F.inline("candidates"))
        .groupBy("kind", *_FEATURES)
        .count()
        .collect()
    )
    table = np.array(sorted(count_rows), dtype=np.int64).reshape(-1, len(_FEATURES) + 2)
    classifier = SpanClassifier({}, {})
    for index, kind in enumerate(KINDS):
        _, *feature_values, counts = table[table[:, 0] == index].T
        columns = dict(zip(_FEATURES, feature_values))
        votes = np.column_stack([columns[labeler] for labeler in LABELERS])
        label_model = fit_label_model(votes, counts)
        labels = label_model.posterior(votes) * columns["supported"]
        one_hot = np.column_stack(
            [
                columns[name] == value
                for name, values in _FEATURES.items()
                for value in values
            ]
        )
        classifier.reliabilities[kind.name] = dict(
            zip(LABELERS, label_model.reliabilities.tolist())
        )
        classifier.weights[kind.name] = fit_logistic(
            1.0 * one_hot, labels, counts, _initial_weights(label_model)
        ).tolist()
    return classifier


def classify_candidates(
    candidates: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Score and filter candidates into PII spans. The classifier may have been trained on another corpus."""
    names = F.lit([kind.name for kind in KINDS])
    is_base = F.lit([kind.is_base for kind in KINDS])

    def should_report(candidate: Column) -> Column:
        meets_threshold = classifier.probability(candidate) >= threshold
        return F.when(is_base[candidate.kind], candidate.regex == FOR).otherwise(
            meets_threshold
        )

    def to_span(candidate: Column) -> Column:
        return F.struct(
            names[candidate.kind].alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            is_base[candidate.kind].alias("is_base"),
            classifier.probability(candidate).alias("probability"),
        )

    return candidates.select(
        "doc_id",
        F.transform(F.filter("candidates", should_report), to_span).alias("spans"),
    )


def _initial_weights(label_model: LabelModel) -> np.ndarray:
    """Return initial weights that reproduce the label model. They also act as a prior where examples are scarce."""
    weights = {name: np.zeros(len(values)) for name, values in _FEATURES.items()}
    weights["supported"] = logit(label_model.share) + np.array(
        [_UNSUPPORTED_LOG_ODDS, 0.0]
    )
    for labeler, reliability in zip(LABELERS, label_model.reliabilities):
        weights[labeler] = logit(reliability) * np.array(_FEATURES[labeler])
    return np.concatenate(list(weights.values()))


def _extract_candidates(kind: PiiKind) -> Column:
    def add_votes(match: Column) -> Column:
        votes = [
            kind.regex(match.value),
            kind.gazetteer(match.value),
            kind.context(match.before),
        ]
        return match.withField("votes", F.array(*votes))

    def to_candidate(match: Column) -> Column:
        features = {
            **{labeler: match.votes[index] for index, labeler in enumerate(LABELERS)},
            "supported": F.array_contains(match.votes, FOR),
            "length_class": F.least(
                F.length(match.value) / 8, F.lit(_FEATURES["length_class"][-1])
            ),
            "after_colon": match.before.rlike(r"[:=] *\z"),
            "starts_sentence": match.before.rlike(r"(?:^|[.!?] |\n)\z"),
            "inside_word": match.before.rlike(r"[\p{L}\d]\z")
            | match.after.rlike(r"^[\p{L}\d]"),
        }
        return F.struct(
            match.start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            match.end.alias("end"),
            *[value.cast("int").alias(name) for name, value in features.items()],
        )

    return F.transform(
        F.transform(
            matches(F.col("text"), kind.pattern, _CONTEXT_CHARACTERS), add_votes
        ),
        to_candidate,
    )
