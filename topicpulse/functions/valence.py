"""Rules for computing sentiment scores from lexicon entries and classifying their polarity.

Based on Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014). The capitalization and punctuation rules do not apply because
cleaning removes both before scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lexicon entry types.
WORD = "word"
MODIFIER = "modifier"
NEGATOR = "negator"

POLARITIES = (-1, 0, 1)

# Common English negators in cleaned form, for use when no lexicon is available.
ENGLISH_NEGATORS = (
    "not no never nor neither without hardly "
    "cannot cant wont isnt arent wasnt werent dont doesnt didnt"
).split()


@dataclass(frozen=True)
class ValenceRules:
    """Rules that adjust a sentiment word's valence for context. Defaults follow the VADER paper."""

    # Weights for a modifier one, two and three tokens before the word.
    modifier_weights: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    normalization: float = 15.0

    def values(self, entries: Column, contrast_position: Column) -> Column:
        """Return the context-adjusted valence of each sentiment word, and null for other tokens.

        `entries` holds each token's `(kind, valence)` or null. `contrast_position` is the 1-based
        position of the first contrast word, or 0 if there is none.
        """
        weights = F.lit(list(self.modifier_weights))
        distances = F.sequence(F.lit(1), F.size(weights))

        def score_token(entry: Column, index: Column) -> Column:
            def apply_context(valence: Column, distance: Column) -> Column:
                preceding = F.get(entries, index - distance)
                boost = (
                    F.signum(valence)
                    * preceding.valence
                    * F.element_at(weights, distance)
                )
                return (
                    F.when(preceding.isNull(), valence)
                    .when(preceding.kind == MODIFIER, valence + boost)
                    .when(preceding.kind == NEGATOR, valence * self.negation_factor)
                    .otherwise(valence)
                )

            valence = F.aggregate(distances, entry.valence, apply_context)
            is_word = entry.isNotNull() & (entry.kind == WORD)
            return F.when(
                is_word, valence * self._emphasis(index + 1, contrast_position)
            )

        return F.transform(entries, score_token)

    def compound(self, valences: Column) -> Column:
        """Sum `valences`, normalize to [-1, 1] and round to four decimal places."""
        return F.aggregate(
            valences,
            F.lit(0.0),
            lambda total, valence: F.coalesce(valence + total, total),
            lambda total: F.round(
                total / F.sqrt(total * total + self.normalization), 4
            ),
        )

    def _emphasis(self, position: Column, contrast_position: Column) -> Column:
        return (
            F.when((contrast_position == 0) | (position == contrast_position), 1.0)
            .when(position < contrast_position, self.before_contrast)
            .otherwise(self.after_contrast)
        )


@dataclass(frozen=True)
class Thresholds:
    """Exclusive score thresholds for classifying a post as positive or negative."""

    upper: float = 0.2
    lower: float = -0.1

    def polarity(self, compound: Column) -> Column:
        """Classify a compound score using these thresholds."""
        return polarity(compound, self.upper, self.lower)


def polarity(compound: Column, upper: Column | float, lower: Column | float) -> Column:
    """Return 1 for a score above `upper`, -1 for a score below `lower`, and 0 otherwise."""
    return F.when(compound > upper, 1).when(compound < lower, -1).otherwise(0)
