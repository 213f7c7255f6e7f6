"""Preprocessing state derived from the training rows before the model is fitted."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbline.operators import features
from kerbline.operators.features import SEED, FillValues
from kerbline.operators.oversampling import MinorityClass, generate_synthetic_samples
from kerbline.schema import FEATURES, NUMERIC_FEATURES, existing_columns
from kerbline.sources.scratch import materialize, spill_with_totals


class MissingClassError(ValueError):
    """Raised when the training rows do not contain both closures and non-closures."""


class TrainingData:
    """Class counts, fill values, vocabulary and synthetic samples for the output of ``features.build_training_rows``.

    Derived values are computed lazily and cached for reuse across fits.
    """

    def __init__(self, rows: DataFrame, seed: int = SEED) -> None:
        if not existing_columns(rows, FEATURES):
            raise ValueError(
                f"Training needs at least one of these columns: {', '.join(FEATURES)}."
            )
        self._rows, counts = spill_with_totals(
            rows, negatives="count_if(label = 0)", positives="count_if(label = 1)"
        )
        self._seed = seed
        self.negatives: int = counts["negatives"]
        self.positives: int = counts["positives"]

    def require_both_classes(self) -> None:
        """Raise ``MissingClassError`` unless both classes are present."""
        if not self.negatives or not self.positives:
            class_summary = (
                f"{self.positives} closures and {self.negatives} other events"
            )
            raise MissingClassError(
                f"Training needs events of both classes, but found {class_summary}."
            )

    @property
    def positive_weight(self) -> float:
        """The ratio of non-closures to closures, before oversampling."""
        return self.negatives / self.positives

    @cached_property
    def _categories(self) -> DataFrame:
        return materialize(features.count_categories(self._rows))

    @cached_property
    def fills(self) -> FillValues:
        """The imputation value for each feature."""
        return features.fill_values(self._rows, self._categories)

    @cached_property
    def filled(self) -> DataFrame:
        """The training rows with missing values imputed."""
        return features.impute(self._rows, self.fills)

    def stratified_sample(self, max_rows: int) -> tuple[DataFrame, int, int]:
        """Return a stratified sample of at most ``max_rows`` imputed rows, with its negative and positive counts."""
        total = self.negatives + self.positives
        if total <= max_rows:
            return self.filled, self.negatives, self.positives
        positives = min(max(1, round(max_rows * self.positives / total)), max_rows - 1)
        sort_keys = [expr(f"xxhash64({self._seed}L, 'fit', row_key)"), *self.fills]
        negative_rows, positive_rows = (
            self.filled.filter(f"label = {label}").orderBy(*sort_keys).limit(count)
            for label, count in enumerate([max_rows - positives, positives])
        )
        return (
            materialize(negative_rows.union(positive_rows)),
            max_rows - positives,
            positives,
        )

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary of encoded features."""
        return features.vocabulary(
            self._categories, existing_columns(self._rows, NUMERIC_FEATURES)
        )

    @cached_property
    def minority(self) -> MinorityClass:
        """The minority class."""
        return MinorityClass.of(self.filled, self.negatives, self.positives)

    @cached_property
    def samples(self) -> DataFrame:
        """The SMOTE samples that balance the classes, with base and neighbour categories as vocabulary indexes."""
        return generate_synthetic_samples(
            self.minority.indexed(self.vocabulary), self._seed
        )
