"""Deterministic train, validation and test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.functions.draws import BUCKETS, portable_bucket, uniform_draw

SEED = 42
TRAIN_SHARE = 0.8
FOLDS = 3


class _NestedSplit:
    """An outer train/test split with an inner fit/validation split of the training rows."""

    def _falls_in_share(self, salt: str) -> Column:
        raise NotImplementedError

    def is_train(self) -> Column:
        return self._falls_in_share("outer")

    def is_fit(self) -> Column:
        """Return whether a training row is used to fit candidate models rather than to validate them."""
        return self._falls_in_share("inner")

    def side(self) -> Column:
        return F.when(self.is_train(), "train").otherwise("test")

    def role(self) -> Column:
        return (
            F.when(~self.is_train(), "test")
            .when(self.is_fit(), "fit")
            .otherwise("validation")
        )


@dataclass(frozen=True)
class RandomSplit(_NestedSplit):
    """A seeded split based on a fast hash of the key columns."""

    keys: Sequence[str]
    seed: int = SEED
    train_share: float = TRAIN_SHARE

    def _falls_in_share(self, salt: str) -> Column:
        return uniform_draw(f"{self.seed}:{salt}:", *self.keys) < self.train_share


@dataclass(frozen=True)
class KeyedSplit(_NestedSplit):
    """A split with cross-validation folds, based on an MD5 hash of the key so other systems can reproduce it."""

    key: str
    seed: int = SEED
    train_share: float = TRAIN_SHARE
    folds: int = FOLDS

    def bucket(self, salt: str = "outer") -> Column:
        return portable_bucket(f"{self.seed}:{salt}:", F.col(self.key))

    def fold(self) -> Column:
        return self.bucket("fold") % self.folds

    def _falls_in_share(self, salt: str) -> Column:
        return self.bucket(salt) < round(self.train_share * BUCKETS)


def require_each_key_once(
    expected_df: DataFrame, actual_df: DataFrame, key: str
) -> None:
    """Raise ``ValueError`` unless ``actual_df`` contains each key of ``expected_df`` exactly once, and no others.

    Keys in ``expected_df`` must be unique. Compares row counts and sums of 64-bit key hashes to avoid shuffling rows.
    """

    def compute_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.lit(sign).alias("n"),
            (F.xxhash64(key).cast("decimal(20,0)") * sign).alias("checksum"),
        )

    count_diff, checksum_diff = (
        compute_signed_checksums(actual_df, 1)
        .union(compute_signed_checksums(expected_df, -1))
        .agg(F.sum("n"), F.sum("checksum"))
        .first()
    )
    if count_diff or checksum_diff:
        raise ValueError(
            f"values of {key} were lost, repeated or invented; the row count is off by {count_diff}"
        )
