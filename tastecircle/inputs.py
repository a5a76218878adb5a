"""The landed tables of one data folder and the derived frames most jobs start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastecircle.operators import holdout as H
from tastecircle.operators import ratings as R
from tastecircle.operators.numbered_ids import Numbered, numbered
from tastecircle.session import keep
from tastecircle.sources import tables, user_dump

__all__ = ["Inputs", "keep"]


class Inputs:
    """The landed tables of one data folder and the frames most jobs start from.

    The derived frames every job joins against several times (current
    records, ratings, and per-user stats with holdouts) are written once to the
    shared checkpoint folder when first used. Without that, each use
    in a plan would scan and reduce the whole review table again; with it,
    a lost executor also recomputes from the written tables, not from the
    raw input.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize

    @classmethod
    def from_frames(cls, spark: SparkSession, user_lines: DataFrame, reviews: DataFrame,
                    requests: DataFrame | None = None, materialize: bool = True) -> "Inputs":
        """Inputs over given frames, e.g. read from raw dump files (see sources.raw_files)."""
        inputs = cls(spark, None, materialize)
        inputs.__dict__["user_lines"] = user_lines
        inputs.__dict__["reviews"] = reviews
        if requests is not None:
            inputs.__dict__["requests"] = requests
        return inputs

    def by_number(self) -> tuple["Inputs", Numbered]:
        """The derived frames with numbers for ids, for jobs that compare users, and what gives results their ids back."""
        n = numbered(self.records, self.ratings)
        inputs = Inputs(self.spark, None, self.materialize)
        inputs.__dict__.update(records=n.records, ratings=n.ratings, stats=self._keep(n.with_numbers(self.stats)),
                               holdout=self._keep(n.with_numbers(self.holdout)))
        return inputs, n

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        return keep(df)

    @cached_property
    def user_lines(self) -> DataFrame:
        return tables.user_lines(self.spark, self.data_dir)

    @cached_property
    def reviews(self) -> DataFrame:
        return tables.reviews(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.target_requests(self.spark, self.data_dir)

    @cached_property
    def parsed(self) -> DataFrame:
        return user_dump.parse_lines(self.user_lines)

    @cached_property
    def records(self) -> DataFrame:
        return self._keep(user_dump.current_records(self.parsed))

    @cached_property
    def ratings(self) -> DataFrame:
        return self._keep(R.dedupe_ratings(self.reviews, self.records))

    @cached_property
    def profiles(self) -> DataFrame:
        """Per rater: stats and seeded holdout candidate, from one grouped pass."""
        return self._keep(H.user_profiles(self.ratings))

    @cached_property
    def stats(self) -> DataFrame:
        return self.profiles.select("user_id", "total", "n", "mean")

    @cached_property
    def holdout(self) -> DataFrame:
        return self.profiles.where(F.col("n") >= 2).select(
            "user_id", F.col("hidden_business_id").alias("business_id"),
            F.col("hidden_stars").alias("actual"), F.col("n").alias("n_ratings"))
