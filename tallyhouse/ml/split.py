"""Split the training data by time, so that a model is always tested on later cutoffs than it was trained on."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from tallyhouse.features.cutoffs import CUTOFF_COLUMN
from tallyhouse.features.labels import LABEL_COLUMN
from tallyhouse.operators.frames import create_small_df

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_SUMMARY_COLUMNS = (
    "split string, row_count bigint, customers bigint, cutoff_count int, cutoffs string, "
    "positive_rows bigint, negative_rows bigint, positive_rate double"
)


class UnusableDatasetError(ValueError):
    """Raised when the training data is insufficient for the requested step."""


class CutoffSize(NamedTuple):
    cutoff: date
    rows: int
    positives: int


@dataclass(frozen=True)
class Period:
    """Consecutive cutoffs of a dataset, with their row counts. The last two are held out; the rest are for training."""

    sizes: tuple[CutoffSize, ...]

    @classmethod
    def of(cls, dataset: DataFrame) -> Self:
        """Build a period from all cutoffs in the dataset. Collects one row per month to the driver."""
        sizes = (
            dataset.groupBy(CUTOFF_COLUMN)
            .agg(count("*"), F.sum(LABEL_COLUMN))
            .collect()
        )
        return cls(tuple(sorted(CutoffSize(*size) for size in sizes)))

    def __getitem__(self, index: slice) -> Self:
        return type(self)(self.sizes[index])

    def __len__(self) -> int:
        return len(self.sizes)

    @property
    def cutoffs(self) -> list[date]:
        return [size.cutoff for size in self.sizes]

    @property
    def rows(self) -> int:
        return sum(size.rows for size in self.sizes)

    @property
    def positives(self) -> int:
        return sum(size.positives for size in self.sizes)

    @property
    def negatives(self) -> int:
        return self.rows - self.positives

    @property
    def positive_rate(self) -> float:
        return self.positives / self.rows if self.rows else 0.0

    @property
    def has_both_classes(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def train(self) -> Self:
        return self[:-2]

    @property
    def held_out(self) -> Self:
        return self[-2:]

    @property
    def splits(self) -> dict[str, Self]:
        return {TRAIN: self.train, VALIDATION: self[-2:-1], TEST: self[-1:]}

    def rows_of(self, dataset: DataFrame) -> DataFrame:
        """Filter the dataset to the cutoffs in this period."""
        return dataset.filter(
            col(CUTOFF_COLUMN).between(self.cutoffs[0], self.cutoffs[-1])
            if self
            else lit(False)
        )

    def with_split(self, dataset: DataFrame) -> DataFrame:
        """Add the `split` column. A customer can be in all three splits, at different cutoffs."""
        is_test, is_validation = (
            col(CUTOFF_COLUMN).isin(self.splits[name].cutoffs)
            for name in (TEST, VALIDATION)
        )
        return dataset.withColumn(
            "split",
            when(is_test, TEST).when(is_validation, VALIDATION).otherwise(TRAIN),
        )

    def require_train_rows(self) -> Self:
        if not self:
            raise UnusableDatasetError(
                "The training dataset is empty; it needs at least half a year of orders."
            )
        if not self.train:
            raise UnusableDatasetError(
                f"A temporal split needs three cutoffs with rows, but there are {len(self)}."
            )
        return self

    def require_trainable(self) -> Self:
        if not self.require_train_rows().train.has_both_classes:
            raise UnusableDatasetError(
                "The train rows hold only one class, so there is nothing to learn."
            )
        return self


def summarize(dataset: DataFrame, period: Period) -> DataFrame:
    """Return the row count, customer count, cutoffs and class balance per split and overall (as split `all`)."""
    split_flags = (bool_or(col("split") == name).alias(name) for name in period.splits)
    customer_splits = (
        period.with_split(dataset).groupBy("customer_id").agg(*split_flags)
    )
    customer_counts = customer_splits.agg(
        count("*"), *map(count_if, period.splits)
    ).first()

    def build_row(name: str, split: Period, customer_count: int) -> tuple:
        cutoffs = ",".join(map(date.isoformat, split.cutoffs))
        return (
            name,
            split.rows,
            customer_count,
            len(split),
            cutoffs,
            split.positives,
            split.negatives,
            split.positive_rate,
        )

    splits = {"all": period} | period.splits
    return create_small_df(
        dataset.sparkSession,
        map(build_row, splits, splits.values(), customer_counts),
        _SUMMARY_COLUMNS,
    )
