"""Column expressions for measurement checks and row-normalised feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltsift.schema import CHANNELS


def as_double(name: str) -> Column:
    """A measurement as double (decimals convert exactly to the nearest double)."""
    return F.col(name).cast("double")


def present(name: str) -> Column:
    """True when a measurement is neither null nor NaN."""
    c = as_double(name)
    return c.isNotNull() & ~F.isnan(c)


def all_present(channels: Sequence[str] = CHANNELS) -> Column:
    """True when every measurement of the row is present."""
    return reduce(lambda a, b: a & b, [present(c) for c in channels])


def row_sum(channels: Sequence[str] = CHANNELS) -> Column:
    """Signed sum of the measurements, added left to right in channel order."""
    return reduce(lambda a, b: a + b, [as_double(c) for c in channels])


def normalized_features(channels: Sequence[str] = CHANNELS) -> Column:
    """Each measurement divided by the signed sum of its own row, as array<double>.

    The whole array is null when a measurement is missing or the sum is zero,
    so that a row that cannot be scored is easy to skip (an array of nulls would
    not be).
    """
    s = row_sum(channels)
    return F.when(all_present(channels) & (s != F.lit(0.0)), F.array(*[as_double(c) / s for c in channels]))


def raw_features(channels: Sequence[str] = CHANNELS) -> Column:
    """The measurements as array<double>, without normalisation; null if one is missing."""
    return F.when(all_present(channels), F.array(*[as_double(c) for c in channels]))


def as_ml_vector(features) -> Column:
    """An array<double> feature column as a Spark ML dense vector, for MLlib estimators."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(F.col(features) if isinstance(features, str) else features)
