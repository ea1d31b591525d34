"""Preparing readings for detection as a pipeline stage that can be saved."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from voltsift.operators import cleaning


class UsableReadings(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """From stored readings to those that can be scored: ID, meter_id, ts and features.

    Left out are readings without a valid time, with a missing measurement, or whose measurements add up to zero.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return cleaning.usable_readings(dataset)
