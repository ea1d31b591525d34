"""Column names, types and display labels of the readings data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measurement channels of a reading, in table order.
CHANNELS = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

# Display labels of the channels, as shown on charts.
CHANNEL_LABELS = {
    "global_active_power": "glp",
    "global_reactive_power": "grp",
    "voltage": "voltage",
    "global_intensity": "intensity",
    "sub_metering_1": "kitchen",
    "sub_metering_2": "laundry",
    "sub_metering_3": "AC",
}

# Storage type of each measurement in the typed readings table.
CHANNEL_TYPES = {
    "global_active_power": T.DecimalType(10, 4),
    "global_reactive_power": T.DecimalType(10, 4),
    "voltage": T.DecimalType(10, 3),
    "global_intensity": T.DecimalType(10, 3),
    "sub_metering_1": T.DoubleType(),
    "sub_metering_2": T.DoubleType(),
    "sub_metering_3": T.DecimalType(10, 3),
}

# Header of an uploaded readings CSV file: nine positional fields.
CSV_FIELDS = ("Date", "Time") + CHANNELS

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
    ]
    + [T.StructField(c, CHANNEL_TYPES[c]) for c in CHANNELS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

READING_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)
