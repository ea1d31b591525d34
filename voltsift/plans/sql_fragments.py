"""Shared fragments of the SQL that restates what the reading jobs return.

This SQL is plain SQL over the tables registered as views under their
own names; tests run it on an independent engine and compare results with the
Spark jobs. These fragments spell out the row rules once.
"""

# Reading time from day-first Date text and HH:mm:ss Time text; null when either part is invalid.
READING_TS = """CASE WHEN regexp_full_match(trim(Date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       AND regexp_full_match(trim(Time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  THEN TRY_CAST(lpad(split_part(trim(Date), '/', 3), 4, '0') || '-' || lpad(split_part(trim(Date), '/', 2), 2, '0')
       || '-' || lpad(split_part(trim(Date), '/', 1), 2, '0') || ' ' || trim(Time) AS TIMESTAMP) END"""

# The seven measurements as doubles.
CHANNEL_DOUBLES = """CAST(global_active_power AS DOUBLE) AS global_active_power,
  CAST(global_reactive_power AS DOUBLE) AS global_reactive_power, CAST(voltage AS DOUBLE) AS voltage,
  CAST(global_intensity AS DOUBLE) AS global_intensity, CAST(sub_metering_1 AS DOUBLE) AS sub_metering_1,
  CAST(sub_metering_2 AS DOUBLE) AS sub_metering_2, CAST(sub_metering_3 AS DOUBLE) AS sub_metering_3"""

# True when all seven measurements are present (not null, not NaN); applies to doubles.
ALL_PRESENT = " AND ".join(
    f"({c} IS NOT NULL AND NOT isnan({c}))"
    for c in ["global_active_power", "global_reactive_power", "voltage", "global_intensity",
              "sub_metering_1", "sub_metering_2", "sub_metering_3"]
)

# Signed row sum, added left to right in channel order (doubles).
ROW_SUM = ("((((((global_active_power + global_reactive_power) + voltage) + global_intensity)"
           " + sub_metering_1) + sub_metering_2) + sub_metering_3)")

# Readings with ts and the measurements as doubles.
TYPED_READINGS = f"""typed AS (
  SELECT ID, meter_id, Date, Time, received_at, {READING_TS} AS ts, {CHANNEL_DOUBLES}
  FROM power_readings)"""

# Complete readings (valid ts, seven present measurements) with the signed row sum.
COMPLETE = f"""complete AS (
  SELECT *, {ROW_SUM} AS s FROM typed WHERE ts IS NOT NULL AND {ALL_PRESENT})"""

# Usable readings: complete with nonzero sum, with the stand-in score (first feature).
USABLE = """usable AS (
  SELECT *, global_active_power / s AS score FROM complete WHERE s <> 0)"""

# Exact per-meter contamination labels of the stand-in score at q = 0.1.
LABELED = """ranked AS (
  SELECT meter_id, ID, ts, score,
         count(*) OVER (PARTITION BY meter_id) AS n,
         row_number() OVER (PARTITION BY meter_id ORDER BY score, ID) AS r
  FROM usable),
thresholds AS (
  SELECT meter_id, max(CASE WHEN r = n - CAST(floor(n * 0.1) AS BIGINT) THEN score END) AS threshold
  FROM ranked GROUP BY meter_id),
labeled AS (
  SELECT u.meter_id, u.ID, u.ts, u.score, t.threshold,
         CAST(CASE WHEN u.score > t.threshold THEN 1 ELSE 0 END AS DOUBLE) AS prediction
  FROM usable u JOIN thresholds t USING (meter_id))"""

# The channels with their display labels, one row each.
CHANNEL_ROWS = """channels(channel, label) AS (VALUES ('global_active_power', 'glp'),
  ('global_reactive_power', 'grp'), ('voltage', 'voltage'), ('global_intensity', 'intensity'),
  ('sub_metering_1', 'kitchen'), ('sub_metering_2', 'laundry'), ('sub_metering_3', 'AC'))"""

# The value of the channel named in `channel`.
CHANNEL_VALUE = """CASE channel WHEN 'global_active_power' THEN global_active_power
  WHEN 'global_reactive_power' THEN global_reactive_power WHEN 'voltage' THEN voltage
  WHEN 'global_intensity' THEN global_intensity WHEN 'sub_metering_1' THEN sub_metering_1
  WHEN 'sub_metering_2' THEN sub_metering_2 ELSE sub_metering_3 END"""


def rate_sql(part: str, whole: str) -> str:
    """100 * part / whole to two decimals, rounding half to even in integers."""
    q = f"((10000 * {part}) // {whole})"
    r = f"((10000 * {part}) % {whole})"
    return (f"(CASE WHEN 2 * {r} > {whole} OR (2 * {r} = {whole} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
            " / 100.0")
