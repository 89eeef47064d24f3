"""Schemas of the raw, typed and mart tables.

Column names follow the fare-card system's own spelling (Spanish field names
of the card readers) so that existing dashboards keep working.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw landing columns, in file order; all text.
RAW_COLUMNS = [
    "serialtarjeta", "idsam", "fechahoraevento", "producto", "montoevento",
    "consecutivoevento", "identidad", "tipoevento", "latitude", "longitude",
    "idrutaestacion", "tipotransporte",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
LANDING_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("file_path", T.StringType())])

# Columns typed as 32-bit integers from text.
INT_COLUMNS = ["montoevento", "consecutivoevento", "identidad", "tipoevento", "tipotransporte"]
COORD_COLUMNS = ["latitude", "longitude"]

EVENT_SCHEMA = T.StructType([
    T.StructField("serialtarjeta", T.StringType()),
    T.StructField("idsam", T.StringType()),
    T.StructField("fechahoraevento", T.TimestampNTZType()),
    T.StructField("producto", T.StringType()),
    T.StructField("montoevento", T.IntegerType()),
    T.StructField("consecutivoevento", T.IntegerType()),
    T.StructField("identidad", T.IntegerType()),
    T.StructField("tipoevento", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("idrutaestacion", T.StringType()),
    T.StructField("tipotransporte", T.IntegerType()),
    T.StructField("fecha_evento", T.DateType()),
    T.StructField("_source_file", T.StringType()),
])

TRIP_MART_SCHEMA = T.StructType([
    T.StructField("id_transporte", T.StringType()),
    T.StructField("id_ruta", T.StringType()),
    T.StructField("tipo_transporte", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hora_viaje", T.TimestampNTZType()),
    T.StructField("fecha_viaje", T.DateType()),
    T.StructField("total_recaudado", T.DoubleType()),
    T.StructField("cantidad_tarjetas", T.LongType()),
    T.StructField("cantidad_viajes", T.LongType()),
    T.StructField("loaded_timestamp", T.TimestampNTZType()),
])

# Group key of the hourly bus mart.
TRIP_MART_KEYS = ["id_transporte", "id_ruta", "tipo_transporte", "latitude",
                  "longitude", "hora_viaje", "fecha_viaje"]

DAILY_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("is_active_today", T.IntegerType()),
    T.StructField("num_travels", T.LongType()),
    T.StructField("amount_spent", T.LongType()),
    T.StructField("num_internal_bus", T.LongType()),
    T.StructField("num_normal_bus", T.LongType()),
    T.StructField("num_ac_bus", T.LongType()),
    T.StructField("first_travel_hour", T.LongType()),
    T.StructField("last_travel_hour", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])

# History arrays and the daily column each one takes its newest slot from.
HISTORY_ARRAYS = [
    ("activity_array", "is_active_today", T.IntegerType()),
    ("amount_spent_array", "amount_spent", T.LongType()),
    ("internal_bus_array", "num_internal_bus", T.LongType()),
    ("normal_bus_array", "num_normal_bus", T.LongType()),
    ("ac_bus_array", "num_ac_bus", T.LongType()),
    ("first_travel_array", "first_travel_hour", T.LongType()),
    ("last_travel_array", "last_travel_hour", T.LongType()),
]
ARRAY_NAMES = [a for a, _, _ in HISTORY_ARRAYS]

HISTORY_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(a, T.ArrayType(t)) for a, _, t in HISTORY_ARRAYS]
    + [T.StructField("snapshot_date", T.DateType())]
)

FLAG_COLUMNS = ["is_daily_active", "is_monthly_active", "is_weekly_active"]
METRIC_COLUMNS = [
    "amount_spent_7d", "num_internal_bus_7d", "num_normal_bus_7d", "num_ac_bus_7d",
    "median_first_travel_hour_7d", "median_last_travel_hour_7d",
    "amount_spent_30d", "num_internal_bus_30d", "num_normal_bus_30d", "num_ac_bus_30d",
    "median_first_travel_hour_30d", "median_last_travel_hour_30d",
]

# Column order of the cumulative card table.
CUMULATIVE_COLUMNS = (["user_id"] + FLAG_COLUMNS + ARRAY_NAMES + METRIC_COLUMNS
                      + ["snapshot_date"])

CUMULATIVE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in FLAG_COLUMNS]
    + [T.StructField(a, T.ArrayType(t)) for a, _, t in HISTORY_ARRAYS]
    + [T.StructField(m, T.DoubleType() if m.startswith("median") else T.LongType())
       for m in METRIC_COLUMNS]
    + [T.StructField("snapshot_date", T.DateType())]
)

# Event and bus type codes of the card system.
TRIP_EVENT = 4          # tipoevento of a boarding (a trip)
TOP_UP_EVENT = 10       # tipoevento of a balance top-up
INTERNAL_BUS = 0        # tipotransporte codes
NORMAL_BUS = 1
AC_BUS = 3

# Rolling history length in days, and the short trailing window.
HISTORY_DAYS = 30
WEEK_DAYS = 7


def schema_ddl(schema: T.StructType) -> str:
    """DDL text of a schema, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
