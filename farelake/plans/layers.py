"""Table operations over the layers: catalog registration, external tables,
parameterised SQL, and the small starter jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.marts import derived_id_table, trips, word_count
from farelake.plans import common as c
from farelake.schemas import EVENT_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document text, split on single spaces."""
    return word_count(c.documents(spark, folder), "text")


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""


def derived_id_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild (replace wholly) a table of starter ids plus one, and read it back."""
    target = work_location(spark, "derived-ids")
    S.replace_table(derived_id_table(c.starter_ids(spark, folder)), target)
    return spark.read.parquet(target)


DERIVED_ID_TABLE_SQL = "SELECT id + 1 AS id FROM starter_ids"


def register_existing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Attach a written, date-partitioned copy of the event log to the catalog by location.

    The copy stands for a table whose catalog entry was lost; partitions
    are recovered so the table reads its rows.
    """
    location = work_location(spark, "registered-log")
    S.write_partitioned_sorted(S.conform_to(c.events(spark, folder), EVENT_SCHEMA),
                               location, "fecha_evento", "fechahoraevento")
    name = "farelake_registered_log"
    df = S.register_existing_table(spark, name, location, "fecha_evento", EVENT_SCHEMA)
    return df.select(*EVENT_SCHEMA.fieldNames())


REGISTER_EXISTING_TABLE_SQL = "SELECT * FROM tap_events"


def external_table_write_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Write the event log as an external table, drop the table, read the files left behind."""
    location = work_location(spark, "external-events")
    return S.external_table_write_drop(spark, c.events(spark, folder),
                                       "farelake_external_events", location, "fecha_evento")


EXTERNAL_TABLE_WRITE_DROP_SQL = "SELECT * FROM tap_events"


# Example of caller-given parameterised SQL over the layer views: what each
# layer holds per route, with the trips and revenue of a date range.
LAYER_QUERY = """
SELECT route, SUM(raw_lines) AS raw_lines, SUM(trips) AS trips, SUM(revenue) AS revenue,
       SUM(mart_trips) AS mart_trips, SUM(known_cards) AS known_cards
FROM (
  SELECT idrutaestacion AS route, COUNT(*) AS raw_lines, 0 AS trips, 0 AS revenue, 0 AS mart_trips, 0 AS known_cards
  FROM landing GROUP BY idrutaestacion
  UNION ALL
  SELECT idrutaestacion, 0, COUNT(*), SUM(montoevento), 0, 0
  FROM events WHERE tipoevento = :trip_type AND fecha_evento BETWEEN :start AND :end GROUP BY idrutaestacion
  UNION ALL
  SELECT id_ruta, 0, 0, 0, SUM(cantidad_viajes), 0 FROM bus_mart GROUP BY id_ruta
  UNION ALL
  SELECT e.idrutaestacion, 0, 0, 0, 0, COUNT(DISTINCT e.serialtarjeta)
  FROM events e JOIN card_history h ON h.user_id = e.serialtarjeta GROUP BY e.idrutaestacion
) GROUP BY route
"""


def sql_over_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Run parameterised SQL over the raw, typed and mart tables registered as views."""
    views = {"landing": c.landing(spark, folder), "events": c.events(spark, folder),
             "bus_mart": c.bus_mart(spark, folder), "card_history": c.card_history(spark, folder)}
    return S.sql_over_layers(spark, views, LAYER_QUERY,
                             {"trip_type": 4, "start": dt.date(2022, 1, 1), "end": dt.date(2022, 1, 31)})


SQL_OVER_LAYERS_SQL = """
WITH landing AS (SELECT * FROM tap_landing), events AS (SELECT * FROM tap_events),
     bus_mart AS (SELECT * FROM bus_hour_trips)
""" + (LAYER_QUERY.replace(":trip_type", "4").replace(":start", "DATE '2022-01-01'")
       .replace(":end", "DATE '2022-01-31'"))


def from_local_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute a driver-side list of fare-code descriptions and join it to trips per code.

    The list is a fixed lookup of the card system's bus type codes; the
    join's other side is the event log, so the work grows with the data.
    """
    codes = S.from_local_rows(spark, [(0, "internal"), (1, "normal"), (3, "ac")],
                              "tipotransporte int, bus_type string")
    per_code = trips(c.events(spark, folder)).groupBy("tipotransporte").agg(
        F.count(F.lit(1)).alias("trips"))
    return per_code.join(F.broadcast(codes), "tipotransporte", "left")


FROM_LOCAL_ROWS_SQL = """
SELECT e.tipotransporte, e.trips, c.bus_type
FROM (SELECT tipotransporte, COUNT(*) AS trips FROM tap_events WHERE tipoevento = 4 GROUP BY 1) e
LEFT JOIN (VALUES (0, 'internal'), (1, 'normal'), (3, 'ac')) c(tipotransporte, bus_type) USING (tipotransporte)
"""
