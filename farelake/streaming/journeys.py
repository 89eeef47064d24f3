"""Card journeys kept up to date while taps stream in.

Each micro-batch stores its trips as pieces of journeys under ``parts``. Every
so often all open pieces are joined into a new state under ``journeys``: those
that no trip can change any more are settled and leave the state for good.
Everything is stored under the number of its micro-batch, and a number counts
once its folder is written to the end. A batch repeated after a stop replaces
only itself, so no trip is lost or counted twice. Folders that a newer state
replaces are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import runs as R
from farelake.operators.analytics import delivery_date
from farelake.sources import tables as S
from farelake.streaming.jobs import run_stream

LATEST_DELIVERY = 40  # days after a trip; trips delivered later are left out


def _numbers(spark: SparkSession, path: str) -> list:
    return sorted(int(name.removeprefix("batch=")) for name in S.finished_batches(spark, path))


def _read(spark: SparkSession, path: str, numbers: list) -> DataFrame:
    if not numbers:
        return spark.createDataFrame([], R.JOURNEY_PARTS)
    return spark.read.schema(R.JOURNEY_PARTS).parquet(*[f"{path}/batch={n}" for n in numbers])


def _journeys(spark: SparkSession, path: str, numbers: list, settled: bool) -> DataFrame:
    """Journeys of some states; each state keeps settled and open ones in folders of their own."""
    folders = [f"{path}/journeys/batch={n}/settled={str(settled).lower()}" for n in numbers]
    folders = [f for f in folders if S.path_exists(spark, f)]
    return spark.read.schema(R.JOURNEY_PARTS).parquet(*folders) if folders else spark.createDataFrame([], R.JOURNEY_PARTS)


def _open_pieces(spark: SparkSession, path: str, before: int | None = None) -> tuple:
    """The pieces that may still change, and the numbers of the states so far."""
    below = lambda numbers: [n for n in numbers if before is None or n < before]
    states = below(_numbers(spark, f"{path}/journeys"))
    newest = states[-1] if states else -1
    parts = [n for n in _numbers(spark, f"{path}/parts") if n > newest and (before is None or n <= before)]
    return _journeys(spark, path, states[-1:], settled=False).unionByName(_read(spark, f"{path}/parts", parts)), states


def settle_journeys(spark: SparkSession, path: str, number: int) -> None:
    """Write the state after micro-batch ``number``.

    Later deliveries hold no trip from before the day that lies 40 days before
    the newest delivery. Journeys that ended more than an hour earlier are final.
    """
    pieces, _ = _open_pieces(spark, path, before=number)
    newest = pieces.agg(F.max("delivered")).first()[0]
    final = F.lit(False)
    if newest is not None:
        reach = F.date_sub(F.lit(newest), LATEST_DELIVERY).cast("timestamp_ntz")
        final = F.col("journey_end") + F.make_dt_interval(mins=F.lit(R.JOURNEY_PAUSE)) < reach
    (R.merge_journeys(pieces).withColumn("settled", final)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("settled").parquet(f"{path}/journeys/batch={number}"))


def stream_card_journeys(spark: SparkSession, taps: DataFrame, path: str, checkpoint: str,
                         settle_every: int = 24, processing_time: str | None = None):
    """Keep each card's journeys from a stream of taps in order of delivery.

    Trips count however late they come, up to 40 days after their date. The
    state is joined anew every ``settle_every`` micro-batches.
    """
    def take(batch: DataFrame, number: int) -> None:
        delivered = batch.withColumn("delivered", delivery_date("_source_file"))
        in_time = delivered.where(F.datediff("delivered", F.col("fechahoraevento").cast("date")) <= LATEST_DELIVERY)
        R.journey_parts(in_time).write.mode("overwrite").parquet(f"{path}/parts/batch={number}")
        if (number + 1) % settle_every == 0:
            settle_journeys(spark, path, number)

    return run_stream(taps.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint), processing_time)


def card_journeys(spark: SparkSession, path: str) -> DataFrame:
    """All journeys so far, the latest ones included."""
    pieces, states = _open_pieces(spark, path)
    return R.journey_report(_journeys(spark, path, states, settled=True).unionByName(R.merge_journeys(pieces)))


CARD_JOURNEYS_SQL = """
WITH t AS (
  SELECT *, CAST(try_strptime(regexp_extract(_source_file, 'landing/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS delivered
  FROM tap_events WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL),
steps AS (
  SELECT *, CASE WHEN fechahoraevento > LAG(fechahoraevento) OVER (PARTITION BY serialtarjeta ORDER BY fechahoraevento) + INTERVAL 60 MINUTE
            THEN 1 ELSE 0 END AS new
  FROM t WHERE date_diff('day', CAST(fechahoraevento AS DATE), delivered) <= 40),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY serialtarjeta ORDER BY fechahoraevento) AS run FROM steps)
SELECT serialtarjeta, MIN(fechahoraevento) AS journey_start, MAX(fechahoraevento) AS journey_end, COUNT(*) AS trips,
       COUNT(DISTINCT idsam) AS buses, COUNT(DISTINCT idrutaestacion) AS routes, CAST(SUM(montoevento) AS BIGINT) AS amount
FROM numbered GROUP BY serialtarjeta, run
"""
