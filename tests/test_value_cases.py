"""Cases where odd values or table layouts once changed a result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake import session
from farelake.functions import parsing
from farelake.operators import analytics
from farelake.streaming.jobs import run_stream, table_stream


def test_text_that_ends_in_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("12\n",), ("12\r",), ("12",)], "v string")
    assert [r[0] for r in rows.select(parsing.integer_malformed("v")).collect()] == [True, True, False]
    times = spark.createDataFrame([("2022/01/01 10:00:00.0\n",), ("2022/01/01 10:00:00.0",)], "v string")
    assert [r[0] for r in times.select(parsing.timestamp_malformed("v")).collect()] == [True, False]


def test_an_empty_card_serial_counts_as_a_card(spark):
    cards = spark.createDataFrame([("",), (None,)], "card string")
    assert cards.agg(F.hll_sketch_estimate(F.hll_sketch_agg(analytics._sketch_value("card")))).first()[0] == 1


@pytest.mark.parametrize("parts", [1, 4])
def test_a_stream_reads_tables_of_one_or_many_files(spark, scratch, parts):
    rows = spark.range(40)
    target = f"{scratch}/numbers.parquet"
    if parts == 1:
        rows.toPandas().to_parquet(target)
    else:
        rows.repartition(parts).write.parquet(target)
    seen = []
    stream = table_stream(spark, scratch, "numbers", rows.schema)
    run_stream(stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).option("checkpointLocation", f"{scratch}/progress"))
    assert sum(seen) == 40


def test_a_cluster_without_a_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
