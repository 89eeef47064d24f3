"""Reports over the typed event log, the landing files and the bus mart.

Every report is a grouped aggregation (partial aggregation happens on the
map side, so hot readers and cards are combined before any shuffle) or a
window over groups that are already aggregated and therefore small.  Window
steps that would otherwise see all rows of one card are split by time
bucket, so one very busy card never lands in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import parsing as P
from farelake.functions.time import as_date, floor_to_hour, hour_of_day
from farelake.operators.marts import hourly_bus_groups, trips, trips_in_range
from farelake.schemas import AC_BUS, INTERNAL_BUS, NORMAL_BUS, RAW_COLUMNS, TOP_UP_EVENT, TRIP_EVENT



def _count():
    return F.count(F.lit(1))


def monday_of(d) -> F.Column:
    """Monday on or before a date (ISO weeks), pure date arithmetic."""
    c = F.col(d) if isinstance(d, str) else d
    return F.next_day(F.date_sub(c, 7), "Mon")


def card_monthly_spend(events: DataFrame) -> DataFrame:
    """Per card and calendar month: trips, spend and distinct travel days."""
    t = trips(events).where(F.col("serialtarjeta").isNotNull() & F.col("fecha_evento").isNotNull())
    return (t.groupBy("serialtarjeta", F.trunc("fecha_evento", "month").alias("month"))
            .agg(_count().alias("trips"),
                 F.sum(F.col("montoevento").cast("long")).alias("spend"),
                 F.count_distinct("fecha_evento").alias("travel_days")))


def new_cards_per_day(events: DataFrame) -> DataFrame:
    """Cards taking their first trip each day, and the running total.

    The running total is a window over one row per calendar day, which is
    bounded by the length of the calendar, not by the data volume.
    """
    t = trips(events).where(F.col("serialtarjeta").isNotNull() & F.col("fecha_evento").isNotNull())
    first = t.groupBy("serialtarjeta").agg(F.min("fecha_evento").alias("fecha_evento"))
    per_day = first.groupBy("fecha_evento").agg(_count().alias("new_cards"))
    running = Window.orderBy("fecha_evento").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("fecha_evento", "new_cards",
                          F.sum("new_cards").over(running).cast("long").alias("cumulative_cards"))


def null_card_trips(events: DataFrame) -> DataFrame:
    """Per day, trips without a card serial, their amount and share of the day's trips."""
    no_card = F.col("serialtarjeta").isNull()
    return (trips(events).groupBy("fecha_evento")
            .agg(F.count_if(no_card).alias("trips"),
                 F.sum(F.when(no_card, F.col("montoevento").cast("long"))).alias("amount"),
                 _count().alias("all_trips"))
            .where(F.col("trips") > 0)
            .select("fecha_evento", "trips", "amount",
                    (F.col("trips") / F.col("all_trips")).alias("share")))


def bus_type_share_by_route(events: DataFrame) -> DataFrame:
    """Share of each route's trips on internal, normal, ac and other bus types."""
    bus = F.col("tipotransporte")
    agg = (trips(events).groupBy("idrutaestacion")
           .agg(_count().alias("trips"),
                F.count_if(bus == INTERNAL_BUS).alias("i"),
                F.count_if(bus == NORMAL_BUS).alias("n"),
                F.count_if(bus == AC_BUS).alias("a")))
    n = F.col("trips")
    return agg.select("idrutaestacion", "trips",
                      (F.col("i") / n).alias("internal_share"),
                      (F.col("n") / n).alias("normal_share"),
                      (F.col("a") / n).alias("ac_share"),
                      ((n - F.col("i") - F.col("n") - F.col("a")) / n).alias("other_share"))


def daily_route_revenue(events: DataFrame) -> DataFrame:
    """Trips, revenue and distinct cards per day and route."""
    return (trips(events).groupBy("fecha_evento", "idrutaestacion")
            .agg(_count().alias("trips"),
                 F.sum(F.col("montoevento").cast("long")).alias("revenue"),
                 F.count_distinct("serialtarjeta").alias("cards")))


def hourly_ridership_profile(events: DataFrame) -> DataFrame:
    """Trips per route and hour of day, days with trips in that hour, and trips per such day."""
    t = trips(events).where(F.col("fechahoraevento").isNotNull())
    return (t.groupBy("idrutaestacion", hour_of_day("fechahoraevento").alias("hour_of_day"))
            .agg(_count().alias("trips"), F.count_distinct("fecha_evento").alias("active_days"))
            .select("idrutaestacion", F.col("hour_of_day").cast("int"), "trips", "active_days",
                    (F.col("trips") / F.col("active_days")).alias("avg_trips_per_active_day")))


def top_buses_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buses with the most trip revenue each day (ties by reader id).

    The ranking window sees one row per bus and day, after aggregation.
    """
    t = trips(events).where(F.col("fecha_evento").isNotNull() & F.col("idsam").isNotNull())
    per_bus = (t.groupBy("fecha_evento", "idsam")
               .agg(F.coalesce(F.sum(F.col("montoevento").cast("long")), F.lit(0)).alias("revenue"),
                    _count().alias("trips")))
    w = Window.partitionBy("fecha_evento").orderBy(F.col("revenue").desc(), F.col("idsam").asc())
    return (per_bus.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("fecha_evento", F.col("rank").cast("int"), "idsam", "revenue", "trips"))


def _covered_day_deltas(card_days: DataFrame, length: int, start_c, end_c) -> DataFrame:
    """+1/-1 edges of the report days each card covers with a ``length``-day trailing window.

    A trip on day t makes the card active on days t .. t + length - 1.  Per
    card, overlapping spans are merged into maximal runs (a window over the
    card's distinct trip days, at most one row per day), so each run adds
    one +1 at its first report day and one -1 after its last.
    """
    w = Window.partitionBy("serialtarjeta").orderBy("fecha_evento")
    gap = F.col("fecha_evento") > F.date_add(F.lag("fecha_evento").over(w), length)
    runs = (card_days
            .withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("serialtarjeta", "_run")
            .agg(F.greatest(F.min("fecha_evento"), start_c).alias("first"),
                 F.least(F.date_add(F.max("fecha_evento"), length - 1), end_c).alias("last"))
            .where(F.col("first") <= F.col("last")))
    edges = F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("delta"))))
    return runs.select(F.lit(length).alias("length"), edges.alias("e")).select("length", "e.*")


def active_card_counts(events: DataFrame, start, end) -> DataFrame:
    """Distinct cards with trips on the day, the trailing 7 days and the trailing 30 days.

    Distinct (card, trip day) pairs become merged activity runs per card
    (see ``_covered_day_deltas``); a running sum of run edges over the
    report days counts the cards active on each day.  Work grows with the
    number of runs, not with runs times window length, and every window is
    bounded: one row per card and day, or one row per calendar day.
    """
    start_c, end_c = as_date(start), as_date(end)
    card_days = (trips(events)
                 .where(F.col("serialtarjeta").isNotNull()
                        & F.col("fecha_evento").between(F.date_sub(start_c, 29), end_c))
                 .select("serialtarjeta", "fecha_evento").distinct())
    deltas = reduce(DataFrame.unionByName,
                    [_covered_day_deltas(card_days, n, start_c, end_c) for n in (1, 7, 30)])
    per_day = deltas.groupBy("length", "day").agg(F.sum("delta").alias("delta"))
    grid = (events.sparkSession.range(1)
            .select(F.explode(F.sequence(start_c, end_c)).alias("day"))
            .select("day", F.explode(F.array(F.lit(1), F.lit(7), F.lit(30))).alias("length")))
    running = Window.partitionBy("length").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = (grid.join(per_day, ["length", "day"], "left")
              .withColumn("active", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)))
    return (active.groupBy(F.col("day").alias("snapshot_date"))
            .agg(*[F.max(F.when(F.col("length") == n, F.col("active"))).cast("long").alias(name)
                   for n, name in ((1, "daily_active"), (7, "weekly_active"), (30, "monthly_active"))]))


def card_retention_cohorts(events: DataFrame) -> DataFrame:
    """Distinct active cards per first-trip week (Monday) and whole weeks since."""
    t = trips(events).where(F.col("serialtarjeta").isNotNull() & F.col("fecha_evento").isNotNull())
    weeks = t.select("serialtarjeta", monday_of("fecha_evento").alias("week")).distinct()
    w = Window.partitionBy("serialtarjeta")
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(w))
    return (cohorts.groupBy("cohort_week",
                            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
            .agg(_count().alias("cards")))


def product_revenue_mix(events: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips per fare product and bus type.

    The grand total is one number computed by its own aggregate, so no
    window has to gather every group into one task (free-text promotion
    products make the number of groups open-ended).
    """
    t = trips(events)
    total = t.count()
    agg = (t.groupBy("producto", "tipotransporte")
           .agg(_count().alias("trips"), F.sum(F.col("montoevento").cast("long")).alias("revenue")))
    return agg.select("producto", "tipotransporte", "trips", "revenue",
                      (F.col("trips") / F.lit(total).cast("double")).alias("trip_share"))


def stop_boardings(events: DataFrame) -> DataFrame:
    """Boardings, distinct cards and distinct buses per route and stop position."""
    t = trips(events).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (t.groupBy("idrutaestacion", "latitude", "longitude")
            .agg(_count().alias("boardings"),
                 F.count_distinct("serialtarjeta").alias("cards"),
                 F.count_distinct("idsam").alias("buses")))


def peak_hour_per_route(events: DataFrame) -> DataFrame:
    """Each route's busiest hour of day (earliest on ties), its trips and share."""
    t = trips(events).where(F.col("fechahoraevento").isNotNull())
    per_hour = (t.groupBy("idrutaestacion", hour_of_day("fechahoraevento").alias("peak_hour"))
                .agg(_count().alias("trips")))
    w = Window.partitionBy("idrutaestacion")
    ranked = per_hour.select(
        "*", F.row_number().over(w.orderBy(F.col("trips").desc(), F.col("peak_hour").asc())).alias("rn"),
        F.sum("trips").over(w).alias("route_trips"))
    return ranked.where(F.col("rn") == 1).select(
        "idrutaestacion", F.col("peak_hour").cast("int"), "trips",
        (F.col("trips") / F.col("route_trips")).alias("share"))


def transfer_counts(events: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Transfers by route pair: a trip whose predecessor (same card) is at most
    ``max_gap_minutes`` earlier on a different bus.

    Trips are windowed per card and hour bucket rather than per card, so a
    card with a huge share of all taps still spreads over many tasks.  A
    predecessor within the gap lies in the same or the previous bucket, so
    each bucket also receives the last trip of the previous bucket (one
    aggregated row per card and bucket).
    """
    if max_gap_minutes > 60:
        raise ValueError("hour buckets cover gaps of up to 60 minutes")
    t = (trips(events)
         .where(F.col("serialtarjeta").isNotNull() & F.col("fechahoraevento").isNotNull()
                & F.col("idsam").isNotNull())
         .select("serialtarjeta", F.col("fechahoraevento").alias("ts"), "idsam",
                 F.col("idrutaestacion").alias("route"),
                 floor_to_hour("fechahoraevento").alias("bucket"),
                 F.lit(False).alias("carried")))
    last = (t.groupBy("serialtarjeta", "bucket")
            .agg(F.max(F.struct("ts", "idsam", "route")).alias("m")))
    carried = last.select("serialtarjeta", "m.ts", "m.idsam", "m.route",
                          (F.col("bucket") + F.expr("INTERVAL 1 HOUR")).alias("bucket"),
                          F.lit(True).alias("carried"))
    both = t.unionByName(carried)
    w = Window.partitionBy("serialtarjeta", "bucket").orderBy("ts", "idsam", "route")
    prev = both.select(
        "*",
        F.lag("ts").over(w).alias("prev_ts"),
        F.lag("idsam").over(w).alias("prev_idsam"),
        F.lag("route").over(w).alias("prev_route"))
    gap = F.expr(f"INTERVAL {max_gap_minutes} MINUTES")
    transfers = prev.where(~F.col("carried") & F.col("prev_ts").isNotNull()
                           & (F.col("prev_ts") >= F.col("ts") - gap)
                           & (F.col("prev_idsam") != F.col("idsam")))
    return (transfers.groupBy(F.col("prev_route").alias("from_route"), F.col("route").alias("to_route"))
            .agg(_count().alias("transfers")))


def reader_daily_summary(events: DataFrame) -> DataFrame:
    """Per reader and day: taps, trips, top-ups, other events and trip amount."""
    kind = F.col("tipoevento")
    is_trip = kind == TRIP_EVENT
    return (events.groupBy("idsam", "fecha_evento")
            .agg(_count().alias("taps"),
                 F.count_if(is_trip).alias("trips"),
                 F.count_if(kind == TOP_UP_EVENT).alias("top_ups"),
                 F.sum(F.when(is_trip, F.col("montoevento").cast("long"))).alias("trip_amount"))
            .select("idsam", "fecha_evento", "taps", "trips", "top_ups",
                    (F.col("taps") - F.col("trips") - F.col("top_ups")).alias("other_events"),
                    "trip_amount"))


def mart_daily_bus_rollup(mart: DataFrame) -> DataFrame:
    """Hourly bus mart rolled up to bus and day; card counts are not additive,
    so only the busiest hour's count is kept."""
    return (mart.groupBy("id_transporte", "fecha_viaje")
            .agg(F.sum("total_recaudado").alias("revenue"),
                 F.sum("cantidad_viajes").cast("long").alias("trips"),
                 F.count_distinct("hora_viaje").alias("active_hours"),
                 F.max("cantidad_tarjetas").alias("max_hour_cards")))


def dedupe_trip_mart(mart: DataFrame) -> DataFrame:
    """Keep each mart group's latest load; identical rows at that load count once.

    The window is keyed by the full group key, whose groups hold only the
    few repeated loads of one bus-hour.
    """
    keys = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude",
            "hora_viaje", "fecha_viaje"]
    w = Window.partitionBy(*keys)
    latest = mart.withColumn("_latest", F.max("loaded_timestamp").over(w))
    return (latest.where(F.col("loaded_timestamp") == F.col("_latest"))
            .drop("_latest").dropDuplicates())


def _line_digest() -> F.Column:
    """SHA-256 of a raw line's twelve columns; NULL differs from empty text.

    Each value follows its length, so no two lines share a text to be hashed.
    """
    cells = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), F.col(x)), F.lit("-")) for x in RAW_COLUMNS]
    return F.unhex(F.sha2(F.concat(*cells).cast("binary"), 256))


def duplicate_line_report(landing: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Per file: lines, repeated lines inside it, and distinct lines also found in another file.

    Lines compare on all twelve raw columns, NULL equal to NULL. Only their
    digests are shuffled, not their texts.  Copies are first collapsed to one
    row per (file, line), so the per-line window holds at most one row per file.
    """
    per_file_line = landing.groupBy(file_col, _line_digest().alias("line")).agg(_count().alias("copies"))
    files_with_line = F.count(F.lit(1)).over(Window.partitionBy("line"))
    tagged = per_file_line.select(file_col, "copies", files_with_line.alias("files"))
    return (tagged.groupBy(F.col(file_col).alias("file_path"))
            .agg(F.sum("copies").cast("long").alias("lines"),
                 (F.sum("copies") - _count()).cast("long").alias("repeated_lines"),
                 F.count_if(F.col("files") > 1).alias("shared_lines")))


def delivery_date(file_col: str = "file_path") -> F.Column:
    """Delivery date from the yyyy/MM/dd folders after ``landing/`` in a file path."""
    ymd = F.regexp_extract(F.col(file_col), r"landing/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return P.event_date_from_text(F.nullif(ymd, F.lit("")))


def late_arrival_report(landing: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Raw taps per delivery date and days between event date and delivery."""
    ev = P.event_date_from_text("fechahoraevento")
    rows = landing.select(delivery_date(file_col).alias("delivery_date"), ev.alias("ev"))
    return (rows.where(F.col("ev").isNotNull())
            .groupBy("delivery_date", F.datediff("delivery_date", "ev").alias("lag_days"))
            .agg(_count().alias("lines"))
            .select("delivery_date", F.col("lag_days").cast("int"), "lines"))


def mart_reconciliation(events: DataFrame, mart: DataFrame, daily: DataFrame,
                        start, end) -> DataFrame:
    """Trips and revenue per date from the event log, the bus mart and the daily card table.

    Each source is first reduced to one row per date, so the joins are
    between tiny tables (broadcast by the adaptive planner).
    """
    ev = (trips_in_range(events, start, end).groupBy(F.col("fecha_evento").alias("fecha"))
          .agg(_count().alias("trips_events"),
               F.sum(F.col("montoevento").cast("long")).alias("revenue_events")))
    mt = (mart.groupBy(F.col("fecha_viaje").alias("fecha"))
          .agg(F.sum("cantidad_viajes").cast("long").alias("trips_mart"),
               F.sum("total_recaudado").alias("revenue_mart")))
    dl = (daily.groupBy(F.col("snapshot_date").alias("fecha"))
          .agg(F.sum("num_travels").cast("long").alias("trips_daily"),
               F.sum("amount_spent").cast("long").alias("revenue_daily")))
    return (ev.join(mt, "fecha", "left").join(dl, "fecha", "left")
            .select("fecha", "trips_events", "trips_mart", "trips_daily",
                    "revenue_events", "revenue_mart", "revenue_daily"))


def _sketch_value(col: str):
    """A value as the sketch takes it: the sketch itself skips empty text, which is a card like others."""
    return F.concat(F.lit("="), F.col(col))


def distinct_estimate(col: str, lg_config_k: int) -> F.Column:
    """Estimated distinct non-NULL values from a DataSketches HLL sketch.

    The sketch keeps exact coupon lists while a group is small, so small
    groups come out exact, and its relative error for large groups is about
    1.04 / sqrt(2 ** lg_config_k).  Sketches merge on the map side and could
    be stored and unioned later (``hll_union_agg``) without rereading taps.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(col), lg_config_k)),
                      F.lit(0)).cast("double")


def approx_cards_per_bus_hour(events: DataFrame, start, end, lg_config_k: int = 12) -> DataFrame:
    """Hourly bus groups with an HLL estimate of distinct cards and exact trips.

    The sketch merges on the map side, avoiding the extra shuffle that an
    exact distinct count needs.
    """
    keys = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude",
            "hora_viaje", "fecha_viaje"]
    return (hourly_bus_groups(trips_in_range(events, start, end)).groupBy(*keys)
            .agg(distinct_estimate("serialtarjeta", lg_config_k).alias("approx_cards"),
                 _count().alias("trips")))


def bus_hour_card_sketches(events: DataFrame, start, end, lg_config_k: int = 12) -> DataFrame:
    """One mergeable HLL sketch of the cards of each hourly bus group (binary column)."""
    keys = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude",
            "hora_viaje", "fecha_viaje"]
    return (hourly_bus_groups(trips_in_range(events, start, end)).groupBy(*keys)
            .agg(F.hll_sketch_agg(_sketch_value("serialtarjeta"), lg_config_k).alias("card_sketch"),
                 _count().alias("trips")))


def route_day_cards_from_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct cards per route and day, merged from hourly bus sketches.

    Card counts of the hourly mart cannot be added up; unioning the sketches
    gives the coarser distinct count without reading a single tap.
    """
    return (sketches.groupBy(F.col("fecha_viaje").alias("fecha_evento"),
                             F.col("id_ruta").alias("idrutaestacion"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("card_sketch", True)), F.lit(0))
                 .cast("double").alias("est_cards"),
                 F.sum("trips").cast("long").alias("trips")))


def approx_distinct_cards_per_day(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL estimate of travelling cards per day, with exact trips."""
    return (trips(events).where(F.col("fecha_evento").isNotNull()).groupBy("fecha_evento")
            .agg(distinct_estimate("serialtarjeta", lg_config_k).alias("approx_cards"),
                 _count().alias("trips")))


def travel_hour_quantiles(events: DataFrame) -> DataFrame:
    """Median and 90th percentile of each card's trip hour of day.

    Hours take only 24 values, so a per-card histogram (a map-side combined
    count per card and hour) gives exact quantiles: the smallest hour whose
    running count reaches ceil(q * n).  The window sees at most 24 rows per
    card, however busy the card is.
    """
    t = trips(events).where(F.col("serialtarjeta").isNotNull() & F.col("fechahoraevento").isNotNull())
    hist = (t.groupBy("serialtarjeta", hour_of_day("fechahoraevento").alias("h"))
            .agg(_count().alias("c")))
    w = Window.partitionBy("serialtarjeta")
    run = hist.select("serialtarjeta", "h",
                      F.sum("c").over(w.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.sum("c").over(w).alias("n"))

    def first_hour_reaching(q):
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("h")))

    return (run.groupBy("serialtarjeta")
            .agg(first_hour_reaching(0.5).cast("int").alias("median_hour"),
                 first_hour_reaching(0.9).cast("int").alias("p90_hour"),
                 F.max("n").cast("long").alias("trips")))


def top_routes_by_day(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, routes carrying at least ``min_share`` of the day's trips.

    Route counts per day are exact (one partial-aggregated row per route
    and day), so the threshold is applied without sketch error.
    """
    per_route = (trips(events).where(F.col("fecha_evento").isNotNull())
                 .groupBy("fecha_evento", "idrutaestacion").agg(_count().alias("c")))
    total = F.sum("c").over(Window.partitionBy("fecha_evento"))
    return (per_route.select("*", total.alias("t"))
            .where(F.col("c") >= F.col("t") * F.lit(min_share))
            .select("fecha_evento", "idrutaestacion", F.col("c").cast("double").alias("est_trips")))


def fare_reversals(events: DataFrame) -> DataFrame:
    """Per reader and day: trips with a negative amount (reversals) next to all trips.

    ``reversal_share`` is the reversed amount over the gross amount of the
    positive trips, the figure finance reconciles against.
    """
    amount = F.col("montoevento").cast("long")
    negative = amount < 0
    return (trips(events).groupBy("idsam", "fecha_evento")
            .agg(_count().alias("trips"),
                 F.count_if(negative).alias("reversals"),
                 F.sum(F.when(negative, amount)).alias("reversed_amount"),
                 F.sum(F.when(amount > 0, amount)).alias("gross_amount"))
            .where(F.col("reversals") > 0)
            .select("idsam", "fecha_evento", "trips", "reversals", "reversed_amount", "gross_amount",
                    (-F.col("reversed_amount") / F.col("gross_amount")).alias("reversal_share")))


def top_up_daily_summary(events: DataFrame) -> DataFrame:
    """Per day: top-up taps, cards topping up, top-up amount and its mean."""
    t = events.where(F.col("tipoevento") == TOP_UP_EVENT)
    return (t.groupBy("fecha_evento")
            .agg(_count().alias("top_ups"),
                 F.count_distinct("serialtarjeta").alias("cards"),
                 F.sum(F.col("montoevento").cast("long")).alias("amount"),
                 F.avg(F.col("montoevento").cast("double")).alias("mean_amount")))
