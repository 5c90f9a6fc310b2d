"""Stays of subscribers at stations, and what follows from them.

An attach opens a stay and the next detach that is left for it ends it: in time
order, a detach closes the latest attach of its subscriber and station that is
still open.  Attaches come before detaches of the same second.  Events without a
partner belong to no stay, and repeated events count once.

Pairs are found without walking through the events one by one.  Each event gets
the number of attaches open at that point; an attach and the next detach at the
same depth belong together, as the events between them close each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.times import ts14_number_to_epoch_seconds
from loglens.operators.ranking import top_k_per_group
from loglens.plans.mobility import CELL_TABLE, STATION_TABLE, events, stations
from loglens.sources.lines import read_table

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
DAY_STARTS, DAY_ENDS = 8 * HOUR_SECONDS, 20 * HOUR_SECONDS
EARTH_RADIUS_KM = 6371
DEGREES = r"^-?[0-9]+(\.[0-9]+)?$"


def stays(ev: DataFrame) -> DataFrame:
    """``(mobile, station_id, attached, detached)``: every paired stay, in seconds since the epoch."""
    attach = F.col("event_type") == "1"
    timed = ev.select(
        "mobile", "station_id", "event_type", ts14_number_to_epoch_seconds("ts14").alias("at"), F.when(attach, 1).otherwise(-1).alias("step")
    )
    order = [F.col("at"), F.desc("step"), F.col("event_type")]
    in_order = Window.partitionBy("mobile", "station_id").orderBy(*order)
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Repeated events lie side by side in this order, so no task needs a table of all events.
    event = F.struct("at", "event_type")
    once = timed.withColumn("repeats", F.lag(event).over(in_order).eqNullSafe(event)).where("not repeats")
    # A detach without an open attach takes the sum to a new minimum, from which the depth counts on.
    summed = once.withColumn("total", F.sum("step").over(running))
    lowest = F.least(F.lit(0), F.min("total").over(running))
    deep = summed.withColumn("depth", F.col("total") - lowest + F.when(F.col("step") == -1, 1).otherwise(0))
    same_depth = Window.partitionBy("mobile", "station_id", "depth").orderBy(*order)
    followed = deep.withColumn("next", F.lead(F.struct("at", "step")).over(same_depth))
    return followed.where((F.col("step") == 1) & (F.col("next.step") == -1)).select(
        "mobile", "station_id", F.col("at").alias("attached"), F.col("next.at").alias("detached")
    )


def station_hourly_presence(ev: DataFrame) -> DataFrame:
    """``(station_id, hour, subscribers)``: distinct subscribers with a stay in each UTC clock hour.

    A stay counts in the hours of its attach and detach and all between.  Only
    the hours in which subscribers come and go are added up; the hours between
    are filled in for each station at the end, so long stays cost no more than
    short ones.
    """
    first, last = (F.expr(f"{x} div {HOUR_SECONDS}").alias(name) for x, name in (("attached", "first"), ("detached", "last")))
    own = Window.partitionBy("mobile", "station_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # Hours that an earlier stay of the subscriber has covered don't count again.
    begins = F.greatest("first", F.max("last").over(own) + 1)
    covered = stays(ev).select("mobile", "station_id", first, last).withColumn("begins", begins).where("begins <= last")
    ends = F.array(F.struct(F.col("begins").alias("hour"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias("n")))
    changes = covered.select("station_id", F.explode(ends).alias("end")).groupBy("station_id", "end.hour").agg(F.sum("end.n").alias("n"))
    by_hour = Window.partitionBy("station_id").orderBy("hour")
    present = changes.select("station_id", "hour", F.sum("n").over(by_hour).alias("subscribers"), F.lead("hour").over(by_hour).alias("next"))
    hours = F.explode(F.sequence("hour", F.col("next") - 1)).alias("hour")
    filled = present.where("subscribers > 0").select("station_id", hours, "subscribers")
    return filled.select("station_id", F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour"), "subscribers")


def _daytime_until(at: str):
    """Seconds between 08:00 and 20:00 of all days from the epoch to ``at``."""
    days, clock = F.expr(f"{at} div {DAY_SECONDS}"), F.col(at) % DAY_SECONDS
    return days * (DAY_ENDS - DAY_STARTS) + F.least(F.greatest(clock - DAY_STARTS, F.lit(0)), F.lit(DAY_ENDS - DAY_STARTS))


def home_work_stations(ev: DataFrame, st: DataFrame) -> DataFrame:
    """``(mobile, place, station_id, seconds, lon, lat)``: where each subscriber spends most time by night and by day.

    ``home`` goes by the time between 20:00 and 08:00 UTC, ``work`` by that
    between 08:00 and 20:00; equal times go to the smallest station.  A place
    without any time has no row.  The position is NULL for an unknown station
    and the smallest listed one for a station listed more than once.
    """
    day = _daytime_until("detached") - _daytime_until("attached")
    sums = stays(ev).groupBy("mobile", "station_id").agg(
        F.sum(F.col("detached") - F.col("attached") - day).alias("home"), F.sum(day).alias("work")
    )
    places = sums.unpivot(["mobile", "station_id"], ["home", "work"], "place", "seconds").where("seconds > 0")
    best = top_k_per_group(places, ["mobile", "place"], [F.desc("seconds"), F.asc("station_id")], 1)
    listed = st.groupBy("station_id").agg(F.min(F.struct("lon", "lat")).alias("position"))
    return best.join(listed, "station_id", "left").select(
        "mobile", "place", "station_id", "seconds", "position.lon", "position.lat"
    )


def neighbouring_attaches(ev: DataFrame) -> DataFrame:
    """``(mobile, before, after)``: each attach with the one before it, as ``(ts14, station_id)``.

    Attaches of one second go by station, and repeated ones count once.  Neighbours
    within a day are compared in that day; the first attach of a day is compared
    with the last one before it, of which there is one a day, so a busy subscriber's
    events are spread over many tasks.  Both steps read the same shuffled attaches.
    """
    event = F.struct("ts14", "station_id")
    attaches = ev.where(F.col("event_type") == "1").select("mobile", "ts14", "station_id", F.expr("ts14 div 1000000").alias("day"))
    attaches = attaches.repartition("mobile", "day")
    within = Window.partitionBy("mobile", "day").orderBy("ts14", "station_id")
    # Plain columns until the end: rows to sort stay short, and those that a job doesn't use are not shuffled.
    same_day = attaches.withColumns({"last_ts14": F.lag("ts14").over(within), "last_station": F.lag("station_id").over(within)})
    same_day = same_day.where("last_station <> station_id or last_ts14 < ts14")
    days = attaches.groupBy("mobile", "day").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    days = days.select("mobile", "day", "first.*", F.col("last.ts14").alias("last_ts14"), F.col("last.station_id").alias("last_station"))
    in_turn = Window.partitionBy("mobile").orderBy("day")
    next_day = days.withColumns({c: F.lag(c).over(in_turn) for c in ("last_ts14", "last_station")}).where("last_station is not null")
    before = F.struct(F.col("last_ts14").alias("ts14"), F.col("last_station").alias("station_id"))
    return same_day.unionByName(next_day).select("mobile", before.alias("before"), event.alias("after"))


def station_moves(ev: DataFrame) -> DataFrame:
    """``(from_station, to_station, moves, subscribers)``: attaches that follow an attach at another station."""
    stations_of = F.col("before.station_id").alias("from_station"), F.col("after.station_id").alias("to_station")
    moves = neighbouring_attaches(ev).select("mobile", *stations_of).where("from_station <> to_station")
    per_mobile = moves.groupBy("from_station", "to_station", "mobile").agg(F.count(F.lit(1)).alias("n"))
    return per_mobile.groupBy("from_station", "to_station").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("subscribers")
    )


def kilometres(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions with ``lon`` and ``lat`` in degrees, by the haversine formula."""
    lat, lon = (F.sin(F.radians(b[c] - a[c]) / 2) for c in ("lat", "lon"))
    chord = lat * lat + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * lon * lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_moves(ev: DataFrame, st: DataFrame, min_km: float = 20, max_km_per_hour: float = 1000) -> DataFrame:
    """``(mobile, from_station, from_at, to_station, to_at, km)``: neighbouring attaches too far apart for their times.

    Two attaches count when they are over ``min_km`` apart and would need over
    ``max_km_per_hour``, which any distance within one second does.  Attaches at
    stations without a position are passed over, and a station with several
    positions is taken where it is nearest.
    """
    position = F.struct(*(F.when(F.trim(c).rlike(DEGREES), F.trim(c).try_cast("double")).alias(c) for c in ("lon", "lat")))
    listed = st.select("station_id", position.alias("at")).where("at.lon is not null and at.lat is not null")
    places = listed.groupBy("station_id").agg(F.collect_set("at").alias("places"))
    pairs = neighbouring_attaches(ev.join(places, "station_id", "left_semi")).where("before.station_id <> after.station_id")
    for side in ("before", "after"):
        own = places.select(F.col("station_id").alias(f"{side}_id"), F.col("places").alias(f"{side}_places"))
        pairs = pairs.join(own, F.col(f"{side}.station_id") == F.col(f"{side}_id"))
    nearest = F.array_min(F.transform("before_places", lambda a: F.array_min(F.transform("after_places", lambda b: kilometres(a, b)))))
    measured = pairs.withColumns({"km": nearest, "from_ts14": F.col("before.ts14"), "to_ts14": F.col("after.ts14")})
    timed = measured.withColumns({"began": ts14_number_to_epoch_seconds("from_ts14"), "ended": ts14_number_to_epoch_seconds("to_ts14")})
    too_fast = F.col("km") * HOUR_SECONDS > max_km_per_hour * (F.col("ended") - F.col("began"))
    return timed.where((F.col("km") > min_km) & too_fast).select(
        "mobile",
        F.col("before.station_id").alias("from_station"),
        F.timestamp_seconds("began").alias("from_at"),
        F.col("after.station_id").alias("to_station"),
        F.timestamp_seconds("ended").alias("to_at"),
        "km",
    )


def station_peak_load(ev: DataFrame) -> DataFrame:
    """``(station_id, subscribers, peak_at)``: the most subscribers at a station at one time, and the first second of it.

    A subscriber is there from the second of an attach until before that of its
    detach, and counts once however many of their stays overlap.  Arrivals and
    departures are added up by second, then within each day and at last over
    days, so that a busy station is spread over as many tasks as it has days.
    """
    ends = F.explode(F.array(F.struct(F.col("attached").alias("at"), F.lit(1).alias("n")), F.struct(F.col("detached").alias("at"), F.lit(-1).alias("n"))))
    changes = stays(ev).select("mobile", "station_id", ends.alias("end")).select("mobile", "station_id", "end.at", "end.n")
    own = Window.partitionBy("mobile", "station_id").orderBy("at")
    # Stays open before and after each second tell whether the subscriber arrives or leaves; its first change stands for all.
    earlier = F.coalesce(F.sum("n").over(own.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opened = changes.select("station_id", "at", F.sum("n").over(own).alias("open"), earlier.alias("before"), F.lag("at").over(own).alias("last"))
    step = (F.col("open") > 0).cast("int") - (F.col("before") > 0).cast("int")
    steps = opened.where("last is null or last < at").select("station_id", "at", step.alias("step")).where("step <> 0")
    steps = steps.withColumn("day", F.expr(f"at div {DAY_SECONDS}"))
    load = F.sum("step").over(Window.partitionBy("station_id", "day").orderBy("at"))
    peak = F.max(F.struct(F.col("load"), (-F.col("at")).alias("earliest"))).alias("peak")
    days = steps.withColumn("load", load).groupBy("station_id", "day").agg(peak, F.sum("step").alias("step"))
    before = F.sum("step").over(Window.partitionBy("station_id").orderBy("day")) - F.col("step")
    total = F.struct((before + F.col("peak.load")).alias("load"), F.col("peak.earliest").alias("earliest"))
    highest = days.select("station_id", total.alias("peak")).groupBy("station_id").agg(F.max("peak").alias("peak"))
    return highest.where("peak.load > 0").select(
        "station_id", F.col("peak.load").alias("subscribers"), F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at")
    )


# --- entry points over a folder of input tables ------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(read_table(spark, data_dir, CELL_TABLE))


def run_station_hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers at each station in each hour; reads ``cell_log`` from ``data_dir``."""
    return station_hourly_presence(_events(spark, data_dir))


def run_home_work_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's station by night and by day; reads ``cell_log`` and ``stations`` from ``data_dir``."""
    return home_work_stations(_events(spark, data_dir), stations(read_table(spark, data_dir, STATION_TABLE)))


def run_station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between stations; reads ``cell_log`` from ``data_dir``."""
    return station_moves(_events(spark, data_dir))


def run_impossible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attaches too far apart for their times; reads ``cell_log`` and ``stations`` from ``data_dir``."""
    return impossible_moves(_events(spark, data_dir), stations(read_table(spark, data_dir, STATION_TABLE)))


def run_station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's highest number of subscribers at one time; reads ``cell_log`` from ``data_dir``."""
    return station_peak_load(_events(spark, data_dir))
