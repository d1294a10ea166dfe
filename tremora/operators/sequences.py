"""Sequences of events that lie close together in space and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.timeutil import US_PER_S, us
from tremora.operators.association import EARTH_RADIUS_KM, distance_km
from tremora.operators.components import connected_components
from tremora.storage import stored

DAY_US = 86_400 * US_PER_S
AXES = ["x", "y", "z", "us"]
# cells along each side of a block, in which cells look for their neighbours
BLOCK = 4


def _gap(a: str, b: str, axis: str) -> Column:
    """How far two boxes (columns ``<name>_low`` and ``<name>_high``) lie apart along an axis."""
    return F.greatest(F.col(f"{a}_low.{axis}") - F.col(f"{b}_high.{axis}"),
                      F.col(f"{b}_low.{axis}") - F.col(f"{a}_high.{axis}"))


def event_sequences(origins: DataFrame, reach_km: float = 100.0, reach_days: float = 10.0) -> DataFrame:
    """The sequence of each bulletin's events, and how long before or after its main event each came.

    Events of a bulletin are linked within ``reach_km`` and ``reach_days``, ends
    included, and a sequence holds all that links join.  Its main event is the
    strongest, then the earliest.

    Events are sorted into cells of space and time so small that all events in
    one are linked.  Sequences are then built from cells: neighbouring cells are
    linked by their first and last events where possible.  Only neighbours that
    this leaves in different sequences have their other events compared, and of
    these only events in reach of the other cell.
    """
    chord, reach_us = 2 * EARTH_RADIUS_KM * math.sin(reach_km / EARTH_RADIUS_KM / 2), int(reach_days * DAY_US)
    side = 0.999 * chord / math.sqrt(3)
    lat, lon = F.radians("latitude"), F.radians("longitude")

    def linked(a: str, b: str) -> Column:
        places = [F.col(f"{name}.{part}") for name in (a, b) for part in ("latitude", "longitude")]
        return (F.abs(F.col(f"{a}.us") - F.col(f"{b}.us")) <= reach_us) & (distance_km(*places) <= reach_km)

    def in_reach(a: str, b: str) -> Column:
        apart = sum(F.pow(F.greatest(_gap(a, b, axis), F.lit(0.0)), 2) for axis in AXES[:3])
        return (_gap(a, b, "us") <= reach_us) & (apart <= chord ** 2 * (1 + 1e-9))

    events = (origins.dropDuplicates(["bulletin", "event_id"])
              .select("bulletin", "event_id", "magnitude", "latitude", "longitude", us("origin_ts").alias("us"),
                      (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
                      (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
                      (EARTH_RADIUS_KM * F.sin(lat)).alias("z")))
    steps = dict(zip(AXES, [side] * 3 + [reach_us]))
    cell = F.struct("bulletin", *(F.floor(F.col(axis) / step).alias(axis) for axis, step in steps.items()))
    events = stored(events.withColumn("cell", cell), "events")

    moment = F.struct("us", "latitude", "longitude")
    cells = stored(events.groupBy("cell").agg(
        F.min(F.struct("bulletin", "event_id")).alias("id"), F.min(moment).alias("first"), F.max(moment).alias("last"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high")), "cells")

    def named(name: str) -> DataFrame:
        return cells.select(*(F.col(column).alias(f"{name}_{column}") for column in cells.columns))

    left, right = named("a"), named("b")
    for axis in AXES:
        # linked events are at most two cells apart in space and one in time
        own, far = F.col(f"a_cell.{axis}"), 1 if axis == "us" else 2
        left = left.withColumn(axis, F.explode(F.sequence(F.floor((own - far) / BLOCK), F.floor((own + far) / BLOCK))))
        right = right.withColumn(axis, F.floor(F.col(f"b_cell.{axis}") / BLOCK))
    left, right = left.withColumn("bulletin", F.col("a_cell.bulletin")), right.withColumn("bulletin", F.col("b_cell.bulletin"))
    ends = [linked(f"a_{a}", f"b_{b}") for a in ("first", "last") for b in ("first", "last")]
    neighbours = stored(left.join(right, ["bulletin", *AXES]).where((F.col("a_id") < F.col("b_id")) & in_reach("a", "b"))
                        .withColumn("linked", ends[0] | ends[1] | ends[2] | ends[3])
                        .drop("bulletin", *AXES), "neighbours")

    links = neighbours.where("linked").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    known = connected_components(links)
    open_pairs = neighbours.where("NOT linked")
    for name in ("a", "b"):
        found = known.select(F.col("id").alias(f"{name}_id"), F.col("component").alias(f"{name}_component"))
        open_pairs = open_pairs.join(found, f"{name}_id", "left")
    open_pairs = open_pairs.where("coalesce(a_component, a_id) <> coalesce(b_component, b_id)")
    for name, other in (("a", "b"), ("b", "a")):
        at = F.struct(*AXES, "latitude", "longitude")
        members = events.select(F.col("cell").alias(f"{name}_cell"), at.alias(name), at.alias("event_low"), at.alias("event_high"))
        open_pairs = open_pairs.join(members, f"{name}_cell").where(in_reach("event", other)).drop("event_low", "event_high")
    more = open_pairs.where(linked("a", "b")).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    sequences = connected_components(links.union(more))

    sequence = F.coalesce("component", "id")["event_id"].alias("sequence_id")
    members = (events.join(cells.select("cell", "id").join(sequences, "id", "left").select("cell", sequence), "cell")
               .select("bulletin", "event_id", "sequence_id", "magnitude", "us"))
    order = F.struct(F.col("magnitude").isNull(), -F.col("magnitude"), F.col("us").alias("us"), F.col("event_id").alias("event_id"))
    main = members.groupBy("bulletin", "sequence_id").agg(F.count("*").alias("n_events"), F.min(order).alias("main"))
    return members.join(main, ["bulletin", "sequence_id"]).select(
        "bulletin", "event_id", "sequence_id", "n_events", F.col("main.event_id").alias("main_event_id"),
        ((F.col("us") - F.col("main.us")) / DAY_US).alias("days_from_main"))
