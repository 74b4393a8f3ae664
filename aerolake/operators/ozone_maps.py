"""Hourly ozone maps: stations without a measurement are estimated from the others.

An hour's map has a value for each station at most, so it fits into one row. The
weights between all places come from the station table alone and are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.dashboard import ACTIVE_FROM, coordinates
from aerolake.operators.ozone import OZONE, observations
from aerolake.plans.load import known_measurements
from aerolake.session import staged
from aerolake.sources import tables as TB
from aerolake.sources.tables import bounded_broadcast


def distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance between two places on a sphere of radius 1 (haversine, exact for near places too)."""
    lon1, lat1, lon2, lat2 = (F.radians(c) for c in (lon1, lat1, lon2, lat2))
    half = lambda a: F.pow(F.sin(a / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(F.lit(1.0), half(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * half(lon2 - lon1))))


def located(stations: DataFrame) -> DataFrame:
    """Stations with finite coordinates: id_est, longitude, latitude, active."""
    longitude, latitude = coordinates(F.col("geom"))
    found = stations.select(F.col("id").alias("id_est"), longitude.alias("longitude"), latitude.alias("latitude"),
                            F.coalesce(F.col("lastyear") > ACTIVE_FROM, F.lit(False)).alias("active"))
    return found.where((F.abs("longitude") < float("inf")) & (F.abs("latitude") < float("inf")))


def fill_map(observed: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate each active station at every hour at which others have an observation, but it has none.

    `observed` has id_est, fecha and val, one row for each hour and station. The estimate
    is the mean weighted by the inverse square of the distance. Observations at the very same
    place, if there are any, count alone. Returns fecha, id_est, val, n_stations.
    """
    place = F.struct("id_est", "longitude", "latitude", "active")
    network = staged(located(stations).agg(F.sort_array(F.collect_list(place)).alias("network")), "station-network")  # one row
    places = bounded_broadcast(network.select(F.posexplode("network").alias("place", "at")).select("place", "at.*"))
    apart = F.transform("network", lambda p: distance(F.col("longitude"), F.col("latitude"), p["longitude"], p["latitude"]))
    goals = places.where("active").join(F.broadcast(network)).select("place", "id_est", apart.alias("distances"))
    active = goals.agg(F.collect_list("place").alias("active"))  # one row

    hours = observed.join(places.select("place", "id_est"), "id_est").groupBy("fecha").agg(
        F.collect_list(F.struct("place", F.col("val").cast("double").alias("val"))).alias("seen"))
    holes = hours.join(F.broadcast(active)).select("fecha", "seen", F.explode(F.array_except("active", "seen.place")).alias("place"))
    seen = F.transform("seen", lambda o: F.struct(o["val"].alias("val"), F.get("distances", o["place"]).alias("distance")))
    rows = holes.join(bounded_broadcast(goals), "place").select("fecha", "id_est", seen.alias("seen"))
    here = F.filter("seen", lambda o: o["distance"] == 0)
    weighted = F.transform(F.when(F.size(here) > 0, F.transform(here, lambda o: F.struct(o["val"].alias("val"), F.lit(1.0).alias("distance")))).otherwise(F.col("seen")),
                           lambda o: F.struct((o["val"] / o["distance"] / o["distance"]).alias("sum"), (1 / o["distance"] / o["distance"]).alias("weight")))
    total = lambda name: F.aggregate(f"weighted.{name}", F.lit(0.0), lambda a, b: a + b)
    return rows.select("fecha", "id_est", F.size("seen").cast("long").alias("n_stations"), weighted.alias("weighted")).select(
        "fecha", "id_est", (total("sum") / total("weight")).alias("val"), "n_stations")


def ozone_map_fill_from(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the maps of the store and of what the saved pages would add to it."""
    return fill_map(observations(known_measurements(spark, folder, [OZONE])), TB.stations(spark, folder))
