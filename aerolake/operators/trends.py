"""Long-term trends of the pollutants at every station.

The trend of a series is the median slope between its monthly means of different
years (the seasonal Kendall slope). Only equal calendar months are compared, so seasons
cancel out, and the median ignores outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import registry as R
from aerolake.operators.ozone import hourly_values
from aerolake.plans.load import known_measurements

POLLUTANTS = [v for v in R.VARIABLES if R.kind_of(v) == "cont"]


def pollutant_trends(obs: DataFrame) -> DataFrame:
    """One row per (variable, station) with two years of some month: n_slopes and slope_per_year.

    After the monthly means, a group holds one number for each year.
    """
    # All steps group within a series, so the rows travel once.
    values = hourly_values(obs.repartition("variable", "id_est"), POLLUTANTS)
    means = values.groupBy("variable", "id_est", F.year("fecha").alias("year"), F.month("fecha").alias("month")).agg(
        F.avg(F.col("val").cast("double")).alias("mean"))
    years = means.groupBy("variable", "id_est", "month").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
    pairs = years.select("variable", "id_est", "years", F.posexplode("years").alias("place", "early"))
    later = F.slice("years", F.col("place") + 2, F.size("years"))
    slopes = F.transform(later, lambda late: (late["mean"] - F.col("early.mean")) / (late["year"] - F.col("early.year")))
    return pairs.select("variable", "id_est", F.explode(slopes).alias("slope")).groupBy("variable", "id_est").agg(
        F.count("slope").alias("n_slopes"), F.median("slope").alias("slope_per_year"))


def pollutant_trends_from(spark: SparkSession, folder: str) -> DataFrame:
    """Trends over the store and what the saved pages would add to it."""
    return pollutant_trends(known_measurements(spark, folder, POLLUTANTS))
