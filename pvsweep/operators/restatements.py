"""How each plant's daily energy changed as readings arrived late.

A reading can add a value to its input and time, or replace the value of one that was filed later but
arrived before it. Both are changes of a date's energy on the day of arrival, and the energy known
on a day is the sum of all changes up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.operators import INPUT_KEY, first_by
from pvsweep.sources.keyed_table import KeyedTable

KEY = ["site_id", "date", "known_on"]
TYPES = "site_id long, date date, known_on date, age long, n_values long, energy_kwh double"


def arrival_day(received_at: str = "received_at") -> F.Column:
    return F.to_date(timecol.instant_to_utc_ntz(F.col(received_at)))


def usable_power(snapped: DataFrame, limits: DataFrame, logs_power: DataFrame) -> DataFrame:
    """``value``: the power of every listed reading, null if its current or voltage is impossible, with its arrival day."""
    d = snapped.join(limits, INPUT_KEY).join(logs_power, "site_id", "left")
    possible = F.col("i").between(F.lit(0.0), F.col("i_max")) & F.col("v").between(F.lit(0.0), F.col("v_max"))
    power = F.when(F.coalesce("logs_power", F.lit(False)), F.col("p")).otherwise(F.col("i") * F.col("v"))
    return d.select(*INPUT_KEY, "ts", "row_seq", arrival_day().alias("known_on"), F.when(possible, power).alias("value"))


def energy_history(power: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy and number of known values per plant and date, as of every day on which readings of that date arrived."""
    arrived = first_by(power, [*INPUT_KEY, "ts", "known_on"], "row_seq", ["value"])
    before = Window.partitionBy(*INPUT_KEY, "ts").orderBy("known_on").rowsBetween(Window.unboundedPreceding, -1)
    d = arrived.withColumns({"_seq": F.min("row_seq").over(before), "_old": F.min_by("value", "row_seq").over(before)})
    d = d.withColumn("_new", F.when(F.col("_seq") < F.col("row_seq"), F.col("_old")).otherwise(F.col("value")))
    zero = F.lit(0.0)
    changes = d.groupBy("site_id", F.to_date("ts").alias("date"), "known_on").agg(
        (F.count("_new") - F.count("_old")).alias("n"), F.sum(F.coalesce("_new", zero) - F.coalesce("_old", zero)).alias("p")
    )
    so_far = Window.partitionBy("site_id", "date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    d = changes.withColumns({"n_values": F.sum("n").over(so_far), "p": F.sum("p").over(so_far)})
    d = d.join(sites.select("site_id", (F.col("inv_step_min") / 60000).alias("kwh")), "site_id")
    return d.select(*KEY, "n_values", F.when(F.col("n_values") > 0, F.col("p") * F.col("kwh")).alias("energy_kwh"))


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The lasting table of :func:`energy_history` rows, one folder per arrival day."""
    return KeyedTable(spark, path, TYPES, KEY, order="age", time="known_on")


def add_arrivals(table: KeyedTable, history: DataFrame, arrivals: dict) -> None:
    """Add the rows of arrival days that ``table`` lacks; ``arrivals`` gives the number of readings of each day.

    Rows of earlier days stay as they are. Only if more readings turn up for a day that is stored
    already are its rows, and those of the days after it, written again.
    """
    names = {day: f"{day} with {n} readings" for day, n in arrivals.items()}
    applied = table.applied()
    new = [day for day, name in names.items() if name not in applied]
    if new:
        rows = history.where(F.col("known_on") >= F.lit(min(new))).withColumn("age", F.lit(-len(table.commits())).cast("long"))
        table.merge(rows.select(*table.columns), [names[day] for day in names if day >= min(new)])


def with_previous(history: DataFrame) -> DataFrame:
    """The history with the energy that was known before each row."""
    before = F.lag("energy_kwh").over(Window.partitionBy("site_id", "date").orderBy("known_on"))
    return history.select(*KEY, "n_values", "energy_kwh", before.alias("previous_kwh"))
