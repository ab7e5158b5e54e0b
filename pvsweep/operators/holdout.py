"""How far imputed voltages and currents lie from the truth, measured on hidden readings.

Every fifth observed reading of an input is hidden and filled again by both methods that the
cleaning job chooses between. The models never see the hidden values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.operators import INPUT_KEY
from pvsweep.operators.ridge import KEY_TS, impute_current
from pvsweep.operators.scan import fill_gaps, place_in_series

HIDE_EVERY = 5


def hide_readings(aligned: DataFrame, every: int = HIDE_EVERY) -> DataFrame:
    """``aligned`` with ``i``, ``v`` and ``p`` blanked in every ``every``-th row that has a voltage.

    ``true_i`` and ``true_v`` keep the blanked values and are null in all other rows.
    """
    observed = place_in_series(aligned.where("v is not null"), INPUT_KEY, "ts")
    observed = observed.withColumn("hidden", F.col("place") % every == every - 1).drop("place")
    d = observed.unionByName(aligned.where("v is null").withColumn("hidden", F.lit(False)))
    values = {f"true_{c}": F.when(F.col("hidden"), F.col(c)) for c in ("i", "v")}
    return d.withColumns(values).withColumns({c: F.when(~F.col("hidden"), F.col(c)) for c in ("i", "v", "p")}).drop("hidden")


def imputation_errors(rows: DataFrame) -> DataFrame:
    """Mean absolute and root mean square error per input, curve and method.

    ``rows`` comes from :func:`hide_readings`. Hidden cells that a method leaves empty count in
    ``n_hidden`` alone; the errors are null if it filled none. The hidden values stay with their rows
    through both methods, so that they are never joined again.
    """
    truth = ["true_i", "true_v"]
    ridge = impute_current(rows, truth).select(*INPUT_KEY, F.lit("ridge").alias("method"), F.col("i_filled").alias("i"), F.col("v_filled").alias("v"), *truth)
    fill = fill_gaps(rows.select(*KEY_TS, "i", "v", *truth), INPUT_KEY, "ts", ["i", "v"]).select(*INPUT_KEY, F.lit("fill").alias("method"), "i", "v", *truth)
    cells = F.array(*[F.struct(F.lit(c.upper()).alias("curve"), F.col(f"true_{c}").alias("truth"), F.col(c).alias("filled")) for c in ("i", "v")])
    both = ridge.unionByName(fill).select(*INPUT_KEY, "method", F.inline(cells)).where("truth is not null")
    error = F.col("filled") - F.col("truth")
    return both.groupBy(*INPUT_KEY, "curve", "method").agg(
        F.count("truth").alias("n_hidden"), F.count("filled").alias("n_filled"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
