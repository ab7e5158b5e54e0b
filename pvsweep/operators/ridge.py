"""Gap filling by one ridge regression per input, fitted from grouped moments.

For standardised features the ridge solution depends only on per-input counts, means,
population covariances and ranges. These are one hash aggregate over the fleet; the
resulting k×k systems (k ≤ 4, one per input) are solved with native column arithmetic on
the small moments table, and the weights are joined back to score every row. The small tables
are stored first, so that Spark sees their size and joins them without shuffling the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvsweep.functions import timecol
from pvsweep.functions.rounding import round_half_even
from pvsweep.operators import INPUT_KEY
from pvsweep.operators.scan import fill_gaps
from pvsweep.sources.storage import stage

KEY_TS = INPUT_KEY + ["ts"]
RIDGE_ALPHA = 1.0
VOLTAGE_FEATURES = ("g", "t_mod", "secs")
CURRENT_FEATURES = ("v_filled", "g", "t_mod", "secs")
# A plant whose masked daytime data miss more than this percentage is filled by the models.
MODEL_FILL_ABOVE_PCT = 0.5


def with_secs(df: DataFrame) -> DataFrame:
    """Seconds since 1970-01-01 00:00 of ``ts`` read as UTC: the time feature."""
    return df.withColumn("secs", timecol.epoch_seconds(F.col("ts")))


def _training(df: DataFrame, target: str, features: Sequence[str]):
    cond = F.col(target).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def feature_moments(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Per input: training-row count and the means, deviations and covariances of the fit."""
    feats = list(features)
    t = df.where(_training(df, target, feats))
    aggs = [F.count(F.lit(1)).alias("n_train"), F.avg(target).alias("mu_y")]
    for f in feats:
        aggs += [
            F.avg(f).alias(f"mu_{f}"),
            F.stddev_pop(f).alias(f"sd_{f}"),
            (F.min(f) == F.max(f)).alias(f"const_{f}"),
            F.covar_pop(f, target).alias(f"cy_{f}"),
        ]
    for a in range(len(feats)):
        for b in range(a + 1, len(feats)):
            aggs.append(F.covar_pop(feats[a], feats[b]).alias(f"c_{feats[a]}_{feats[b]}"))
    return t.groupBy(*INPUT_KEY).agg(*aggs)


def solve_spd(df: DataFrame, a: list[list[F.Column]], b: list[F.Column], out: str) -> DataFrame:
    """Add array column ``out`` = x solving ``a x = b`` per row, for a small symmetric
    positive-definite system, by Gaussian elimination written as staged native columns.

    Each elimination stage is materialised as named columns, so the expression size grows
    linearly with the stages instead of multiplying.
    """
    k = len(b)
    names_a = [[f"_a_{i}_{j}" for j in range(k)] for i in range(k)]
    names_b = [f"_b_{i}" for i in range(k)]
    d = df.withColumns({names_a[i][j]: a[i][j] for i in range(k) for j in range(k)} | {names_b[i]: b[i] for i in range(k)})
    for p in range(k - 1):
        upd = {}
        for i in range(p + 1, k):
            factor = F.col(names_a[i][p]) / F.col(names_a[p][p])
            for j in range(p + 1, k):
                upd[names_a[i][j]] = F.col(names_a[i][j]) - factor * F.col(names_a[p][j])
            upd[names_b[i]] = F.col(names_b[i]) - factor * F.col(names_b[p])
        d = d.withColumns(upd)
    x = [None] * k
    for i in reversed(range(k)):
        acc = F.col(names_b[i])
        for j in range(i + 1, k):
            acc = acc - F.col(names_a[i][j]) * F.col(f"_x_{j}")
        d = d.withColumn(f"_x_{i}", acc / F.col(names_a[i][i]))
        x[i] = f"_x_{i}"
    d = d.withColumn(out, F.array(*[F.col(n) for n in x]))
    return d.drop(*[n for row in names_a for n in row], *names_b, *x)


def fit_models(df: DataFrame, target: str, features: Sequence[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """One ridge model per input with at least one training row.

    Returns the per-input moments with ``w`` (weights on standardised features) and
    ``scale_<f>`` (the deviation used, 1 for a constant feature).
    """
    return solve_models(feature_moments(df, target, features), features, alpha)


def solve_models(m: DataFrame, features: Sequence[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Add ``w`` and ``scale_<f>`` to rows of moments as :func:`feature_moments` gives them."""
    feats = list(features)
    k = len(feats)

    def cov(a: int, b: int):
        if a == b:
            return F.pow(F.col(f"sd_{feats[a]}"), 2)
        lo, hi = min(a, b), max(a, b)
        return F.col(f"c_{feats[lo]}_{feats[hi]}")

    scale = {f: F.when(F.col(f"const_{f}"), F.lit(1.0)).otherwise(F.col(f"sd_{f}")) for f in feats}
    live = {f: ~F.col(f"const_{f}") for f in feats}

    def entry(i: int, j: int) -> F.Column:
        # Correlation of the training rows; a constant feature's row and column are zero.
        r = F.when(live[feats[i]] & live[feats[j]], cov(i, j) / (scale[feats[i]] * scale[feats[j]])).otherwise(F.lit(0.0))
        return r + F.lit(alpha) / F.col("n_train") if i == j else r

    a = [[entry(i, j) for j in range(k)] for i in range(k)]
    rhs = [F.when(live[f], F.col(f"cy_{f}") / scale[f]).otherwise(F.lit(0.0)) for f in feats]
    m = solve_spd(m, a, rhs, "w")
    return m.withColumns(
        {f"scale_{f}": F.when(F.col(f"const_{f}"), F.lit(1.0)).otherwise(F.col(f"sd_{f}")) for f in feats}
    )


def _prediction(features: Sequence[str]) -> F.Column:
    pred = F.col("mu_y")
    for j, f in enumerate(features):
        pred = pred + F.element_at("w", j + 1) * (F.col(f) - F.col(f"mu_{f}")) / F.col(f"scale_{f}")
    return pred


def _coefficients(models: DataFrame, features: Sequence[str]) -> DataFrame:
    b = {f"b_{f}": F.element_at("w", j + 1) / F.col(f"scale_{f}") for j, f in enumerate(features)}
    m = models.withColumns(b)
    b0 = F.col("mu_y")
    for f in features:
        b0 = b0 - F.col(f"b_{f}") * F.col(f"mu_{f}")
    return m.withColumn("b0", b0)


def standardize_features(aligned: DataFrame, target: str = "v", features: Sequence[str] = VOLTAGE_FEATURES) -> DataFrame:
    """Z-scores of each feature with the training rows' mean and population deviation."""
    d = with_secs(aligned)
    m = feature_moments(d, target, features).withColumns(
        {f"scale_{f}": F.when(F.col(f"const_{f}"), F.lit(1.0)).otherwise(F.col(f"sd_{f}")) for f in features}
    )
    d = d.join(stage(m, "feature_moments"), INPUT_KEY, "left")
    return d.select(*KEY_TS, *[((F.col(f) - F.col(f"mu_{f}")) / F.col(f"scale_{f}")).alias(f"z_{f}") for f in features])


def fit_ridge(aligned: DataFrame, target: str = "v", features: Sequence[str] = VOLTAGE_FEATURES) -> DataFrame:
    """Per input: training-row count and coefficients in original units."""
    models = _coefficients(fit_models(with_secs(aligned), target, features), features)
    return models.select(*INPUT_KEY, "n_train", "b0", *[F.col(f"b_{f}") for f in features])


def _fill(df: DataFrame, target: str, features: Sequence[str], out: str) -> DataFrame:
    models = fit_models(df, target, features)
    keep = ["mu_y", "w"] + [f"mu_{f}" for f in features] + [f"scale_{f}" for f in features]
    d = df.join(stage(models.select(*INPUT_KEY, *keep), "models"), INPUT_KEY, "left")
    usable = F.col("w").isNotNull()
    for f in features:
        usable = usable & F.col(f).isNotNull()
    pred = F.when(usable, _prediction(features))
    d = d.withColumn(out, F.coalesce(F.col(target), pred)).withColumn(
        f"{out}_imputed", F.col(target).isNull() & pred.isNotNull()
    )
    return d.drop(*keep)


def impute_voltage(aligned: DataFrame) -> DataFrame:
    """``v_filled``: measured voltage, else the input model's prediction from g, t_mod and time."""
    d = _fill(with_secs(aligned), "v", VOLTAGE_FEATURES, "v_filled")
    return d.select(*KEY_TS, "v_filled", F.col("v_filled_imputed").alias("imputed"))


def impute_current(aligned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``i_filled`` from a model of the filled voltage, g, t_mod and time; ``p_filled`` to match. Columns ``keep`` stay."""
    d = _fill(with_secs(aligned), "v", VOLTAGE_FEATURES, "v_filled")
    d = _fill(d, "i", CURRENT_FEATURES, "i_filled")
    observed = F.col("i").isNotNull() & F.col("v").isNotNull()
    p = F.when(observed, F.col("p")).otherwise(F.col("i_filled") * F.col("v_filled"))
    return d.select(*KEY_TS, "i_filled", "v_filled", p.alias("p_filled"), *keep)


def null_cells(cols: Sequence[str] = ("i", "v", "p")) -> F.Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.when(F.col(c).isNull(), 1).otherwise(0)
    return total


def plant_fill_method(masked: DataFrame) -> DataFrame:
    """Per plant ``ridge`` if the rounded missing percentage of masked daytime data exceeds 0.5, else ``fill``."""
    m = masked.groupBy("site_id").agg(
        round_half_even(F.lit(100.0) * F.sum(null_cells()) / (F.lit(3.0) * F.count(F.lit(1)))).alias("m")
    )
    return m.select("site_id", F.when(F.col("m") > MODEL_FILL_ABOVE_PCT, "ridge").otherwise("fill").alias("fill_method"))


def impute(masked: DataFrame, aligned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned daytime readings: model-filled or forward/backward-filled per plant, then negatives blanked.

    ``masked`` are the masked daytime readings and ``aligned`` the same rows with weather
    attached. Each branch only processes the plants assigned to it. Columns ``keep`` of both stay with
    their rows, so that reports need not join them again.
    """
    method = stage(plant_fill_method(masked), "fill_methods")
    ridge_rows = aligned.join(method.where(F.col("fill_method") == "ridge"), "site_id", "left_semi")
    ridge = impute_current(ridge_rows, keep).select(
        *KEY_TS, F.col("i_filled").alias("i"), F.col("v_filled").alias("v"), F.col("p_filled").alias("p"), *keep, F.lit("ridge").alias("fill_method")
    )
    fill_rows = masked.join(method.where(F.col("fill_method") == "fill"), "site_id", "left_semi")
    filled = fill_gaps(fill_rows.select(*KEY_TS, "i", "v", "p", *keep), INPUT_KEY, "ts", ["i", "v", "p"]).withColumn(
        "fill_method", F.lit("fill")
    )
    out = ridge.unionByName(filled)
    return out.withColumns({c: F.when(~(F.col(c) < 0), F.col(c)) for c in ("i", "v", "p")})
