"""ARX(1) mean with EGARCH(1,1,1) errors (Nelson, 1991), fitted per series.

Model, for rows ``t = 1..N`` of one series in date order (``n = N - 1``)::

    e_t = y_t - c - phi*y_(t-1) - b1*price_t - b2*slow_t          (t >= 2)
    h_t = ln s_t^2
    h_2 = ln( sum_i 0.94^i e_(2+i)^2 / sum_i 0.94^i ),  i < min(75, n)
    h_t = omega + alpha*(|z_(t-1)| - sqrt(2/pi)) + gamma*z_(t-1) + beta*h_(t-1)
    z_t = e_t / s_t
    loglik = -1/2 * sum_(t>=2) (ln 2pi + h_t + e_t^2 / s_t^2)

The variance recursion is sequential within a series, so the parallelism is
across series: each one (a few hundred rows, one per day) is fitted by a small
quasi-Newton optimizer written in NumPy, and a task fits several in step.
Scoring the forecasts afterwards is plain Spark window arithmetic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrace.session import ship_with_tasks

ship_with_tasks(__name__)

PARAMS = ["c", "phi", "b1", "b2", "omega", "alpha", "gamma", "beta"]
SQRT_2_OVER_PI = math.sqrt(2.0 / math.pi)
LOG_2PI = math.log(2.0 * math.pi)
MIN_ROWS = 30
#: Log variances are held within these bounds while searching.
CLIP = 50.0
#: Climbs that run at once, and how far copies of the best are moved in each later round.
STARTS, LEADERS = 128, 16
WIDTHS = (8.0, 4.0, 2.0, 1.0, 0.5, 0.2)
#: Lengths of a step, and where those of each try begin.
LENGTHS, TRIES = 0.5 ** np.arange(0, 16, 1.5), np.array([0, 1, 4, 11])
#: Series that a task fits at once.
ABREAST = 8


def residuals(theta: np.ndarray, y, price, slow) -> np.ndarray:
    """Mean-equation residuals ``e_2..e_N`` for each parameter row of ``theta``."""
    c, phi, b1, b2 = (theta[:, i:i + 1] for i in range(4))
    return y[1:] - c - phi * y[:-1] - b1 * price[1:] - b2 * slow[1:]


def _start_weights(n: int) -> np.ndarray:
    w = 0.94 ** np.arange(min(75, n))
    return w / w.sum()


def _half_paths(e: np.ndarray, shape: np.ndarray, start: np.ndarray, clip: float) -> tuple[np.ndarray, np.ndarray]:
    """``-h/2`` and ``1/s`` for each row of ``e`` (one per date, a column per parameter row), from ``start``.

    A date takes few array operations on adjacent values, as this loop is much of a fit.
    """
    omega, alpha, gamma, beta = shape.T.copy()
    still = -0.5 * (omega - alpha * SQRT_2_OVER_PI)
    falling, rising = 0.5 * (alpha - gamma), -0.5 * (alpha + gamma)
    half, unit, top = np.empty_like(e), np.empty_like(e), np.full(e.shape[1], clip / 2)
    low = -top
    half[0] = np.clip(start, low, top)
    for before, now, scale, pushed in zip(half[:-1], half[1:], unit[:-1], e * np.where(e < 0, falling, rising)):
        np.exp(before, scale)
        np.multiply(scale, pushed, pushed)
        np.multiply(before, beta, now)
        np.add(now, pushed, now)
        np.add(now, still, now)
        np.minimum(now, top, now)
        np.maximum(now, low, now)
    np.exp(half[-1], unit[-1])
    return half, unit


def _sums_back(weight: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Add to each date's row of ``weight`` what the next date passes on: ``factor`` times its own sum."""
    carried = np.empty(weight.shape[1])
    for now, after, passed in zip(weight[-2::-1], weight[:0:-1], factor[-2::-1]):
        np.multiply(after, passed, carried)
        np.add(now, carried, now)
    return weight


def _side_by_side(blocks: tuple[np.ndarray, ...]) -> np.ndarray:
    """Blocks with a row per date in one array; shorter series have zeros at the end."""
    out = np.zeros((max(map(len, blocks)), sum(block.shape[1] for block in blocks)))
    end = 0
    for block in blocks:
        out[:len(block), end:end + block.shape[1]] = block
        end += block.shape[1]
    return out


def _together(searches: list, clip: float = CLIP) -> list:
    """What each search returns.  All run in step: the loops over dates that they ask for are run at once.

    A search asks for the paths of residuals by ``(residuals, shapes, starts)``, and for sums
    from the last date back by ``(weights, factors)``.
    """
    found, waiting = [None] * len(searches), {k: None for k in range(len(searches))}
    while waiting:
        asked = {2: {}, 3: {}}
        for k, answer in waiting.items():
            try:
                wanted = searches[k].send(answer)
                asked[len(wanted)][k] = wanted
            except StopIteration as end:
                found[k] = end.value
        waiting = {}
        for kind, wanted in asked.items():
            if not wanted:
                continue
            first, *others = zip(*wanted.values())
            if kind == 3:
                out = _half_paths(_side_by_side(first), *map(np.concatenate, others), clip)
            else:
                out = (_sums_back(_side_by_side(first), _side_by_side(others[0])),)
            end = 0
            for k, block in zip(wanted, first):
                waiting[k] = tuple(part[:len(block), end:end + block.shape[1]] for part in out)
                end += block.shape[1]
    return found


def _paths(theta: np.ndarray, e: np.ndarray):
    """Ask for the paths of residuals ``e`` (one row per date)."""
    w = _start_weights(len(e))
    return (yield e, theta[:, 4:], -0.5 * np.log(w @ e[:len(w)] ** 2))


def log_variance_path(theta: np.ndarray, e: np.ndarray, clip: float = math.inf) -> np.ndarray:
    """``h_2..h_N`` for each parameter row, from residuals ``e``."""
    with np.errstate(all="ignore"):
        return -2 * _together([_paths(theta, e.T)], clip)[0][0].T


def _design(y, price, slow) -> np.ndarray:
    """Regressors of the mean, a row per date."""
    return np.column_stack([np.ones(len(y) - 1), y[:-1], price[1:], slow[1:]])


def _value(theta: np.ndarray, data):
    """Log-likelihood of each parameter row, and the residuals, ``-h/2`` and ``1/s`` that it comes from."""
    e = data[0][1:, None] - _design(*data) @ theta[:, :4].T
    half, unit = yield from _paths(theta, e)
    z = e * unit
    ll = half.sum(0) - 0.5 * (len(e) * LOG_2PI + np.einsum("tr,tr->r", z, z))
    ll[~np.isfinite(ll) | (np.abs(theta[:, 7]) >= 1.0)] = -np.inf
    return ll, (e, half, unit)


def loglik(theta: np.ndarray, y, price, slow, clip: float = math.inf) -> np.ndarray:
    """Gaussian log-likelihood of each parameter row (``-inf`` where undefined)."""
    with np.errstate(all="ignore"):
        return _together([_value(np.atleast_2d(theta), (y, price, slow))], clip)[0][0]


def _slope(theta: np.ndarray, path: tuple[np.ndarray, ...], data, clip: float = CLIP):
    """Derivatives of each row's log-likelihood by all parameters, from what ``_value`` found along its path.

    What a date's log variance adds to the likelihood, through all later dates, is summed
    from the last date back; the derivatives follow from it for all dates at once.
    """
    e, half, unit = path
    w = _start_weights(len(e))
    alpha, gamma, beta = theta[:, 5:].T
    z = e * unit
    tilt = np.where(e < 0, gamma - alpha, gamma + alpha)
    inside = np.abs(half[1:]) < clip / 2
    factor = np.zeros_like(e)
    factor[:-1] = (beta - 0.5 * (tilt * z)[:-1]) * inside
    weight, = yield 0.5 * (z * z - 1), factor
    later = weight[1:] * inside
    first = w[:, None] * e[:len(w)]
    by_residual = -z * unit
    by_residual[:-1] += later * (tilt * unit)[:-1]
    by_residual[:len(w)] += weight[0] * 2 / np.sum(first * e[:len(w)], axis=0) * first
    total = later.sum(0)
    return np.column_stack([
        -by_residual.T @ _design(*data), total, np.einsum("tr,tr->r", later, np.abs(z[:-1])) - SQRT_2_OVER_PI * total,
        np.einsum("tr,tr->r", later, z[:-1]), -2 * np.einsum("tr,tr->r", later, half[:-1])])


def _value_and_slope(theta: np.ndarray, data, clip: float = CLIP):
    """Log-likelihood of each parameter row and its derivatives by all parameters."""
    value, path = yield from _value(theta, data)
    return value, (yield from _slope(theta, path, data, clip))


def loglik_gradient(theta: np.ndarray, y, price, slow, clip: float = CLIP) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each parameter row and its derivatives by all parameters."""
    with np.errstate(all="ignore"):
        return _together([_value_and_slope(theta, (y, price, slow), clip)], clip)[0]


def _climb(theta: np.ndarray, scale: np.ndarray, data, steps: int = 40):
    """Raise the likelihood of every parameter row by up to ``steps`` BFGS steps.

    A row takes the longest step along its way that raises its likelihood enough.  Shorter
    ones are tried only if longer ones fail, while the other rows go on with their next step.
    """
    runs, eye = len(theta), np.eye(8)
    curve = np.repeat(eye[None], runs, axis=0)
    fresh = np.ones(runs, bool)
    value, slope = yield from _value_and_slope(theta, data)
    left = np.where(np.isfinite(value) & np.isfinite(slope).all(1), steps, 0)
    tries, way, gain = np.zeros(runs, int), np.zeros((runs, 8)), np.zeros(runs)
    while len(at := np.flatnonzero(left)):
        new = at[tries[at] == 0]
        up = slope[new] * scale
        way[new] = np.einsum("rij,rj->ri", curve[new], up)
        gain[new] = np.sum(way[new] * up, axis=1)
        n_lengths = np.diff(TRIES)[tries[at]]
        row = np.repeat(at, n_lengths)
        length = LENGTHS[np.arange(len(row)) + np.repeat(TRIES[tries[at]] - np.cumsum(n_lengths) + n_lengths, n_lengths)]
        step = length[:, None] * (way[row] * scale)
        reached, path = yield from _value(theta[row] + step, data)
        good = np.flatnonzero(reached >= value[row] + 1e-4 * length * gain[row])
        moved, longest = np.unique(row[good], return_index=True)
        good = good[longest]
        tries[at] += 1
        tries[moved] = 0
        # A row that is stuck starts again along its slope, and stops if that fails too.
        stuck = at[tries[at] == len(TRIES) - 1]
        left[moved] -= 1
        left[stuck] = np.where(fresh[stuck], 0, left[stuck] - 1)
        curve[stuck], fresh[stuck], tries[stuck] = eye, True, 0

        at, step, now = moved, step[good], reached[good]
        turned = yield from _slope(theta[at] + step, tuple(part.take(good, 1) for part in path), data)
        s, d = step / scale, (slope[at] - turned) * scale
        bend = np.sum(s * d, axis=1)
        sound = np.isfinite(turned).all(1)
        curved = sound & (bend > 1e-12)
        r = np.where(curved, 1 / np.where(curved, bend, 1), 0)[:, None]
        turn = np.einsum("rij,rj->ri", curve[at], np.where(curved[:, None], d, 0))
        bent = 0.5 * r * (1 + r * np.sum(turn * d, axis=1)[:, None]) * s - r * turn
        outer = s[:, :, None] * bent[:, None, :]
        curve[at] += outer + outer.transpose(0, 2, 1)
        fresh[at] = False
        small = now - value[at] < 1e-7
        theta[at], value[at], slope[at] = theta[at] + step, now, turned
        left[at[small & ~sound]] = 0
        again = at[small & sound]
        curve[again], fresh[again] = eye, True
    return theta, value


def _search(y: np.ndarray, price: np.ndarray, slow: np.ndarray):
    """Maximum-likelihood fit of one series, as a search for ``_together``.

    The likelihood has kinks and many local maxima, so ``STARTS`` climbs run at once,
    first from parameters spread over the plausible range and then from changed copies
    of the best ones.  ``converged`` tells that several climbs ended at the best value.
    """
    n = len(y) - 1
    out = {"n": n, "converged": False, **{p: None for p in PARAMS},
           "loglik": None, "aic": None, "bic": None}
    if n < MIN_ROWS:
        return out
    design = np.column_stack([np.ones(n), y[:-1], price[1:], slow[1:]])
    coef, *_ = np.linalg.lstsq(design, y[1:], rcond=None)
    resid = y[1:] - design @ coef
    var = float(np.mean(resid ** 2))
    if not var > 0:
        return out
    # Search on centred regressors, whose coefficients hardly depend on each other.
    centre = np.array([y[:-1].mean(), price[1:].mean(), slow[1:].mean()])
    data = (y, price - centre[1], slow - centre[2])
    spread = np.sqrt(np.maximum(var / np.maximum(np.sum((design[:, 1:] - centre) ** 2, axis=0), 1e-12), 1e-12))
    scale = np.concatenate([[math.sqrt(var / n)], spread, [0.1, 0.05, 0.05, 0.02]])
    shifted = np.concatenate([[coef[0] + coef[2:] @ centre[1:]], coef[1:]])

    pick = np.random.default_rng(0)
    # Half the climbs begin where large residuals calm a lasting variance: the highest maxima
    # often lie there, but are narrow.
    calm = np.arange(STARTS) % 2 == 0
    beta = np.where(calm, pick.uniform(0.93, 0.99, STARTS), pick.uniform(-0.98, 0.98, STARTS))
    alpha = np.where(calm, pick.uniform(-0.25, -0.1, STARTS), pick.uniform(-0.2, 0.8, STARTS))
    theta = np.column_stack([
        shifted + scale[:4] * pick.normal(0, 2, (STARTS, 4)), (1 - beta) * (math.log(var) + pick.normal(0, 0.3, STARTS)),
        alpha, pick.normal(0, 0.1, STARTS), beta])
    theta, value = yield from _climb(theta, scale, data)
    for width in WIDTHS:
        # Copies are changed in some parameters each; the best rows stay as they are.
        changed = theta[np.argsort(-value)[np.arange(STARTS) % LEADERS]]
        part = pick.random((STARTS, 8)) < 0.5
        changed[LEADERS:] += (width * scale * pick.normal(0, 1, (STARTS, 8)) * part)[LEADERS:]
        changed[:, 7] = np.clip(changed[:, 7], -0.999, 0.999)
        theta, value = yield from _climb(changed, scale, data)
    if not np.isfinite(value).any():
        return out
    best = theta[np.argmax(value)].copy()
    best[0] -= best[2:4] @ centre[1:]
    ll = float(loglik(best, y, price, slow)[0])
    if not np.isfinite(ll):
        return out
    out.update({p: float(v) for p, v in zip(PARAMS, best)})
    out.update({"loglik": ll, "aic": 16.0 - 2.0 * ll, "bic": 8.0 * math.log(n) - 2.0 * ll,
                "converged": bool(np.sum(value > value.max() - 0.01) >= 3)})
    return out


def fit_series(y: np.ndarray, price: np.ndarray, slow: np.ndarray) -> dict:
    """Maximum-likelihood fit of one series; see the module docstring."""
    return fit_many([(y, price, slow)])[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[dict]:
    """The fit of each series of ``(y, price, slow)``; none depends on the others."""
    with np.errstate(all="ignore"):
        return [fit for k in range(0, len(series), ABREAST)
                for fit in _together([_search(*one) for one in series[k:k + ABREAST]])]


FIT_COLUMNS = [*PARAMS, "loglik", "n", "aic", "bic", "converged"]


def _key_schema(df: DataFrame, keys: list[str]) -> list[str]:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [f"{k} {types[k]}" for k in keys]


def fit_arx_egarch(inputs: DataFrame, y: str = "y", x: tuple[str, str] = ("price", "slow"),
                   by: list[str] | None = None) -> DataFrame:
    """Fit every series of ``inputs`` (one row per ``(*by, date)``)."""
    keys = list(by or [])
    schema = ", ".join(_key_schema(inputs, keys)
                       + [f"{p} double" for p in PARAMS]
                       + ["loglik double", "n bigint", "aic double", "bic double",
                          "converged boolean"])
    cols = [*keys, "date", F.col(y).cast("double").alias("_y"),
            F.col(x[0]).cast("double").alias("_p"), F.col(x[1]).cast("double").alias("_s")]

    def fit(batches):
        for pdf in batches:
            fits = fit_many([tuple(np.asarray(row[c], float) for c in ("_y", "_p", "_s")) for row in pdf.to_dict("records")])
            yield pd.concat([pdf[keys].reset_index(drop=True), pd.DataFrame(fits, columns=FIT_COLUMNS)], axis=1)

    # One row per series, so that a task can fit several at once.
    series = (inputs.select(*cols).groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("date", "_y", "_p", "_s"))).alias("_rows")).filter(F.size("_rows") > 0))
    if keys:
        # The input is tiny but each fit is slow, so series are dealt evenly over all task slots.
        series = series.repartition(3 * inputs.sparkSession.sparkContext.defaultParallelism)
    return series.select(*keys, *(F.col(f"_rows.{c}").alias(c) for c in ("_y", "_p", "_s"))).mapInPandas(fit, schema)


def residual_paths(inputs: DataFrame, params: DataFrame, y: str = "y",
                   x: tuple[str, str] = ("price", "slow"),
                   by: list[str] | None = None) -> DataFrame:
    """Per series and date: the fitted residual and conditional volatility.

    The first row of a series has no residual.  Series without parameters
    are left out.
    """
    keys = list(by or [])
    joined = inputs.join(params.filter(F.col("omega").isNotNull()).select(*keys, *PARAMS),
                         keys, "inner")
    schema = ", ".join(_key_schema(inputs, keys)
                       + ["date date", "residual double", "volatility double"])

    def path(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        theta = pdf[PARAMS].iloc[0].to_numpy(float)[None, :]
        yy, pp, ss = (pdf[c].to_numpy(float) for c in (y, *x))
        e = residuals(theta, yy, pp, ss)
        h = log_variance_path(theta, e)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(pdf)))
        out["date"] = pdf["date"].to_numpy()
        out["residual"] = np.concatenate([[np.nan], e[0]])
        out["volatility"] = np.concatenate([[np.nan], np.exp(h[0] / 2.0)])
        return out[[*keys, "date", "residual", "volatility"]]

    return joined.groupBy(*keys).applyInPandas(path, schema)


def model_inputs(activity: DataFrame, prices: DataFrame, activity_lead: int = 1,
                 price_lead: int = 10, by: list[str] | None = None) -> DataFrame:
    """The shifted, aligned and complete table for the volatility model.

    ``activity`` has ``(*by, date, market, avg_speed, slow_count, fast_count)``
    and ``prices`` ``(market, date, adjusted_price)``.  On each series' rows
    in date order: ``y`` is the moving count ``activity_lead`` rows later,
    ``speed_ahead`` the mean speed as far ahead, ``y_ahead`` the moving count
    one row further, ``slow`` the idle count.  On the prices of the market
    named on the series' latest row, ``price`` is the price ``price_lead`` rows
    later.  Rows are the price dates that have activity values; rows with a
    missing price, ``y``, ``speed_ahead`` or ``slow`` are left out (``y_ahead``
    may be missing).
    """
    keys = list(by or [])
    w = Window.partitionBy(*keys).orderBy("date")
    shifted = activity.select(
        *keys, "date",
        F.lead("fast_count", activity_lead).over(w).alias("y"),
        F.lead("avg_speed", activity_lead).over(w).alias("speed_ahead"),
        F.lead("fast_count", activity_lead + 1).over(w).alias("y_ahead"),
        F.col("slow_count").alias("slow"))
    market = activity.groupBy(*keys).agg(F.max_by("market", "date").alias("market"))
    pw = Window.partitionBy("market").orderBy("date")
    led = prices.select("market", "date",
                        F.lead("adjusted_price", price_lead).over(pw).alias("price"))
    out = (market.join(led, "market", "inner").join(shifted, [*keys, "date"], "inner")
           .na.drop(subset=["price", "y", "speed_ahead", "slow"]))
    return out.select(*keys, "date", "price", "y", "slow", "speed_ahead", "y_ahead")


def _scoring_rows(inputs: DataFrame, params: DataFrame, keys: list[str]):
    """Inputs with their series' parameters and fitted residual, on the rows
    that have ``y_ahead`` (the rows the forecasts are scored on)."""
    w = Window.partitionBy(*keys).orderBy("date")
    p = params.filter(F.col("omega").isNotNull()).select(*keys, *PARAMS)
    df = inputs.join(p, keys, "inner")
    df = df.withColumn("_resid", F.col("y") - F.col("c") - F.col("phi") * F.lag("y").over(w)
                       - F.col("b1") * F.col("price") - F.col("b2") * F.col("slow"))
    return df.filter(F.col("y_ahead").isNotNull()), w


def forecast_mean(inputs: DataFrame, params: DataFrame, causal: bool = False,
                  by: list[str] | None = None) -> DataFrame:
    """In-sample mean forecast, moved one row later: ``(*by, date, forecast)``.

    ``forecast = lag(c + phi*y_ahead + b1*price + b2*slow, 1)``.  By default
    the "lagged" term is the value two rows ahead (``y_ahead``), so the
    in-sample forecast sees the future; ``causal=True`` uses ``y`` one row
    earlier instead.
    """
    keys = list(by or [])
    df, w = _scoring_rows(inputs, params, keys)
    previous = F.lag("y").over(w) if causal else F.col("y_ahead")
    df = df.withColumn("_mean", F.col("c") + F.col("phi") * previous
                       + F.col("b1") * F.col("price") + F.col("b2") * F.col("slow"))
    return df.select(*keys, "date", F.lag("_mean").over(w).alias("forecast"))


def forecast_variance(inputs: DataFrame, params: DataFrame, textbook: bool = False,
                      window: int = 80, by: list[str] | None = None) -> DataFrame:
    """In-sample variance forecast, moved one row later: ``(*by, date, variance)``.

    With ``v`` the trailing sample variance of ``y`` over ``window`` rows and
    ``e = residual / v``: ``variance = lag(exp(omega + alpha*(|e| - sqrt(2/pi))
    + gamma*|e| + beta*ln v), 1)``.  ``textbook=True`` scales the residual by
    ``sqrt(v)`` and uses the signed ``gamma*e`` term.  A flat stretch
    (``v = 0``) gives null rather than an error.
    """
    keys = list(by or [])
    df, w = _scoring_rows(inputs, params, keys)
    rw = w.rowsBetween(1 - window, 0)
    df = df.withColumn("_v", F.when(F.count("y").over(rw) == window, F.var_samp("y").over(rw)))
    if textbook:
        e = F.try_divide(F.col("_resid"), F.sqrt("_v"))
        asym = F.col("gamma") * e
    else:
        e = F.try_divide(F.col("_resid"), F.col("_v"))
        asym = F.col("gamma") * F.abs(e)
    log_v = F.when(F.col("_v") > 0, F.log("_v"))
    df = df.withColumn("_var", F.exp(F.col("omega") + F.col("alpha") * (F.abs(e) - SQRT_2_OVER_PI)
                                     + asym + F.col("beta") * log_v))
    return df.select(*keys, "date", F.lag("_var").over(w).alias("variance"))


def forecast_table(mean: DataFrame, variance: DataFrame,
                   by: list[str] | None = None) -> DataFrame:
    """Final ``(*by, date, forecast, volatility)`` table, rows with two finite values only."""
    keys = list(by or [])
    out = mean.join(variance, [*keys, "date"], "inner")
    out = out.select(*keys, "date", "forecast", F.sqrt("variance").alias("volatility"))
    endless = F.lit(float("inf"))  # above it there is only NaN
    return out.filter((F.abs("forecast") < endless) & (F.abs("volatility") < endless))


def score_forecasts(inputs: DataFrame, params: DataFrame, causal: bool = False,
                    textbook: bool = False, window: int = 80,
                    by: list[str] | None = None) -> DataFrame:
    """Mean and volatility forecasts of fitted series in one table."""
    return forecast_table(forecast_mean(inputs, params, causal, by),
                          forecast_variance(inputs, params, textbook, window, by), by)
