"""Data-quality profiles: schemas, summary statistics, missing and non-finite
values, box-plot figures and correlations.

Each profile is one (or a few) global aggregates whose partial results are
merged after the shuffle; only fixed-size results (a row per column, a few
scalars, a column-by-column matrix) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtide.functions.columns import capture_date, is_finite_sql, quoted, sql_string
from flowtide.schema import DAY, KEY, SILVER_NUMERIC

_INF = float("inf")


def schema_report(df: DataFrame, skip: Sequence[str] = KEY) -> DataFrame:
    """Position (from 1), name and simple SQL type of each column."""
    fields = [f for f in df.schema.fields if f.name not in set(skip)]
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string")


def stack_columns(df: DataFrame, entries: Sequence[tuple[str, str]], names: str,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and entry: each entry is a column name and SQL text
    of its value(s). The per-column profiles group this long form by column
    name, so one small aggregate (combined map-side before the shuffle)
    serves every column, instead of one very wide aggregate."""
    body = ", ".join(f"{sql_string(name)}, {value}" for name, value in entries)
    return df.selectExpr(*[quoted(k) for k in keep], f"stack({len(entries)}, {body}) AS ({names})")


def describe_columns(df: DataFrame, columns: Sequence[str] = SILVER_NUMERIC) -> DataFrame:
    """Count, mean, sample deviation, min and max of the finite values of each
    column, taken as double; null, NaN and infinities are ignored."""
    long = stack_columns(df, [(c, f"CAST({quoted(c)} AS DOUBLE)") for c in columns], "column_name, value")
    v = F.expr(f"CASE WHEN {is_finite_sql('value')} THEN value END")
    return long.groupBy("column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


#: Size of the quantile sketches of daily profiles; their rank error is below 0.5 %.
DAILY_SKETCH_SIZE = 2000


def daily_profiles(df: DataFrame, columns: Sequence[str] = SILVER_NUMERIC, day: str = DAY) -> DataFrame:
    """One profile per day and column that can be merged with those of other days: all
    rows, nulls, and the count, sum, extremes and a quantile sketch of the finite values.

    Rows are grouped by day alone and columns become rows afterwards. Groups with sketches
    are sorted once a task has more than 128 of them, as it would with one per day and column.
    """
    wide = df.selectExpr(quoted(day), *(f"CAST({quoted(c)} AS DOUBLE) AS value{i}" for i, c in enumerate(columns)))
    finite = wide.select("*", *(F.expr(f"CASE WHEN {is_finite_sql(f'value{i}')} THEN value{i} END").alias(f"finite{i}")
                                for i in range(len(columns))))
    profile = ("struct(count(*) AS flows, count_if(value{0} IS NULL) AS nulls, count(finite{0}) AS n, sum(finite{0}) AS total, "
               "min(finite{0}) AS min_value, max(finite{0}) AS max_value, kll_sketch_agg_double(finite{0}, {1}) AS sketch)")
    days = finite.groupBy(day).agg(*(F.expr(profile.format(i, DAILY_SKETCH_SIZE)).alias(f"profile{i}")
                                     for i in range(len(columns))))
    return stack_columns(days, [(c, f"profile{i}") for i, c in enumerate(columns)], "column_name, profile", [day]).select(
        day, "column_name", "profile.*")


def weekly_profiles(profiles: DataFrame, day: str = DAY) -> DataFrame:
    """Daily profiles merged by week, from Monday on. Days without a real date are left out.

    Quartiles are values of the week within about half a percent of the exact rank. Sums are added
    in the order of days, so the other columns don't depend on how the profiles are stored.
    """
    totals = F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct(day, "total"))))
    weeks = (profiles.withColumn("week_start", F.date_trunc("week", capture_date(day)).cast("date"))
             .where("week_start IS NOT NULL").groupBy("week_start", "column_name").agg(
                 *(F.sum(c).alias(c) for c in ("flows", "nulls", "n")),
                 F.aggregate(totals, F.lit(0.0), lambda sum_, one: sum_ + one["total"]).alias("total"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                 F.kll_merge_agg_double("sketch").alias("sketch")))
    quartiles = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(
        "sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
    return weeks.withColumn("q", quartiles).select(
        "week_start", "column_name", "flows", "nulls", "n", F.try_divide("total", "n").alias("mean"),
        "min_value", "max_value", *(F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))))


def null_counts(df: DataFrame, skip: Sequence[str] = KEY) -> DataFrame:
    """Columns with at least one null, with how many. NaN is a value, not a null."""
    cols = [c for c in df.columns if c not in set(skip)]
    long = stack_columns(df, [(c, f"{quoted(c)} IS NULL") for c in cols], "column_name, is_null")
    return (long.groupBy("column_name").agg(F.count_if("is_null").alias("nulls"))
            .where(F.col("nulls") > 0))


def nonfinite_counts(df: DataFrame, columns: Sequence[str] = SILVER_NUMERIC) -> DataFrame:
    """Per numeric column with any NaN or infinity: counts of NaN, +inf and -inf."""
    long = stack_columns(df, [(c, f"CAST({quoted(c)} AS DOUBLE)") for c in columns], "column_name, value")
    v = F.col("value")
    return (long.groupBy("column_name").agg(
        F.count_if(F.isnan(v)).alias("nan_count"),
        F.count_if(v == F.lit(_INF)).alias("pos_inf_count"),
        F.count_if(v == F.lit(-_INF)).alias("neg_inf_count"))
        .where((F.col("nan_count") + F.col("pos_inf_count") + F.col("neg_inf_count")) > 0))


def filter_audit(df: DataFrame, predicate) -> DataFrame:
    """Rows in, kept and dropped by a cleaning predicate, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("rows_in"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_kept")).select(
        "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any n rows, or the first n in the given order (a bounded top-n)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# ---------------------------------------------------------------- quantiles

# Rank accuracy of the approximate quantile sketch used to narrow the search.
SKETCH_ACCURACY = 10_000
# Most rows of a value band whose distinct values are brought to the driver.
MAX_BAND_ROWS = 200_000


def _ranks_from_counts(rows, ranks: Sequence[int], below: int = 0) -> dict[int, float]:
    out: dict[int, float] = {}
    todo = sorted(set(ranks))
    pos = below
    for row in rows:
        c = row["c"]
        while todo and pos + c > todo[0]:
            out[todo.pop(0)] = float(row["v"])
        pos += c
        if not todo:
            break
    return out


def exact_order_statistics(df: DataFrame, column: str, ranks: Sequence[int],
                           n: int | None = None) -> dict[int, float]:
    """Values at the given 0-based ranks of the non-null values, sorted ascending
    with NaN last.

    Distributed and memory-bounded. When the column holds at most
    ``MAX_BAND_ROWS`` values, its distinct values with their counts settle all
    ranks at once. Otherwise each rank gets a value band, narrowed round by
    round with approximate quantile sketches taken over the band alone, until
    the band holds at most ``MAX_BAND_ROWS`` rows; its distinct values with
    their counts (a bounded table) then give the exact rank. Every round
    handles all ranks in two passes over the one column: one aggregate of one
    sketch per rank, one of the counts that place the new bands.
    """
    x = F.col(quoted(column)).cast("double")
    base = df.select(x.alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = base.count()
    if n <= MAX_BAND_ROWS:
        rows = base.groupBy("v").agg(F.count(F.lit(1)).alias("c")).orderBy("v").collect()
        return _ranks_from_counts(rows, ranks)
    n -= base.where(F.isnan("v")).count()
    base = base.where(~F.isnan("v"))
    out: dict[int, float] = {r: math.nan for r in ranks if r >= n}
    ranks = [r for r in ranks if r < n]
    # per rank: [lo, hi, rows below lo, rows in band]
    bands = {r: [-_INF, _INF, 0, n] for r in sorted(set(ranks))}
    eps = 2.0 / SKETCH_ACCURACY
    v = F.col("v")
    while bands:
        small = [r for r, b in bands.items() if b[3] <= MAX_BAND_ROWS]
        for r in small:
            lo, hi, below, _ = bands.pop(r)
            rows = (base.where((v >= F.lit(lo)) & (v <= F.lit(hi))).groupBy("v")
                    .agg(F.count(F.lit(1)).alias("c")).orderBy("v").collect())
            out.update(_ranks_from_counts(rows, [r], below))
        if not bands:
            break
        keys = list(bands)
        sketches = []
        for i, r in enumerate(keys):
            lo, hi, below, size = bands[r]
            p = (r - below) / max(size - 1, 1)
            inside = F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), v)
            sketches.append(F.percentile_approx(inside, [max(0.0, p - eps), min(1.0, p + eps)],
                                                SKETCH_ACCURACY).alias(f"q{i}"))
        qs = base.agg(*sketches).first()
        counts = []
        for i, r in enumerate(keys):
            new_lo, new_hi = qs[f"q{i}"]
            counts += [F.count_if(v < F.lit(new_lo)).alias(f"b{i}"),
                       F.count_if(v <= F.lit(new_hi)).alias(f"le{i}")]
        cnt = base.agg(*counts).first()
        for i, r in enumerate(keys):
            lo, hi, below, size = bands[r]
            new_lo, new_hi = qs[f"q{i}"]
            b, le = cnt[f"b{i}"], cnt[f"le{i}"]
            if b <= r < le and le - b < size:
                bands[r] = [new_lo, new_hi, b, le - b]
            else:
                # the sketch missed or cannot narrow (heavy ties): settle the rank
                # from the band's distinct values, which are then few
                band = base.where((v >= F.lit(lo)) & (v <= F.lit(hi)))
                out[r] = _rank_in_band(band, r - below)
                bands.pop(r)
    return out


def _rank_in_band(band: DataFrame, r: int) -> float:
    counts = band.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # distinct values of a band that resists narrowing are few (heavy ties)
    pos = 0
    for row in counts.orderBy("v").toLocalIterator():
        if pos + row["c"] > r:
            return float(row["v"])
        pos += row["c"]
    raise ValueError("rank outside the band")


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list]:
    """Count of non-null values and quantiles with linear interpolation between
    order statistics (rank ``p * (n - 1)``)."""
    n = df.agg(F.count(F.col(quoted(column))).alias("n")).first()["n"]
    if n == 0:
        return 0, [None for _ in probs]
    need = []
    for p in probs:
        h = p * (n - 1)
        need += [math.floor(h), math.ceil(h)]
    vals = exact_order_statistics(df, column, need, n)
    qs = []
    for p in probs:
        h = p * (n - 1)
        lo, hi = vals[math.floor(h)], vals[math.ceil(h)]
        qs.append(lo + (h - math.floor(h)) * (hi - lo))
    return n, qs


def _box_from_quartiles(df: DataFrame, column: str, n: int, q1, med, q3, whisker: float) -> DataFrame:
    spark = df.sparkSession
    schema = ("n bigint, q1 double, median double, q3 double, iqr double, lower_fence double, "
              "upper_fence double, lower_whisker double, upper_whisker double, outliers bigint")
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    lf, uf = q1 - whisker * iqr, q3 + whisker * iqr
    x = F.col(quoted(column)).cast("double")
    w = df.agg(
        F.min(F.when(x >= F.lit(lf), x)).alias("lw"),
        F.max(F.when(x <= F.lit(uf), x)).alias("uw"),
        F.count_if((x < F.lit(lf)) | (x > F.lit(uf))).alias("out"),
    ).first()
    return spark.createDataFrame(
        [(n, float(q1), float(med), float(q3), float(iqr), float(lf), float(uf),
          None if w["lw"] is None else float(w["lw"]),
          None if w["uw"] is None else float(w["uw"]), int(w["out"]))], schema)


def box_summary(df: DataFrame, column: str = "Flow_Duration", whisker: float = 1.5) -> DataFrame:
    """Box-plot figures with exact interpolated quartiles: quartiles, IQR, fences,
    whiskers (most extreme values inside the fences) and the outlier count."""
    n, (q1, med, q3) = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    return _box_from_quartiles(df, column, n, q1, med, q3, whisker)


def approx_box_summary(df: DataFrame, column: str = "Flow_Duration", whisker: float = 1.5,
                       accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Box-plot figures from sketched quartiles (values present in the column,
    rank error at most n / accuracy); the rest is exact given those quartiles."""
    x = F.col(quoted(column)).cast("double")
    r = df.agg(F.count(x).alias("n"),
               F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q")).first()
    if r["n"] == 0:
        return _box_from_quartiles(df, column, 0, None, None, None, whisker)
    q1, med, q3 = r["q"]
    return _box_from_quartiles(df, column, r["n"], q1, med, q3, whisker)


def fences(df: DataFrame, column: str = "Flow_Duration", whisker: float = 1.5) -> tuple[float, float] | None:
    _, (q1, _, q3) = exact_quantiles(df, column, [0.25, 0.5, 0.75])
    if q1 is None:
        return None
    iqr = q3 - q1
    return q1 - whisker * iqr, q3 + whisker * iqr


def outlier_rows(df: DataFrame, column: str = "Flow_Duration", whisker: float = 1.5,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value lies strictly outside the box-plot fences; nothing is removed."""
    f = fences(df, column, whisker)
    x = F.col(quoted(column)).cast("double")
    if f is None:
        return df.select(*keep, x.alias("value")).where(F.lit(False))
    lf, uf = f
    return df.select(*keep, x.alias("value")).where(
        (F.col("value") < F.lit(lf)) | (F.col("value") > F.lit(uf)))


# ------------------------------------------------------------- correlations

def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, as ``(col_a, col_b, r)``.

    Rows must hold only finite values. MLlib computes the centred covariance in
    one distributed tree aggregation; the column-by-column matrix is the only
    thing that reaches the driver. r is 1.0 on the diagonal and null off it when
    a column is constant or fewer than two rows exist.
    """
    columns = list(columns)
    spark = df.sparkSession
    arr = "array(" + ", ".join(f"CAST({quoted(c)} AS DOUBLE)" for c in columns) + ")"
    vec = df.select(array_to_vector(F.expr(arr)).alias("v"))
    k = len(columns)
    if len(vec.take(2)) < 2:
        rows = [(a, b, 1.0 if i == j else None) for i, a in enumerate(columns)
                for j, b in enumerate(columns)]
    else:
        m = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
        rows = []
        for i in range(k):
            for j in range(k):
                r = float(m[i][j])
                rows.append((columns[i], columns[j],
                             1.0 if i == j else (None if math.isnan(r) else r)))
    schema = T.StructType([T.StructField("col_a", T.StringType()),
                           T.StructField("col_b", T.StringType()),
                           T.StructField("r", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Columns ranked by |r| with the target; constant columns (null r) rank last.

    Sample covariance and deviations per column (numerically stable co-moment
    updates) from the long form grouped by column, so no matrix is built.
    """
    t = f"CAST({quoted(target)} AS DOUBLE)"
    long = stack_columns(df.selectExpr("*", f"{t} AS _target"),
                  [(c, f"CAST({quoted(c)} AS DOUBLE)") for c in columns],
                  "column_name, value", keep=["_target"])
    stats = long.groupBy("column_name").agg(
        F.covar_samp("value", "_target").alias("cv"), F.stddev_samp("value").alias("sd"),
        F.stddev_samp("_target").alias("st"))
    r = F.when(F.col("sd") * F.col("st") > 0, F.col("cv") / (F.col("sd") * F.col("st")))
    long = stats.select("column_name", r.alias("r")).withColumn("abs_r", F.abs("r"))
    # |r| is ranked at 12 decimals, so columns that are copies of each other
    # (equal |r| up to rounding noise) tie and are ordered by name
    w = Window.orderBy(F.round("abs_r", 12).desc_nulls_last(), F.col("column_name").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


# -------------------------------------------------------------------- drift

def feature_drift(known: DataFrame, new: DataFrame, features: Sequence[str], parts: int = 256) -> DataFrame:
    """How far each feature's distribution in ``new`` lies from that in ``known``.

    One row per feature: the rows and the mean of either side, and ``drift``, the
    largest difference between the shares of rows with at most the same value (0
    for equal distributions, 1 for separate ranges). Values must be finite.

    Equal values are counted together first. A feature's distinct values are then cut
    into ``parts`` ranges of about equal size; each range is summed up on its own and
    starts from the totals of the ranges below it.
    """
    columns = [(c, f"CAST({quoted(c)} AS DOUBLE)") for c in features]
    side = lambda df, a, b: stack_columns(df, columns, "feature, value").select(
        "feature", "value", F.lit(a).alias("known"), F.lit(b).alias("new"))
    counts = (side(known, 1, 0).unionByName(side(new, 0, 1)).groupBy("feature", "value")
              .agg(F.sum("known").alias("known"), F.sum("new").alias("new")))
    mean = lambda n: F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(n)).alias(f"{n}_mean")
    totals = counts.groupBy("feature").agg(
        F.sum("known").alias("known_flows"), F.sum("new").alias("new_flows"), mean("known"), mean("new"),
        F.percentile_approx("value", [i / parts for i in range(1, parts)], SKETCH_ACCURACY).alias("cuts"))
    # A row per feature, read once: every later step must cut at the same values.
    totals = known.sparkSession.createDataFrame(totals.collect(), totals.schema)
    placed = (counts.join(F.broadcast(totals.select("feature", "cuts")), "feature")
              .withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    below = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("feature", "part").agg(F.sum("known").alias("k"), F.sum("new").alias("n"))
              .select("feature", "part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("k", "n"))))
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda start, n: F.try_divide(F.col(start) + F.sum(n).over(upto), F.col(f"{n}_flows"))
    gaps = (placed.join(F.broadcast(starts), ["feature", "part"])
            .join(F.broadcast(totals.select("feature", "known_flows", "new_flows")), "feature")
            .select("feature", F.abs(share("k", "known") - share("n", "new")).alias("gap"))
            .groupBy("feature").agg(F.max("gap").alias("drift")))
    names = known.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    flows = lambda n: F.coalesce(f"{n}_flows", F.lit(0)).alias(f"{n}_flows")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature", flows("known"), flows("new"), "known_mean", "new_mean", "drift")
