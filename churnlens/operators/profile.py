"""Data-quality profiling: schema, missingness, summaries, domains, outliers,
correlations, histograms, densities, duplicates and value shares.

Each profile is one shared scan: a single ``agg`` computes the statistic for
every column at once, and the one-row result is reshaped into a long table
with ``inline``.  Only grouped profiles (domains, histograms, value counts)
shuffle, and they aggregate map-side first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.quantiles import exact_quantiles
from churnlens.operators.ranking import global_row_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _long(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, numeric or categorical role, sizes."""
    spark = df.sparkSession
    n_cols = len(df.columns)
    rows = [(i + 1, f.name, f.dataType.simpleString(),
             "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "categorical")
            for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(rows, "position int, column string, spark_type string, role string")
    count = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return meta.crossJoin(F.broadcast(count)).withColumn("n_columns", F.lit(n_cols))


def profile_missing(df: DataFrame) -> DataFrame:
    """Columns with missing values (null, or empty text): count, percent (2 dp), rank."""
    str_cols = set(string_columns(df))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(df.columns):
        miss = F.col(c).isNull() | (F.col(c) == "") if c in str_cols else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    row = df.agg(*aggs)
    long = _long(row, [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing"),
                                F.col("_n").alias("_n")) for i, c in enumerate(df.columns)])
    long = long.where(F.col("n_missing") > 0)
    long = long.withColumn("pct_missing", F.bround(F.lit(100.0) * F.col("n_missing") / F.col("_n"), 2))
    # One row per column at most: a bounded table, ranked in one task.
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column"))
    return long.withColumn("rank", F.row_number().over(w)).drop("_n")


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_a{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    quartiles = exact_quantiles(df, {f"_q{i}": F.col(c) for i, c in enumerate(cols)}, [0.25, 0.5, 0.75])
    row = df.agg(*aggs).crossJoin(F.broadcast(quartiles))
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_c{i}").alias("count"),
                        F.col(f"_a{i}").alias("mean"), F.col(f"_s{i}").alias("std"),
                        F.col(f"_lo{i}").alias("min"), F.col(f"_q{i}")[0].cast("double").alias("q25"),
                        F.col(f"_q{i}")[1].cast("double").alias("q50"),
                        F.col(f"_q{i}")[2].cast("double").alias("q75"),
                        F.col(f"_hi{i}").alias("max")) for i, c in enumerate(cols)]
    return _long(row, structs)


def _melt(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    cols = list(cols) if cols is not None else string_columns(df)
    counts = (_melt(df, cols).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    summary = counts.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct(F.col("value").alias("top"), F.col("n").alias("freq")),
                 F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("_t"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(summary, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                      F.col("_t.top").alias("top"), F.col("_t.freq").cast("long").alias("freq"))


def category_domains(df: DataFrame, cols: Sequence[str] | None = None, limit: int = 15) -> DataFrame:
    """Distinct count per text column, plus the sorted values when there are at most ``limit``.

    The value lists are built only after counting, so a high-cardinality
    column never gathers its values into one row.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    values = _melt(df, cols).where(F.col("value").isNotNull()).distinct()
    counts = values.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    small = counts.where(F.col("n_distinct") <= limit).select("column")
    domains = (values.join(small, "column", "left_semi").groupBy("column")
               .agg(F.sort_array(F.collect_list("value")).alias("domain")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(counts, "column", "left").join(domains, "column", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "domain"))


def iqr_outliers(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Tukey fences per numeric column and the count strictly outside; zero-count columns omitted."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    fences = exact_quantiles(df, {f"_q{i}": F.col(c) for i, c in enumerate(cols)}, [0.25, 0.75])
    staged = df.crossJoin(F.broadcast(fences))
    aggs = []
    for i, c in enumerate(cols):
        q1, q3 = F.col(f"_q{i}")[0], F.col(f"_q{i}")[1]
        iqr = q3 - q1
        x = F.col(c).cast("double")
        aggs += [F.first(q1).alias(f"_a{i}"), F.first(q3).alias(f"_b{i}"),
                 F.count_if((x < q1 - k * iqr) | (x > q3 + k * iqr)).alias(f"_n{i}")]
    row = staged.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"_a{i}").cast("double").alias("q1"),
                        F.col(f"_b{i}").cast("double").alias("q3"),
                        (F.col(f"_a{i}") - k * (F.col(f"_b{i}") - F.col(f"_a{i}"))).cast("double").alias("lower"),
                        (F.col(f"_b{i}") + k * (F.col(f"_b{i}") - F.col(f"_a{i}"))).cast("double").alias("upper"),
                        F.col(f"_n{i}").alias("n_outliers")) for i, c in enumerate(cols)]
    return _long(row, structs).where(F.col("n_outliers") > 0)


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows.

    Null when fewer than two complete rows or when either column is constant
    on them.  The work is linear in rows and quadratic in columns: a cheap
    first aggregate finds each column's minimum, then every task turns its
    Arrow batches into four small Gram matrices (pair counts, sums, sums of
    squares, cross products) of the min-shifted values with NumPy, and one
    vector sum adds the per-task matrices.  The range of each column on each
    pair's complete rows tells constants from small variances exactly.
    """
    import numpy as np
    import pyarrow as pa
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    cols = list(cols) if cols is not None else numeric_columns(df)
    k = len(cols)
    spark = df.sparkSession
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    mins_row = values.agg(*[F.min(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shift = np.array([0.0 if mins_row[i] is None else float(mins_row[i]) for i in range(k)])

    def gram(batches):
        acc = np.zeros(4 * k * k)
        low, low_negated = np.full((k, k), np.inf), np.full((k, k), np.inf)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype("float64")
                                 for i in range(k)])
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x - shift, 0.0)
            acc += np.concatenate([(m.T @ m).ravel(), (x0.T @ m).ravel(),
                                   ((x0 * x0).T @ m).ravel(), (x0.T @ x0).ravel()])
            for other in range(k):
                seen = (m > 0) & (m[:, other:other + 1] > 0)
                low[:, other] = np.minimum(low[:, other], np.where(seen, x0, np.inf).min(axis=0))
                low_negated[:, other] = np.minimum(low_negated[:, other], np.where(seen, -x0, np.inf).min(axis=0))
        yield pa.RecordBatch.from_pydict({"g": [acc.tolist()], "low": [np.concatenate([low.ravel(), low_negated.ravel()]).tolist()]})

    partial = values.mapInArrow(gram, "g array<double>, low array<double>")
    sums = partial.select(array_to_vector("g").alias("g"), array_to_vector("low").alias("low")).agg(
        Summarizer.sum(F.col("g")).alias("s"), Summarizer.min(F.col("low")).alias("low")).first()
    total = sums["s"].toArray()
    low, low_negated = sums["low"].toArray().reshape(2, k, k)
    varies = low < -low_negated
    n, sa, saa, sab = (total[i * k * k:(i + 1) * k * k].reshape(k, k) for i in range(4))
    rows = []
    for a in range(k):
        for b in range(k):
            cnt = n[a, b]
            r = None
            if cnt >= 2:
                cxx = saa[a, b] - sa[a, b] ** 2 / cnt
                cyy = saa[b, a] - sa[b, a] ** 2 / cnt
                cxy = sab[a, b] - sa[a, b] * sa[b, a] / cnt
                if varies[a, b] and varies[b, a] and cxx > 0 and cyy > 0:
                    r = 1.0 if a == b else float(max(-1.0, min(1.0, cxy / np.sqrt(cxx * cyy))))
            rows.append((cols[a], cols[b], r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def top_correlations(corr: DataFrame, n: int = 10) -> DataFrame:
    """Strongest off-diagonal pairs by |r| (col_a < col_b), ties by names."""
    pairs = corr.where((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull())
    top = pairs.orderBy(F.abs("r").desc(), "col_a", "col_b").limit(n)
    w = Window.orderBy(F.abs("r").desc(), "col_a", "col_b")
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "col_a", "col_b", "r")


def histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equal-width bin counts with the automatic bin rule (smaller of Sturges and
    Freedman-Diaconis widths), empty bins included, last bin closed."""
    melted = _melt(df, cols, "double").where(F.col("value").isNotNull())
    quartiles = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.75])
    quartiles = quartiles.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("q")) for c in cols])))
    stats = melted.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("mn"),
                                         F.max("value").alias("mx")).join(F.broadcast(quartiles), "column")
    rng = F.col("mx") - F.col("mn")
    sturges = rng / (F.log2(F.col("n").cast("double")) + F.lit(1.0))
    fd = F.lit(2.0) * (F.col("q")[1] - F.col("q")[0]) * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(fd > 0, F.least(fd, sturges)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    stats = stats.withColumn("bins", bins).withColumn("rng", rng)
    # One row per column: bounded, broadcast to every value.

    def lo_of(i):
        return F.col("mn") + (i - F.lit(1)).cast("double") * F.col("rng") / F.col("bins")

    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("mn")) * F.col("bins") /
                                       F.when(F.col("rng") > 0, F.col("rng"))) + 1, F.lit(1)),
                    F.col("bins")).cast("int")
    placed = melted.join(F.broadcast(stats.select("column", "mn", "rng", "bins")), "column")
    placed = placed.withColumn("_g", F.coalesce(guess, F.lit(1)))
    placed = placed.withColumn("_g", F.when(F.col("value") < lo_of(F.col("_g")), F.col("_g") - 1)
                               .otherwise(F.col("_g")))
    placed = placed.withColumn("bin", F.when((F.col("_g") < F.col("bins")) &
                                             (F.col("value") >= lo_of(F.col("_g") + 1)), F.col("_g") + 1)
                               .otherwise(F.col("_g")))
    counts = placed.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "mn", "rng", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    grid = grid.withColumn("lo", lo_of(F.col("bin"))).withColumn("hi", lo_of(F.col("bin") + 1))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int").alias("bin"), "lo", "hi",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on an even grid from min-3h to max+3h, Scott bandwidth ``s*n^(-1/5)``.

    Values are first counted per distinct value, so repeated values cost one
    kernel evaluation per grid point, not one per row.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                     F.min("v").alias("mn"), F.max("v").alias("mx"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("lo", F.col("mn") - 3 * F.col("h")).withColumn("step", (
        F.col("mx") + 3 * F.col("h") - F.col("lo")) / F.lit(points - 1))
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    staged = distinct.crossJoin(F.broadcast(stats))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    kern = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda p: F.col("w") * F.exp(-F.pow((F.col("lo") + p * F.col("step") - F.col("v")) /
                                                           F.col("h"), 2) / 2))
    exploded = staged.select("n", "h", "lo", "step", F.posexplode(kern).alias("p", "k"))
    agg = exploded.groupBy("p").agg(F.sum("k").alias("k"), F.first("n").alias("n"), F.first("h").alias("h"),
                                     F.first("lo").alias("lo"), F.first("step").alias("step"))
    return agg.select((F.col("p") + 1).cast("int").alias("point"),
                      (F.col("lo") + F.col("p") * F.col("step")).alias("x"),
                      (F.col("k") * norm / (F.col("n") * F.col("h"))).alias("density"))


def duplicate_counts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows, surplus whole-row copies and surplus key repeats (nulls compare equal)."""
    row = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*df.columns)).alias("_rows"),
                 F.count_distinct(F.struct(key)).alias("_keys"))
    return row.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "n_rows",
                      (F.col("n_rows") - F.col("_rows")).alias("surplus_rows"),
                      (F.col("n_rows") - F.col("_keys")).alias("surplus_keys"))


def value_counts(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Count and share of each non-null value, ranked by count then value."""
    name = name or col
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") / F.col("_total")).drop("_total")
    ranked = global_row_number(shares, [F.col("n").desc(), F.col(name)], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))
