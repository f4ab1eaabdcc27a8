"""Scoring-side operators: request conformance, risk tiers, retention advice,
and drift of incoming records against a baseline table.

All of them are per-record projections or single aggregates, so the same
code runs on a batch DataFrame and inside a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.features import feature_columns
from churnlens.operators.quantiles import exact_quantiles

# The 37 model-input fields of a scoring request and their types.
REQUEST_FIELDS = [
    ("Age", "int"), ("BusinessTravel", "string"), ("DailyRate", "double"), ("Department", "string"),
    ("DistanceFromHome", "double"), ("Education", "int"), ("EducationField", "string"),
    ("EnvironmentSatisfaction", "int"), ("Gender", "string"), ("HourlyRate", "double"),
    ("JobInvolvement", "int"), ("JobLevel", "int"), ("JobRole", "string"), ("JobSatisfaction", "int"),
    ("MaritalStatus", "string"), ("MonthlyIncome", "double"), ("MonthlyRate", "double"),
    ("NumCompaniesWorked", "int"), ("OverTime", "string"), ("PercentSalaryHike", "double"),
    ("PerformanceRating", "int"), ("RelationshipSatisfaction", "int"), ("StockOptionLevel", "int"),
    ("TotalWorkingYears", "double"), ("TrainingTimesLastYear", "int"), ("WorkLifeBalance", "int"),
    ("YearsAtCompany", "double"), ("YearsInCurrentRole", "double"), ("YearsSinceLastPromotion", "double"),
    ("YearsWithCurrManager", "double"), ("recruitment_source", "string"), ("tenure_bucket", "string"),
    ("is_new_hire", "int"), ("age_group", "string"), ("income_per_experience_year", "double"),
    ("satisfaction_composite", "double"), ("hired_on_weekend", "int"),
]

# Numeric request fields that are also columns of the employee table.
DRIFT_FEATURES = [n for n, t in REQUEST_FIELDS[:30] if t in ("int", "double")]

# Risk tiers by lower bound of the probability, highest first.
RISK_TIERS = [("High", 0.50), ("Moderate", 0.30)]
RISK_TIER_DEFAULT = "Low"

# Retention advice rules, in order, and the title used when none applies.
ADVICE_TITLES = ["Overtime Fatigue", "Onboarding Fragility", "Satisfaction Friction", "Career Progression"]
ADVICE_DEFAULT = "Positive Retention Signals"

DRIFT_STATUS = [("Stable", 0.10), ("Moderate Drift", 0.20)]
DRIFT_ALERT = "High Drift Alert"


def risk_tier(prob) -> Column:
    p = F.col(prob) if isinstance(prob, str) else prob
    out = None
    for name, lo in RISK_TIERS:
        out = F.when(p >= lo, name) if out is None else out.when(p >= lo, name)
    return out.otherwise(RISK_TIER_DEFAULT)


def overtime_yes(c="OverTime") -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")).isin("yes", "y")


def advice_flags(overtime: Column, tenure="YearsAtCompany", job_sat="JobSatisfaction",
                 env_sat="EnvironmentSatisfaction", since_promo="YearsSinceLastPromotion") -> list[Column]:
    """One boolean per advice rule, in order; a null comparison does not match."""
    t, js, es, sp = (F.col(tenure), F.col(job_sat), F.col(env_sat), F.col(since_promo))
    return [F.coalesce(overtime, F.lit(False)),
            F.coalesce(t <= 1, F.lit(False)),
            F.coalesce(js <= 2, F.lit(False)) | F.coalesce(es <= 2, F.lit(False)),
            F.coalesce((sp >= 3) & (t >= 4), F.lit(False))]


def recommend(flags: Sequence[Column]) -> Column:
    """Titles of every matching rule in order, or the default title alone."""
    picked = F.array_compact(F.array(*[F.when(f, F.lit(t)) for f, t in zip(flags, ADVICE_TITLES)]))
    return F.when(F.size(picked) > 0, picked).otherwise(F.array(F.lit(ADVICE_DEFAULT)))


def conform_records(df: DataFrame, body: str = "body", fields=REQUEST_FIELDS) -> DataFrame:
    """Parse and type-check a JSON body against ``fields``.

    Adds ``accepted`` and sorted ``reasons`` (``unparseable``,
    ``missing:<field>``, ``type:<field>``) plus one typed column per field,
    null on rejected rows.  Integer fields need a JSON integer, doubles any
    JSON number, strings a JSON string kept as sent; unknown fields are
    ignored.  Every body is parsed once, and the kind and the value of every
    field are worked out once: a generator of one row keeps the optimizer from
    repeating that work in later filters and columns.
    """
    whole = "struct<" + ", ".join(f"`{n}`: variant" for n, _ in fields) + ">"
    parsed = df.withColumn("_fields", F.try_variant_get(F.try_parse_json(F.col(body)), "$", whole))
    found, reasons = [], []
    for i, (n, t) in enumerate(fields):
        found.append(f"schema_of_variant(_fields.`{n}`) AS _kind{i}, try_variant_get(_fields.`{n}`, '$', '{t}') AS _value{i}")
        # Whole numbers written with a fraction or an exponent are of another kind than BIGINT.
        ok = {"int": f"_kind{i} = 'BIGINT' AND _value{i} IS NOT NULL", "string": f"_kind{i} = 'STRING'",
              "double": f"_kind{i} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR _kind{i} LIKE 'DECIMAL%'"}[t]
        reasons.append(f"CASE WHEN _kind{i} IS NULL OR _kind{i} = 'VOID' THEN 'missing:{n}' WHEN NOT ({ok}) THEN 'type:{n}' END")
    keep = [f"`{c}`" for c in df.columns if c != body]
    once = F.expr(f"inline(array(struct(_fields IS NOT NULL AS _known, {', '.join(found)})))")
    staged = parsed.select(*keep, once)
    fine = " AND ".join(f"{why} IS NULL" for why in reasons)
    staged = staged.selectExpr("*", f"_known AND {fine} AS accepted")
    return staged.selectExpr(
        *keep, "accepted",
        "CASE WHEN accepted THEN CAST(array() AS array<string>) WHEN NOT _known THEN array('unparseable') "
        f"ELSE array_sort(array_compact(array({', '.join(reasons)}))) END AS reasons",
        *[f"CASE WHEN accepted THEN _value{i} END AS `{n}`" for i, (n, _) in enumerate(fields)])


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table (feature, mean) from one aggregate."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)])
    return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"))
                                         for i, c in enumerate(cols)])))


def drift_status(rel: Column) -> Column:
    out = None
    for name, hi in DRIFT_STATUS:
        out = F.when(rel < hi, name) if out is None else out.when(rel < hi, name)
    return out.otherwise(DRIFT_ALERT)


def mean_drift(reference: DataFrame, batch: DataFrame, cols: Sequence[str] = DRIFT_FEATURES,
               by: Sequence[str] = ()) -> DataFrame:
    """Relative change of each feature's mean against the reference, with a status."""
    ref = column_means(reference, cols).withColumnRenamed("mean", "reference_mean")
    by = list(by)
    if by:
        row = batch.groupBy(*by).agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)])
        cur = row.select(*by, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                          F.col(f"_m{i}").alias("batch_mean"))
                                                 for i, c in enumerate(cols)])))
    else:
        cur = column_means(batch, cols).withColumnRenamed("mean", "batch_mean")
    return drift_from_means(cur, ref, by)


def drift_from_means(cur: DataFrame, ref: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drift rows from ``(by..., feature, batch_mean)`` and ``(feature, reference_mean)`` tables.

    The reference has one row per feature, so it is broadcast.
    """
    by = list(by)
    j = cur.join(F.broadcast(ref), "feature")
    rel = (F.when(F.col("batch_mean").isNull(), None)
            .when(F.col("reference_mean") == 0, F.lit(0.0))
            .otherwise(F.abs(F.col("batch_mean") - F.col("reference_mean")) / F.abs(F.col("reference_mean"))))
    j = j.withColumn("relative_drift", rel).withColumn("status", drift_status(F.col("relative_drift")))
    return j.select(*by, "feature", "reference_mean", "batch_mean", "relative_drift", "status")


def quantile_summary(df: DataFrame, cols: Sequence[str], dataset: str) -> DataFrame:
    """Min, interpolated quartiles and max per column, labelled with ``dataset``."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    quartiles = exact_quantiles(df, {f"_q{i}": F.col(c) for i, c in enumerate(cols)}, [0.25, 0.5, 0.75])
    row = df.agg(*aggs).crossJoin(F.broadcast(quartiles))
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.lit(dataset).alias("dataset"), F.col(f"_lo{i}").alias("min"),
        F.col(f"_q{i}")[0].cast("double").alias("q25"), F.col(f"_q{i}")[1].cast("double").alias("q50"),
        F.col(f"_q{i}")[2].cast("double").alias("q75"), F.col(f"_hi{i}").alias("max"))
        for i, c in enumerate(cols)])))


SCORED_COLUMNS = ["request_id", "prediction", "label", "probability", "risk_tier", "actions"]


def score_accepted(accepted: DataFrame, model, keep: Sequence[str] = ()) -> DataFrame:
    """Score conformed, accepted requests with a fitted pipeline.

    Derived fields are recomputed from the base fields (the weekend flag is
    taken as sent).  The probability of leaving is rounded to 4 decimals; the
    prediction, label, tier and retention actions follow from it and from the
    request.  Per record and stateless, so it runs on batch and streaming rows.
    """
    features = accepted.withColumns(feature_columns(hire_date=None))
    out = model.transform(features)
    from pyspark.ml.functions import vector_to_array
    prob = F.bround(vector_to_array("probability")[1], 4)
    flags = advice_flags(F.col("OverTime") == "Yes")
    scored = out.select("request_id", *keep, prob.alias("probability"), recommend(flags).alias("actions"))
    scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    scored = scored.withColumn("label", F.when(F.col("prediction") == 1, "Likely to Leave")
                               .otherwise("Likely to Stay"))
    scored = scored.withColumn("risk_tier", risk_tier("probability"))
    return scored.select("request_id", *keep, *SCORED_COLUMNS[1:])
