"""Jobs for HR teams: model inputs, ranked risks and what could change them, turnover, pay and open training."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators import align
from churnlens.operators import features as feats
from churnlens.operators import modeling as mdl
from churnlens.operators import scoring as sc
from churnlens.operators.clean import clean_employees, standardize_department
from churnlens.operators.logistic_grid import fit_penalties
from churnlens.operators.quantiles import exact_quantiles
from churnlens.operators.ranking import global_row_number, running_totals
from churnlens.plans.alignment import SQL_BUCKET
from churnlens.plans.common import KEY, SQL_FIRST_ROWS, hr_first, hr_raw, second_source, sql_title
from churnlens.session import stored
from churnlens.sources.tables import read_table

INPUTS = [name for name, _ in sc.REQUEST_FIELDS]
TEXT_INPUTS = [name for name, kind in sc.REQUEST_FIELDS if kind == "string"]
NUMBER_INPUTS = [name for name, kind in sc.REQUEST_FIELDS if kind != "string"]


def stripped(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def model_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """The 37 cleaned and derived model inputs per employee, with voluntary-exit label and train or test side.

    Each cleaning step works on the result of the one before, after copies were
    dropped.  Involuntary leavers have neither label nor side.
    """
    cleaned = feats.derive_features(clean_employees(hr_raw(spark, tables, ordered=True), KEY))
    labelled = feats.add_exit_labels(cleaned).withColumn("label", F.col("attrition_label_voluntary_only"))
    table = stored(labelled.select(KEY, *INPUTS, "label"), "model_inputs")
    sides = mdl.stratified_split(table.where("label is not null").select(KEY, "label"), "label", KEY)
    return table.join(sides.select(KEY, "split"), KEY, "left")


class RiskModel:
    """The weighted regression at the library's penalty, fitted on the train side of ``inputs``."""

    def __init__(self, inputs: DataFrame):
        train = inputs.where("split = 'train'")
        encoding = mdl.fit_encoding(train, NUMBER_INPUTS, TEXT_INPUTS)
        self.encoder = PipelineModel(encoding.stages())
        encoded = self.encoder.transform(mdl.with_weights(train)).cache()
        width = len(encoding.names)
        rows = encoded.select(F.lit(0).alias("fold"), "label", "weight", "features")
        *self.coefficients, self.intercept = fit_penalties(rows, {0: width}, [mdl.CHOSEN_C])[0][0].tolist()
        means = encoded.agg(*[F.avg(f"_enc{i}") for i in range(width)]).first()
        encoded.unpersist()
        self.terms: dict[str, list[tuple[int, float, float]]] = {}
        for i, (_, source) in enumerate(encoding.lineage):
            self.terms.setdefault(source, []).append((i, self.coefficients[i], float(means[i] or 0)))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` of a voluntary exit and ``contributions`` per input, in log-odds."""
        def total(source: str) -> Column:
            return reduce(Column.__add__, [F.lit(c) * (F.col(f"_enc{i}") - F.lit(m)) for i, c, m in self.terms[source]])

        base = self.intercept + sum(c * m for terms in self.terms.values() for _, c, m in terms)
        parts = F.array(*[F.struct(total(s).alias("contribution"), F.lit(s).alias("feature")) for s in sorted(self.terms)])
        scored = self.encoder.transform(rows).select(*rows.columns, parts.alias("contributions"))
        log_odds = F.aggregate("contributions", F.lit(base), lambda sum_, part: sum_ + part["contribution"])
        return scored.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _scored_staff(spark: SparkSession, tables: str) -> tuple[RiskModel, DataFrame, DataFrame]:
    """The model, all inputs, and the scored current employees."""
    inputs = stored(model_inputs(spark, tables), "inputs")
    model = RiskModel(inputs)
    return model, inputs, model.score(inputs.where("label = 0"))


def workforce_risk_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Current employees by risk of a voluntary exit, with tier, main driver and fitting retention actions."""
    _, _, scored = _scored_staff(spark, tables)
    # The least of the negated contributions is the main driver; ties go to the first name.
    driver = F.array_min(F.transform("contributions", lambda c: F.struct((-c["contribution"]).alias("less"), c["feature"].alias("name"))))
    staff = scored.select(
        KEY, "probability", sc.risk_tier("probability").alias("risk_tier"), driver.alias("driver"),
        sc.recommend(sc.advice_flags(F.col("OverTime") == "Yes")).alias("actions"))
    ranked = global_row_number(stored(staff, "scored_staff"), [F.desc("probability"), F.col(KEY)], "rank")
    return stored(ranked.select(F.col("rank").cast("long"), KEY, "probability", "risk_tier", F.col("driver.name").alias("main_driver"),
                                (-F.col("driver.less")).alias("driver_contribution"), "actions"), "risk_ranking")


def retention_levers(spark: SparkSession, tables: str) -> DataFrame:
    """For every fitting retention action, the modelled risk of each current employee without and with it."""
    model, _, scored = _scored_staff(spark, tables)
    staff = stored(scored.drop("contributions").withColumnRenamed("probability", "probability_before"), "scored_staff")
    flags = dict(zip(sc.ADVICE_TITLES, sc.advice_flags(F.col("OverTime") == "Yes")))

    def at_least_three(c: str) -> Column:
        return F.when(F.col(c) < 3, 3).otherwise(F.col(c))

    changes = {
        "Overtime Fatigue": {"OverTime": F.lit("No")},
        "Satisfaction Friction": {c: at_least_three(c) for c in ("JobSatisfaction", "EnvironmentSatisfaction")},
        "Career Progression": {"YearsSinceLastPromotion": F.lit(0.0)},
    }
    tried = []
    for place, (lever, change) in enumerate(changes.items()):
        changed = staff.where(flags[lever]).withColumns(change).withColumns(feats.feature_columns(hire_date=None))
        tried.append(model.score(changed).select(
            KEY, F.lit(lever).alias("lever"), F.lit(place).alias("place"), "probability_before",
            F.col("probability").alias("probability_after")))
    # Up to three rows per employee.
    order = Window.partitionBy(KEY).orderBy("probability_after", "place")
    return reduce(DataFrame.unionByName, tried).select(
        KEY, "lever", "probability_before", "probability_after", sc.risk_tier("probability_before").alias("tier_before"),
        sc.risk_tier("probability_after").alias("tier_after"), (F.row_number().over(order) == 1).alias("best"))


def calibrated_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Risk of current employees corrected by isotonic regression on the test side, which the model has not seen."""
    model, inputs, scored = _scored_staff(spark, tables)
    staff = stored(scored.select(KEY, "probability"), "scored_staff")
    test = stored(model.score(inputs.where("split = 'test'")).select("probability", F.col("label").cast("double")), "scored_test")
    if test.head(1):
        fitted = IsotonicRegression(featuresCol="probability", labelCol="label", predictionCol="calibrated_probability").fit(test)
        staff = fitted.transform(staff)
    else:
        staff = staff.withColumn("calibrated_probability", F.lit(None).cast("double"))
    tier = F.when(F.col("calibrated_probability").isNotNull(), sc.risk_tier("calibrated_probability"))
    return staff.select(KEY, "probability", "calibrated_probability", tier.alias("risk_tier"))


def retention_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Share of employees still there after each year of tenure if only voluntary exits count, overall and by group."""
    inputs = model_inputs(spark, tables).withColumn("years", F.floor("YearsAtCompany").cast("int"))
    groups = [F.struct(F.lit(a).alias("attribute"), (F.lit("all") if a == "all" else F.col(a)).alias("group"))
              for a in ("all", "Department", "JobRole", "OverTime")]
    counts = inputs.where("years is not null").select("years", "label", F.inline(F.array(*groups))).where(
        F.col("group").isNotNull()).groupBy("attribute", "group", "years").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("exits"))
    # One row per year of tenure in each curve.
    curve = Window.partitionBy("attribute", "group")
    later = curve.orderBy(F.desc("years"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(later))
    stay = F.product(1 - F.col("exits") / F.col("at_risk")).over(curve.orderBy("years"))
    return at_risk.select("attribute", "group", "years", "at_risk", "exits", stay.alias("retention"))


def pay_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Income per year of experience of current employees beside peers of the same role and level."""
    peers = ["JobRole", "JobLevel"]
    staff = stored(model_inputs(spark, tables).where("label = 0 and income_per_experience_year is not null").select(
        KEY, *peers, F.col("income_per_experience_year").alias("value"), "TotalWorkingYears"), "staff")
    medians = exact_quantiles(staff, {"median": F.col("value")}, [0.5], peers)
    # Counted per distinct value, then summed over all groups in turn; each group's start is taken off again.
    counts = staff.groupBy(*peers, "value").agg(F.count("*").alias("n"))
    upto = stored(running_totals(counts, [F.col(c) for c in (*peers, "value")], {"upto": F.col("n")}), "pay_ranks")
    groups = upto.groupBy(*peers).agg(F.min(F.col("upto") - F.col("n")).alias("start"), F.sum("n").alias("n_peers")).join(medians, peers)
    placed = staff.join(upto, [*peers, "value"]).join(F.broadcast(groups) if groups.count() <= 10_000 else groups, peers)
    median = F.col("median")[0]
    lags = F.col("value") < median
    return placed.select(
        KEY, *peers, "value", "n_peers", median.alias("peer_median"),
        F.try_divide(F.col("upto") - F.col("n") - F.col("start"), F.col("n_peers") - 1).alias("share_below"), lags.alias("lags"),
        F.when(lags, (median - F.col("value")) * (F.col("TotalWorkingYears") + 1)).otherwise(0.0).alias("monthly_gap"))


def turnover_report(spark: SparkSession, tables: str) -> DataFrame:
    """Headcount and exits of both HR systems per department category, per system and in total."""
    first = feats.add_exit_labels(hr_first(spark, tables, ["Attrition", "TerminationNotes", "Department"]))
    reason = align.involuntary_reason("TermReason")
    primary = first.select(
        F.lit("ibm").alias("source"), align.department_category(standardize_department("Department")).alias("department_category"),
        (F.col("attrition_label_voluntary_only") == 1).alias("voluntary"),
        (F.col("termination_type") == "Involuntary").alias("involuntary"))
    second = second_source(spark, tables).select(
        F.lit("hrd").alias("source"), align.department_category("Department").alias("department_category"),
        (~reason & (F.col("Termd") == 1)).alias("voluntary"), reason.alias("involuntary"))
    source, category = F.col("source"), F.col("department_category")
    counts = primary.unionByName(second).groupingSets([[source, category], [source], []], source, category).agg(
        F.grouping_id().alias("hidden"), F.count("*").alias("n_employees"), F.count_if("voluntary").alias("n_voluntary"),
        F.count_if("involuntary").alias("n_involuntary"))
    level = F.when(F.col("hidden") == 0, "department").when(F.col("hidden") == 1, "source").otherwise("total")
    return counts.select(level.alias("level"), "source", "department_category", "n_employees", "n_voluntary", "n_involuntary",
                         F.try_divide("n_voluntary", "n_employees").alias("voluntary_rate"),
                         F.try_divide("n_involuntary", "n_employees").alias("involuntary_rate"))


_STANDARD_DEPARTMENT = (f"CASE {sql_title('Department')} WHEN 'R&D' THEN 'Research & Development' WHEN 'Research And Development' "
                        f"THEN 'Research & Development' WHEN 'Hr' THEN 'Human Resources' ELSE {sql_title('Department')} END")
TURNOVER_SQL = f"""WITH {SQL_FIRST_ROWS},
p AS (SELECT *, {_STANDARD_DEPARTMENT} AS dept, Attrition = 'Yes' AND coalesce(regexp_matches(TerminationNotes,
        '(?i)(eliminated|downsizing|redundant)'), FALSE) AS inv FROM hr_first),
s AS (SELECT DISTINCT EmpID, Department AS dept, Termd, coalesce(regexp_matches(TermReason, '(?i)(layoff|downsizing)'), FALSE) AS inv
      FROM hr_second_source),
e AS (SELECT 'ibm' AS source, {SQL_BUCKET.format(c='dept')} AS department_category, Attrition = 'Yes' AND NOT inv AS vol, inv FROM p
      UNION ALL SELECT 'hrd', {SQL_BUCKET.format(c='dept')}, Termd = 1 AND NOT inv, inv FROM s)
SELECT CASE GROUPING(source, department_category) WHEN 0 THEN 'department' WHEN 1 THEN 'source' ELSE 'total' END AS level,
  source, department_category, count(*) AS n_employees, count(*) FILTER (WHERE vol) AS n_voluntary,
  count(*) FILTER (WHERE inv) AS n_involuntary, count(*) FILTER (WHERE vol) / count(*) AS voluntary_rate,
  count(*) FILTER (WHERE inv) / count(*) AS involuntary_rate
FROM e GROUP BY GROUPING SETS ((source, department_category), (source), ())"""


def _attempts(spark: SparkSession, tables: str) -> DataFrame:
    """What the records say per employee and course, whatever the white space around its name."""
    records = read_table(spark, tables, "training_records")
    return records.groupBy(KEY, stripped("CourseName").alias("course_name")).agg(
        F.bool_or(F.col("Status") == "Pass").alias("passed"), F.bool_or(F.col("Status") == "In Progress").alias("in_progress"),
        F.bool_or(F.col("Status") == "Fail").alias("failed"), F.count_distinct("TrainingID").alias("attempts"),
        F.max("CompletionDate").alias("last_completed"))


def compliance_training_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Mandated courses that current employees have not passed yet, with the state of their attempts."""
    staff = hr_first(spark, tables, ["Attrition"]).where("Attrition = 'No'").select(KEY)
    mandated = read_table(spark, tables, "course_catalog").where("pool = 'shared'").agg(
        F.collect_set(stripped("course_name")).alias("courses"))  # one row for the whole catalogue
    required = staff.crossJoin(F.broadcast(mandated)).select(KEY, F.explode("courses").alias("course_name"))
    open_pairs = required.join(_attempts(spark, tables), [KEY, "course_name"], "left").where(~F.coalesce("passed", F.lit(False)))
    state = F.when(F.col("in_progress"), "in progress").when(F.col("failed"), "failed").otherwise("not taken")
    return open_pairs.select(KEY, "course_name", state.alias("state"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                             "last_completed")


_STRIPPED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
TRAINING_GAPS_SQL = f"""WITH {SQL_FIRST_ROWS},
required AS (SELECT e.EmployeeNumber, c.course_name FROM hr_first e,
  (SELECT DISTINCT {_STRIPPED.format(c='course_name')} AS course_name FROM course_catalog WHERE pool = 'shared') c WHERE Attrition = 'No'),
r AS (SELECT *, {_STRIPPED.format(c='CourseName')} AS course_name FROM training_records)
SELECT q.EmployeeNumber, q.course_name, CASE WHEN bool_or(Status = 'In Progress') THEN 'in progress'
    WHEN bool_or(Status = 'Fail') THEN 'failed' ELSE 'not taken' END AS state,
  count(DISTINCT TrainingID) AS attempts, max(CompletionDate) AS last_completed
FROM required q LEFT JOIN r USING (EmployeeNumber, course_name)
GROUP BY ALL HAVING NOT coalesce(bool_or(Status = 'Pass'), FALSE)"""


def upskilling_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Open role courses of employees overdue for promotion, those that most senior colleagues passed first."""
    columns = ["Attrition", "JobRole", "JobLevel", "YearsSinceLastPromotion", "YearsAtCompany"]
    staff = hr_first(spark, tables, columns).where("Attrition = 'No'")
    catalog = read_table(spark, tables, "course_catalog").where("pool = 'role'").groupBy("job_role").agg(
        F.collect_set(stripped("course_name")).alias("courses"))  # one row per role
    attempts = _attempts(spark, tables)
    # Per role and course one number for each level, of which there are a few.
    passed = attempts.where("passed").join(staff.select(KEY, "JobRole", "JobLevel"), KEY).groupBy(
        "JobRole", "course_name", "JobLevel").agg(F.count("*").alias("n")).groupBy("JobRole", "course_name").agg(
        F.collect_list(F.struct("JobLevel", "n")).alias("passes"))
    overdue = staff.where("YearsSinceLastPromotion >= 3 and YearsAtCompany >= 4")
    fallback = catalog.where("job_role = 'Manager'").agg(F.first("courses").alias("other_courses"))
    planned = overdue.join(F.broadcast(catalog), overdue["JobRole"] == catalog["job_role"], "left").crossJoin(F.broadcast(fallback)).select(
        KEY, "JobRole", "JobLevel", F.explode(F.coalesce("courses", "other_courses")).alias("course_name"))
    taken = attempts.where("passed or in_progress").select(KEY, "course_name")
    still_open = planned.join(taken, [KEY, "course_name"], "left_anti").join(F.broadcast(passed), ["JobRole", "course_name"], "left")
    none = F.array().cast("array<struct<JobLevel: int, n: bigint>>")
    higher = F.filter(F.coalesce("passes", none), lambda p: p["JobLevel"] > F.col("JobLevel"))
    seniors = F.aggregate(higher, F.lit(0).cast("long"), lambda total, p: total + p["n"])
    counted = still_open.select(KEY, "course_name", seniors.alias("n_seniors"))
    order = Window.partitionBy(KEY).orderBy(F.desc("n_seniors"), "course_name")
    return counted.select(KEY, F.row_number().over(order).alias("rank"), "course_name", "n_seniors")
