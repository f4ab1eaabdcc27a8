"""Training, selection, scoring and model-explanation jobs on the voluntary-exit label."""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import evaluate as ev
from churnlens.operators import explain as ex
from churnlens.operators import features as feats
from churnlens.operators import modeling as mdl
from churnlens.operators import scoring as sc
from churnlens.plans.common import HR_NUMERIC, HR_STRING, KEY, SQL_FIRST_ROWS, hr_first
from churnlens.plans.quality import conformed
from churnlens.session import stored, work_dir
from churnlens.sources.models import load_model, promote_model, promoted_model, save_model

# Model inputs of the raw extract: numeric and text columns that are not identity, constants or leakage.
NUMERIC_FEATURES = [c for c in HR_NUMERIC if c not in ("EmployeeNumber", "EmployeeCount", "StandardHours")]
CATEGORICAL_FEATURES = [c for c in HR_STRING if c not in ("Attrition", "Over18", "HireDate", "TerminationNotes",
                                                          "manager_id", "race_ethnicity")]


def labelled_employees(spark: SparkSession, tables: str) -> DataFrame:
    first = feats.add_exit_labels(hr_first(spark, tables))
    return first.withColumn("population", mdl.population())


def split_population(spark: SparkSession, tables: str) -> DataFrame:
    """Involuntary leavers set aside; employees with a voluntary-exit label kept for modelling."""
    df = labelled_employees(spark, tables)
    return df.select(KEY, "population", F.when(F.col("population") == "labelled",
                                               F.col("attrition_label_voluntary_only")).cast("int").alias("label"))


SQL_LABELLED = f"""{SQL_FIRST_ROWS},
lab AS (SELECT *, CASE WHEN Attrition = 'Yes' THEN
    CASE WHEN coalesce(regexp_matches(TerminationNotes, '(?i)(eliminated|downsizing|redundant)'), FALSE)
         THEN 'Involuntary' ELSE 'Voluntary' END ELSE 'Active' END AS termination_type FROM hr_first),
lab2 AS (SELECT *, CAST(CASE WHEN termination_type = 'Voluntary' THEN 1 WHEN termination_type = 'Involuntary'
    THEN NULL WHEN Attrition = 'No' THEN 0 END AS INTEGER) AS vlabel FROM lab),
pop AS (SELECT *, CASE WHEN termination_type = 'Involuntary' THEN 'involuntary'
    WHEN vlabel IS NOT NULL THEN 'labelled' ELSE 'unlabelled' END AS population FROM lab2)"""

POPULATION_SQL = f"""WITH {SQL_LABELLED}
SELECT EmployeeNumber, population, CASE WHEN population = 'labelled' THEN vlabel END AS label FROM pop"""


def _pool(spark: SparkSession, tables: str) -> DataFrame:
    df = labelled_employees(spark, tables).where(F.col("attrition_label_voluntary_only").isNotNull())
    return df.withColumn("label", F.col("attrition_label_voluntary_only").cast("int"))


def split_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled employees with their first-copy values and a train/test split column."""
    return mdl.stratified_split(_pool(spark, tables), "label", KEY, 0.2, "split")


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Repeatable 80/20 split of the labelled employees, keeping class shares."""
    return split_rows(spark, tables).select(KEY, "label", "split")


SQL_SPLIT = f"""{SQL_LABELLED},
pool AS (SELECT *, vlabel AS label,
    (('0x' || substr(md5('42|split|' || CAST(EmployeeNumber AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) AS u
  FROM pop WHERE vlabel IS NOT NULL),
cnt AS (SELECT label, count(*) AS n_c FROM pool GROUP BY label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS t FROM cnt),
q AS (SELECT label, n_c, t, t * n_c / n AS ex, floor(t * n_c / n) AS fl FROM cnt, tot),
q2 AS (SELECT *, row_number() OVER (ORDER BY ex - fl DESC, n_c DESC, label) AS pri,
         t - sum(fl) OVER () AS rest FROM q),
quota AS (SELECT label, fl + CASE WHEN pri <= rest THEN 1 ELSE 0 END AS q FROM q2),
split AS (SELECT p.*, CASE WHEN row_number() OVER (PARTITION BY p.label ORDER BY u, EmployeeNumber) <= quota.q
    THEN 'test' ELSE 'train' END AS split FROM pool p JOIN quota USING (label))"""

SPLIT_SQL = f"WITH {SQL_SPLIT} SELECT EmployeeNumber, label, split FROM split"


def _train(spark: SparkSession, tables: str) -> DataFrame:
    return split_rows(spark, tables).where(F.col("split") == "train")


def fit_impute_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Median fill values, means and scales of the numeric features, from the training split."""
    return mdl.fit_impute_scale(_train(spark, tables), NUMERIC_FEATURES)


IMPUTE_SCALE_SQL = f"WITH {SQL_SPLIT}, tr AS (SELECT * FROM split WHERE split = 'train')\n" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, m AS median, avg(coalesce({c}::DOUBLE, m)) AS mean,
  CASE WHEN coalesce(stddev_pop(coalesce({c}::DOUBLE, m)), 0) = 0 THEN 1.0
       ELSE stddev_pop(coalesce({c}::DOUBLE, m)) END AS scale
FROM tr, (SELECT median({c}::DOUBLE) AS m FROM tr) GROUP BY m""" for c in NUMERIC_FEATURES)


def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Indexed training categories of every categorical feature."""
    return mdl.one_hot_categories(_train(spark, tables), CATEGORICAL_FEATURES).select("feature", "category", "index")


ONE_HOT_SQL = f"WITH {SQL_SPLIT}, tr AS (SELECT * FROM split WHERE split = 'train'),\nv AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS feature, {c} AS category FROM tr WHERE {c} IS NOT NULL"
    for c in CATEGORICAL_FEATURES) + """)
SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS index
FROM v"""


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced class weights of the training split and the boosting positive weight."""
    return mdl.class_weights(_train(spark, tables), "label")


CLASS_WEIGHTS_SQL = f"""WITH {SQL_SPLIT},
c AS (SELECT label, count(*) AS n_c FROM split WHERE split = 'train' GROUP BY label),
t AS (SELECT sum(n_c) AS n, sum(n_c) FILTER (WHERE label = 0) AS n0, sum(n_c) FILTER (WHERE label = 1) AS n1 FROM c)
SELECT CAST(label AS INTEGER) AS label, n_c, n / (2.0 * n_c) AS weight,
  CASE WHEN n1 > 0 THEN n0 / n1 END::DOUBLE AS pos_weight FROM c, t
"""


def _fit(spark, tables, family, params=None):
    rows = stored(split_rows(spark, tables), "split")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model, enc = mdl.fit_family(train, family, params, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return model, enc, train, test


def train_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression with C = 0.0746."""
    model, enc, _, _ = _fit(spark, tables, "logistic", {"C": mdl.CHOSEN_C})
    return spark.createDataFrame(mdl.logistic_coefficients(model, enc), "feature string, coefficient double")


def _test_scores(spark, tables, family, params=None) -> DataFrame:
    model, _, _, test = _fit(spark, tables, family, params)
    return mdl.score(model, test, [KEY, "label"]).select(KEY, "label", "score")


def train_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Test-split scores of a class-weighted decision tree."""
    return _test_scores(spark, tables, "tree")


# Settings of the forest that the forest jobs train.
FOREST_PARAMS = {"n_estimators": 370, "max_depth": 9, "min_samples_leaf": 4}


def train_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Test-split scores of a class-weighted random forest (370 trees, depth 9, leaf 4)."""
    return _test_scores(spark, tables, "forest", FOREST_PARAMS)


def train_boosted(spark: SparkSession, tables: str) -> DataFrame:
    """Test-split scores of gradient-boosted trees with up-weighted positives."""
    return _test_scores(spark, tables, "boosted", {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3})


def random_search(spark: SparkSession, tables: str, n_draws: int = 20, folds: int = 5,
                  families=mdl.FAMILIES) -> DataFrame:
    """Mean cross-validated ROC-AUC of seeded settings per family; the best is refit on all training rows.

    The folds are encoded once and shared by every family and draw; the
    refitted best pipelines are saved under a fresh folder of the shared
    checkpoint folder.
    """
    train = stored(_train(spark, tables), "train")
    shared = mdl.encoded_folds(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, folds)
    rows = []
    base = work_dir(spark, "random_search")
    for fam in families:
        res = mdl.random_search(train, fam, NUMERIC_FEATURES, CATEGORICAL_FEATURES, n_draws, folds, folds=shared)
        rows.extend(res)
        best = json.loads(next(r["params"] for r in res if r["best"]))
        model, _ = mdl.fit_family(train, fam, best, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        save_model(model, f"{base}/{fam}")
    return spark.createDataFrame([(r["model"], r["draw"], r["params"], r["mean_cv_auc"], r["best"]) for r in rows],
                                 "model string, draw int, params string, mean_cv_auc double, best boolean")


DEFAULT_PARAMS = {"logistic": {"C": 1.0}, "tree": {}, "forest": {"n_estimators": 100},
                  "boosted": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3}}


def model_name(tables: str) -> str:
    """The name under which the model of a folder of tables is promoted."""
    return "voluntary-exit-" + sha256(tables.rstrip("/").encode()).hexdigest()[:16]


def train_select_promote(spark: SparkSession, tables: str, n_draws: int = 20, folds: int = 5,
                         families=mdl.FAMILIES, min_auc: float = 0.70) -> DataFrame:
    """Baseline and tuned test metrics of four families; the best tuned model is promoted and saved.

    Writes the run table (parameters and metrics of every run), the
    baseline-versus-tuned comparison, and the promoted pipeline, which is
    reloaded to check that it scores.  The scoring jobs find it by the folder of
    its tables.
    """
    rows = stored(split_rows(spark, tables), "split")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    base = work_dir(spark, "model_selection")
    runs, models = [], {}
    shared = mdl.encoded_folds(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, folds)
    for fam in families:
        tuned = mdl.random_search(train, fam, NUMERIC_FEATURES, CATEGORICAL_FEATURES, n_draws, folds, folds=shared)
        best = json.loads(next(r["params"] for r in tuned if r["best"]))
        for stage, params in (("baseline", DEFAULT_PARAMS[fam]), ("tuned", best)):
            model, enc = mdl.fit_family(train, fam, params, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
            scored = mdl.score(model, test, [KEY, "label"]).cache()
            m = ev.classification_metrics(scored).first()
            auc = ev.roc_auc(scored).first()["roc_auc"]
            p20 = ev.precision_recall_at_k(scored, (20,)).first()["precision_at_k"]
            runs.append((fam, stage, float(m["accuracy"]), float(m["precision"]), float(m["recall"]),
                         float(m["f1"]), auc, float(p20), json.dumps(params, sort_keys=True)))
            models[(fam, stage)] = (model, enc)
    tuned_rows = [r for r in runs if r[1] == "tuned" and r[6] is not None]
    winner = None
    if tuned_rows:
        top = max(tuned_rows, key=lambda r: (r[6], -families.index(r[0])))
        if top[6] >= min_auc:
            winner = top[0]
    out = spark.createDataFrame(
        [r[:8] + (r[0] == winner and r[1] == "tuned",) for r in runs],
        "model string, stage string, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, precision_at_20 double, promoted boolean")
    params = spark.createDataFrame([(r[0], r[1], r[8]) for r in runs], "model string, stage string, params string")
    ev.log_runs(out.join(params, ["model", "stage"]), f"{base}/runs")
    ev.compare_stages(out).write.parquet(f"{base}/comparison")
    if winner is not None:
        path = promote_model(spark, models[(winner, "tuned")][0], model_name(tables))
        load_model(path).transform(test.limit(1)).count()
    return out


def promoted_logistic(spark: SparkSession, tables: str, n_draws: int = 20, folds: int = 5):
    """The tuned logistic pipeline of the selection job, its encoding, and the split rows."""
    rows = stored(split_rows(spark, tables), "split")
    train = rows.where(F.col("split") == "train")
    tuned = mdl.random_search(train, "logistic", NUMERIC_FEATURES, CATEGORICAL_FEATURES, n_draws, folds)
    best = json.loads(next(r["params"] for r in tuned if r["best"]))
    model, enc = mdl.fit_family(train, "logistic", best, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return model, enc, rows


def _encoded_contribs(model, enc, rows: DataFrame, train: DataFrame) -> DataFrame:
    """Per (employee, encoded feature) contribution ``coef * (x - training mean of x)``."""
    coefs = dict(mdl.logistic_coefficients(model, enc))
    enc_model = model.stages[0]
    names = enc.names
    encoded = enc_model.transform(rows)
    means = enc_model.transform(train).agg(*[F.avg(F.col(f"_enc{i}")).alias(f"m{i}")
                                             for i in range(len(names))]).first()
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_enc{i}").alias("value"),
                               (F.lit(coefs[n]) * (F.col(f"_enc{i}") - F.lit(means[f"m{i}"]))).alias("contribution"))
                      for i, n in enumerate(names)])
    return encoded.select(KEY, F.inline(pairs))


def rollup_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic contributions of the test rows summed onto their source columns via encoding lineage."""
    model, enc, train, test = _fit(spark, tables, "logistic", {"C": mdl.CHOSEN_C})
    contribs = _encoded_contribs(model, enc, test, train)
    lineage = spark.createDataFrame(enc.lineage, "feature string, source_column string")
    return ex.rollup_contributions(contribs, lineage)


def explain_top_risks(spark: SparkSession, tables: str, n_draws: int = 20, folds: int = 5,
                      text_path: str | None = None) -> DataFrame:
    """Strongest source-column contributions of the tuned logistic model for selected test cases."""
    model, enc, rows = promoted_logistic(spark, tables, n_draws, folds)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scored = mdl.score(model, test, [KEY, "label"])
    cases = ex.select_cases(scored, 5, 3).cache()
    contribs = _encoded_contribs(model, enc, test.join(cases.select(KEY), KEY, "left_semi"), train)
    lineage = spark.createDataFrame(enc.lineage, "feature string, source_column string")
    rolled = ex.rollup_contributions(contribs, lineage).withColumnRenamed("source_column", "feature")
    top = ex.top_contributions(rolled, 8)
    mean = scored.agg(F.avg("score").alias("mean_score"))
    lines = ex.narratives(cases, top, mean)
    path = text_path or work_dir(spark, "risk_explanations")
    lines.repartition(1).sortWithinPartitions(KEY, "line_no").select("line").write.text(path)
    out = top.join(cases, KEY)
    return out.select(KEY, F.col("score").alias("risk_score"), F.col("label").alias("actual"), "predicted",
                      "feature_rank", "feature", "contribution", "direction", "tag")


def scoring_model(spark: SparkSession, tables: str, model_path: str | None = None):
    """The pipeline requests are scored with: the saved one at ``model_path``, else the promoted one.

    If none was promoted for these tables yet, the logistic family is tuned and
    promoted first.  If it is not good enough for that, its regression at the
    library's own penalty scores.
    """
    if model_path is None:
        model_path = promoted_model(spark, model_name(tables))
    if model_path is None:
        train_select_promote(spark, tables, families=("logistic",))
        model_path = promoted_model(spark, model_name(tables))
    if model_path is not None:
        return load_model(model_path)
    model, _, _, _ = _fit(spark, tables, "logistic", {"C": mdl.CHOSEN_C})
    return load_model(save_model(model, work_dir(spark, "scoring_model")))


def score_batch_records(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Accepted requests scored by a saved pipeline: class, label, probability, tier and actions.

    Rejected requests and their reasons go to a reject table, scored rows to a
    scored table, both in a fresh folder under the shared checkpoint folder.
    """
    model = scoring_model(spark, tables, model_path)
    return score_requests(conformed(spark, tables), model, spark, write=True)


def score_requests(conformed_df: DataFrame, model, spark: SparkSession, write: bool = False) -> DataFrame:
    keep = [c for c in ("received_at",) if c in conformed_df.columns and not write]
    if write:
        conformed_df = stored(conformed_df, "conformed")  # parsed once for the scored and the rejected requests
    scored = sc.score_accepted(conformed_df.where(F.col("accepted")), model, keep)
    if write:
        base = work_dir(spark, "batch_scoring")
        conformed_df.where(~F.col("accepted")).select("request_id", "reasons").write.parquet(
            f"{base}/rejects")
        scored.write.parquet(f"{base}/scored")
        return spark.read.parquet(f"{base}/scored")
    return scored


def score_request_stream(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Requests scored by a streaming query, redeliveries once, late requests included.

    The query runs until all available requests are processed; scored rows
    and rejects are appended per micro-batch (see ``churnlens.streaming.scoring``).
    """
    from churnlens.plans.quality import request_stream
    from churnlens.streaming.scoring import read_scored, start_request_scoring
    model = scoring_model(spark, tables, model_path)
    folder = work_dir(spark, "stream_scoring")
    query = start_request_scoring(request_stream(spark, tables), model, folder, f"{folder}/checkpoint")
    query.awaitTermination()
    return read_scored(spark, folder)


def mitigate_parity_gap(spark: SparkSession, tables: str, attr: str = "MaritalStatus") -> DataFrame:
    """Group thresholds that equalise selection rates by marital status, before and after.

    The logistic pipeline at the chosen penalty scores both splits; randomised
    per-group thresholds are fitted on the training scores (best accuracy at a
    common selection rate) and applied to the test split.  One row per metric:
    demographic parity difference and accuracy on the test split, before and
    after mitigation.
    """
    from churnlens.operators import fairness as fair
    model, _, train, test = _fit(spark, tables, "logistic", {"C": mdl.CHOSEN_C})
    keep = [KEY, "label", attr]
    policy = fair.fit_parity_thresholds(mdl.score(model, train, keep), attr)
    after = fair.apply_thresholds(mdl.score(model, test, keep), policy, attr).cache()
    rows = []
    for metric, stat in (("demographic_parity_difference", lambda p: fair.demographic_parity(after, attr, p)),
                         ("accuracy", lambda p: after.agg(F.avg((F.col(p) == F.col("label")).cast("double"))))):
        rows.append((metric, float(stat("predicted").first()[0]), float(stat("mitigated").first()[0])))
    return spark.createDataFrame(rows, "metric string, before_mitigation double, after_mitigation double")


def local_surrogates(spark: SparkSession, tables: str, n_samples: int = 5000, n_keep: int = 10) -> DataFrame:
    """Per selected test employee, a locally weighted linear surrogate of the logistic pipeline.

    Cases are the five highest risks plus three drawn wrong predictions.  Each
    case gets ``n_samples`` perturbed copies in the encoded space (numeric
    features from N(0, 1) around the standardised scale, categories at their
    training frequencies), scored by the model; a kernel-weighted ridge fit on
    the interpretable features (scaled numeric values, category equal to the
    case's) keeps the ``n_keep`` strongest coefficients.
    """
    from pyspark.ml.functions import vector_to_array
    model, enc, train, test = _fit(spark, tables, "logistic", {"C": mdl.CHOSEN_C})
    cases = ex.select_cases(mdl.score(model, test, [KEY, "label"]), 5, 3).cache()
    numeric = [f"_enc{i}" for i in range(len(enc.numeric))]
    cat_cols = [c for c, _ in enc.categorical]
    shares = {}
    if cat_cols:
        melted = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category"))
                                                 for c in cat_cols])))
        # One row per (column, category): bounded by the encoding's categories.
        for r in melted.where(F.col("category").isNotNull()).groupBy("feature", "category").count().collect():
            shares.setdefault(r["feature"], {})[r["category"]] = r["count"]
    categorical = []
    for c, cats in enc.categorical:
        counts = [shares.get(c, {}).get(v, 0) for v in cats]
        total = float(sum(counts)) or 1.0
        cum, acc = [], 0
        for n in counts:
            acc += n
            cum.append(acc / total)
        categorical.append((c, cats, cum))
    instances = model.stages[0].transform(test.join(cases.select(KEY), KEY, "left_semi"))
    instances = instances.select(KEY, *numeric, *cat_cols)
    copies = ex.perturbed_copies(instances, numeric, categorical, n_samples)
    from pyspark.ml.functions import array_to_vector
    scored = model.stages[2].transform(copies.withColumn("features", array_to_vector("encoded")))
    scored = scored.withColumn("_p", vector_to_array("probability")[1])
    names = [c for c, *_ in enc.numeric] + [f"{c}=" for c in cat_cols]
    fits = ex.fit_surrogates(scored, names, n_keep=n_keep, instance_values=instances)
    out = fits.join(cases, KEY)
    return out.select(KEY, "tag", F.col("score").alias("risk_score"), "feature_rank", "feature", "coefficient",
                      "intercept", "local_r2", "local_prediction")


def forest_explanations(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encoded-feature Shapley contributions of the forest per test row, the lineage, and the scores.

    Returns ``(contribs, lineage, scored)``; ``contribs`` has a row per
    (employee, encoded feature) plus an ``(expected)`` row per employee.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    from churnlens.operators import treeshap
    model, enc, _, test = _fit(spark, tables, "forest", FOREST_PARAMS)
    trees = treeshap.forest_nodes(spark, model.stages[-1], work_dir(spark, "forest_model"))
    encoded = PipelineModel(stages=model.stages[:2]).transform(test)
    rows = encoded.select(KEY, vector_to_array("features").alias("x"))
    contribs = treeshap.forest_contributions(rows, trees, enc.names)
    lineage = spark.createDataFrame(enc.lineage, "feature string, source_column string")
    return contribs, lineage, mdl.score(model, test, [KEY, "label"])


def tree_contributions(spark: SparkSession, tables: str) -> DataFrame:
    """Exact path-dependent Shapley contributions of the forest's class-1 probability per test employee.

    Averaged over trees, node covers from the training weights, rolled up
    from encoded features to source columns.  Unit: probability.
    """
    contribs, lineage, _ = forest_explanations(spark, tables)
    return ex.rollup_contributions(contribs.where(F.col("feature") != "(expected)"), lineage) \
        .select(KEY, "source_column", "contribution")
