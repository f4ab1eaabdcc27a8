"""Model preparation and training on Spark ML.

Statistics learnt from the training rows (medians, means, scales, category
lists, class weights) are computed with distributed aggregates and baked into
a ``SQLTransformer``, so the fitted preprocessing is an ordinary, savable
``PipelineModel`` stage that behaves the same in batch and streaming scoring.
Only those statistics and the model parameters reach the driver.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.hashing import uniform
from churnlens.operators import logistic_grid
from churnlens.operators.evaluate import roc_auc
from churnlens.operators.quantiles import exact_quantiles
from churnlens.operators.ranking import running_totals
from churnlens.session import stored, work_dir

# Columns never used as model features: leakage, identity and constants.
NEVER_FEATURES = ["Attrition", "TerminationNotes", "termination_type", "performance_rating_was_missing",
                  "EmployeeNumber", "HireDate", "hire_day_of_week", "Over18", "EmployeeCount", "StandardHours",
                  "manager_id", "race_ethnicity", "attrition_label_voluntary_only", "label"]

CHOSEN_C = 0.0746


def population(kind: str = "termination_type", label: str = "attrition_label_voluntary_only"):
    return (F.when(F.col(kind) == "Involuntary", "involuntary")
             .when(F.col(label).isNotNull(), "labelled").otherwise("unlabelled"))


def select_features(df: DataFrame, exclude: Sequence[str] = NEVER_FEATURES) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns present in ``df``, by type."""
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in exclude or f.name.startswith("_"):
            continue
        t = f.dataType.simpleString()
        if t in ("int", "bigint", "double", "float", "smallint", "tinyint"):
            num.append(f.name)
        elif t == "string":
            cat.append(f.name)
    return num, cat


def split_quotas(counts: dict[int, int], test_frac: float = 0.2) -> dict[int, int]:
    """Per-class test sizes: largest remainder of ``ceil(frac*n)``, ties to the larger class, then class 0."""
    n = sum(counts.values())
    total = math.ceil(test_frac * n)
    exact = {c: total * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c], c))
    for c in order[:rest]:
        quota[c] += 1
    return quota


def stratified_split(pool: DataFrame, label: str = "label", key: str = "EmployeeNumber",
                     test_frac: float = 0.2, salt: str = "split") -> DataFrame:
    """Repeatable stratified split: per class the quota of smallest (u, key) rows are test.

    Class counts come from one aggregate; ranks within each class come from a
    distributed running count over (label, u, key) minus the class offset, so
    no class is ranked inside a single task.
    """
    counts = {int(r[label]): int(r["n"]) for r in pool.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = split_quotas(counts, test_frac)
    offset, acc = {}, 0
    for c in sorted(counts):
        offset[c] = acc
        acc += counts[c]
    spark = pool.sparkSession
    plan = spark.createDataFrame([(c, offset[c], quota[c]) for c in counts], f"{label} int, _off long, _q long")
    staged = pool.withColumn("_u", uniform(salt, key))
    ranked = running_totals(staged, [F.col(label), F.col("_u"), F.col(key)], {"rn": F.lit(1)})
    ranked = ranked.join(F.broadcast(plan), label)
    split = F.when(F.col("rn") - F.col("_off") <= F.col("_q"), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_u", "rn", "_off", "_q")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights ``n / (2 n_c)`` per class and the boosting weight ``n_0 / n_1``."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    tot = g.agg(F.sum("n_c").alias("_n"), F.sum(F.when(F.col(label) == 0, F.col("n_c"))).alias("_n0"),
                F.sum(F.when(F.col(label) == 1, F.col("n_c"))).alias("_n1"))
    out = g.crossJoin(F.broadcast(tot))
    return out.select(F.col(label).cast("int").alias("label"), "n_c",
                      (F.col("_n") / (2.0 * F.col("n_c"))).alias("weight"),
                      F.when(F.col("_n1") > 0, F.col("_n0") / F.col("_n1")).alias("pos_weight"))


def with_weights(train: DataFrame, label: str = "label", positive_only: bool = False,
                 out: str = "weight") -> DataFrame:
    """Attach class weights: balanced, or 1 for negatives and n_0/n_1 for positives."""
    w = class_weights(train, label)
    if positive_only:
        w = w.select("label", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(1.0).alias(out))
    else:
        w = w.select("label", F.col("weight").alias(out))
    return train.join(F.broadcast(w.withColumnRenamed("label", label)), label)


def fit_impute_scale(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per feature: training median, then mean and population std of the median-filled values."""
    med = exact_quantiles(train, {f"_m{i}": F.col(c) for i, c in enumerate(cols)}, [0.5])
    med = med.select(*[F.col(c)[0].alias(c) for c in med.columns])
    staged = train.crossJoin(F.broadcast(med))
    aggs = []
    for i, c in enumerate(cols):
        filled = F.coalesce(F.col(c).cast("double"), F.col(f"_m{i}"))
        aggs += [F.first(f"_m{i}").alias(f"_m{i}"), F.avg(filled).alias(f"_a{i}"), F.stddev_pop(filled).alias(f"_s{i}")]
    row = staged.agg(*aggs)
    return row.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.col(f"_m{i}").alias("median"), F.col(f"_a{i}").alias("mean"),
        F.when(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) == 0, 1.0).otherwise(F.col(f"_s{i}")).alias("scale"))
        for i, c in enumerate(cols)])))


def one_hot_categories(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null training values per categorical feature, indexed in binary order."""
    melted = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category"))
                                             for c in cols])))
    cats = melted.where(F.col("category").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("category")
    return cats.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


# Each category becomes a column of the model's input.
MOST_CATEGORIES = 5000


@dataclass
class Encoding:
    """Fitted preprocessing: the SQL projection and the lineage of every encoded column."""
    numeric: list[tuple[str, float, float, float]]
    categorical: list[tuple[str, list[str]]]
    names: list[str] = field(default_factory=list)
    lineage: list[tuple[str, str]] = field(default_factory=list)

    def statement(self) -> str:
        parts = []
        self.names, self.lineage = [], []
        for c, med, mean, scale in self.numeric:
            parts.append(f"(coalesce(CAST({_quote(c)} AS DOUBLE), {_lit(med)}) - {_lit(mean)}) / {_lit(scale)}"
                         f" AS _enc{len(self.names)}")
            self.names.append(c)
            self.lineage.append((c, c))
        for c, cats in self.categorical:
            for v in cats:
                name = f"{c}={v}"
                parts.append(f"CASE WHEN {_quote(c)} = {_lit(v)} THEN 1.0 ELSE 0.0 END AS _enc{len(self.names)}")
                self.names.append(name)
                self.lineage.append((name, c))
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self) -> list:
        stmt = self.statement()
        enc_cols = [f"_enc{i}" for i in range(len(self.names))]
        return [SQLTransformer(statement=stmt), VectorAssembler(inputCols=enc_cols, outputCol="features")]


def fit_encoding(train: DataFrame, num: Sequence[str], cat: Sequence[str],
                 most: int = MOST_CATEGORIES) -> Encoding:
    """Learn fill values, scales and categories; more than ``most`` categories in total are an error."""
    stats = {r["feature"]: r for r in fit_impute_scale(train, num).collect()} if num else {}
    numeric = [(c, stats[c]["median"] if stats[c]["median"] is not None else 0.0, stats[c]["mean"] or 0.0,
                stats[c]["scale"]) for c in num]
    cats: dict[str, list[str]] = {c: [] for c in cat}
    if cat:
        found = one_hot_categories(train, cat).limit(most + 1).collect()
        if len(found) > most:
            raise ValueError(f"over {most} categories in {', '.join(cat)}: group rare values or leave a column out")
        for r in sorted(found, key=lambda r: (r["feature"], r["index"])):
            cats[r["feature"]].append(r["category"])
    return Encoding(numeric, [(c, cats[c]) for c in cat])


FAMILIES = ("logistic", "tree", "forest", "boosted")


def _tree_depth(params: dict) -> int:
    """Spark grows trees to depth 30 at most; a deeper request is an error, not a shallower tree."""
    depth = int(params.get("max_depth", 30))
    if depth > 30:
        raise ValueError(f"trees can be at most 30 levels deep, not {depth}")
    return depth


def make_classifier(family: str, params: dict | None = None, weight_sum: float | None = None,
                    seed: int = 42):
    """A Spark ML classifier for a family, with explicit settings.

    Single trees and forests cache each row's node id between levels instead of
    passing the trees to the executors at every level (same trees, fewer
    passes).  Boosting grows one shallow tree at a time: walking down that tree
    again is cheaper than writing a node id for every row and level.
    """
    p = dict(params or {})
    if family == "logistic":
        c = p.get("C", 1.0)
        reg = 1.0 / (c * weight_sum) if weight_sum else 1.0 / c
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg,
                                  elasticNetParam=0.0, standardization=False, maxIter=p.get("max_iter", 1000),
                                  tol=p.get("tol", 1e-10), fitIntercept=True)
    if family == "tree":
        return DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      maxDepth=_tree_depth(p),
                                      minInstancesPerNode=int(p.get("min_samples_leaf", 1)), maxBins=64, seed=seed,
                                      cacheNodeIds=True)
    if family == "forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=int(p.get("n_estimators", 100)),
                                      maxDepth=_tree_depth(p),
                                      minInstancesPerNode=int(p.get("min_samples_leaf", 1)),
                                      featureSubsetStrategy="sqrt", bootstrap=True, maxBins=64, seed=seed,
                                      cacheNodeIds=True)
    if family == "boosted":
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", lossType="logistic",
                             maxIter=int(p.get("n_estimators", 100)), maxDepth=int(p.get("max_depth", 6)),
                             stepSize=float(p.get("learning_rate", 0.3)), maxBins=64, seed=seed,
                             cacheNodeIds=False)
    raise ValueError(family)


def with_split_size(model, rows: int):
    """A decision tree whose nodes under ``rows`` training rows are leaves; other models unchanged.

    Spark's trees have no such setting.  Nodes split independently of each
    other, so turning the small ones into leaves afterwards gives the same tree.
    """
    if rows <= 2 or not isinstance(model, DecisionTreeClassificationModel):
        return model
    spark = SparkSession.builder.getOrCreate()  # threads of a search have no active session
    whole, cut = work_dir(spark, "tree"), work_dir(spark, "cut_tree")
    model.save(whole)
    nodes = spark.read.parquet(f"{whole}/data")
    small = F.col("rawCount") < rows
    nodes = nodes.withColumns({c: F.when(small, F.lit(-1)).otherwise(F.col(c)) for c in ("leftChild", "rightChild")})
    nodes.write.parquet(f"{cut}/data")
    spark.read.text(f"{whole}/metadata").coalesce(1).write.text(f"{cut}/metadata")
    return DecisionTreeClassificationModel.load(cut)


# Spark keeps a count and a node per row and tree while it grows a forest; a task holds at most about this many.
TREE_CELLS = 8_000_000
TREE_ROWS = 100_000


def spread_for_trees(rows: DataFrame, trees: int) -> DataFrame:
    """Deal large training tables into parts whose size does not grow with the table; small ones stay as they are."""
    most = max(1, min(TREE_ROWS, TREE_CELLS // trees))
    total = rows.count()
    return rows if total <= TREE_ROWS else rows.repartition(-(-total // most))


def fit_family(train: DataFrame, family: str, params: dict | None, num: Sequence[str], cat: Sequence[str],
               label: str = "label") -> tuple[PipelineModel, Encoding]:
    """Fit preprocessing on ``train``, weight the classes, and fit the classifier."""
    enc = fit_encoding(train, num, cat)
    weighted = with_weights(train, label, positive_only=(family == "boosted"))
    if label != "label":
        weighted = weighted.withColumnRenamed(label, "label")
    weight_sum = weighted.agg(F.sum("weight")).first()[0] if family == "logistic" else None
    clf = make_classifier(family, params, weight_sum)
    if family != "logistic":
        weighted = spread_for_trees(weighted, clf.getNumTrees() if family == "forest" else 1)
    model = Pipeline(stages=enc.stages() + [clf]).fit(weighted)
    split_size = (params or {}).get("min_samples_split", 2)
    return PipelineModel([*model.stages[:-1], with_split_size(model.stages[-1], split_size)]), enc


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Probability of class 1 as ``score`` and the 0/1 prediction at 0.5."""
    out = model.transform(df)
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("score"), (p > 0.5).cast("int").alias("predicted"))


def logistic_coefficients(model: PipelineModel, enc: Encoding) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [(n, float(c)) for n, c in zip(enc.names, coefs)] + [("(intercept)", float(lr.intercept))]


def search_space(family: str, n_draws: int = 20, seed: int = 42) -> list[dict]:
    """Seeded random settings per family (integer ranges inclusive, C log-uniform)."""
    rng = random.Random(f"{seed}|{family}")
    draws = []
    for _ in range(n_draws):
        if family == "logistic":
            draws.append({"C": 10 ** rng.uniform(-3, 2)})
        elif family == "tree":
            draws.append({"max_depth": rng.randint(2, 19), "min_samples_leaf": rng.randint(1, 19),
                          "min_samples_split": rng.randint(2, 19)})
        elif family == "forest":
            draws.append({"n_estimators": rng.randint(100, 399), "max_depth": rng.randint(3, 19),
                          "min_samples_leaf": rng.randint(1, 9)})
        else:
            draws.append({"n_estimators": rng.randint(100, 399), "max_depth": rng.randint(3, 9),
                          "learning_rate": rng.uniform(0.01, 0.30)})
    return draws


def fold_column(df: DataFrame, label: str = "label", key: str = "EmployeeNumber", k: int = 5,
                salt: str = "fold") -> DataFrame:
    """Stratified fold ids 0..k-1: rank within class by (u, key), dealt round-robin."""
    counts = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    offset, acc = {}, 0
    for c in sorted(counts):
        offset[c] = acc
        acc += counts[c]
    plan = df.sparkSession.createDataFrame([(c, offset[c]) for c in counts], f"{label} int, _off long")
    ranked = running_totals(df.withColumn("_u", uniform(salt, key)), [F.col(label), F.col("_u"), F.col(key)],
                            {"rn": F.lit(1)})
    ranked = ranked.join(F.broadcast(plan), label)
    return ranked.withColumn("fold", ((F.col("rn") - F.col("_off") - 1) % k).cast("int")).drop("_u", "rn", "_off")


def encoded_folds(train: DataFrame, num: Sequence[str], cat: Sequence[str], k: int = 5,
                  key: str = "EmployeeNumber") -> list[tuple[DataFrame, DataFrame, float]]:
    """Per stratified fold: the fit part and the held-out part, encoded with the fit part's statistics.

    Imputation, scaling, categories and class weights are refit on each
    fold's fit part.  The encoded parts are written to the shared folder, so that
    every family and every draw of a search starts from a plain scan.  Returns ``(fit, held_out,
    weight_sum)`` per fold; ``fit`` has ``label``, ``weight`` (balanced),
    ``boost_weight`` (positives up-weighted) and ``features``.
    """
    folded = stored(fold_column(train, key=key, k=k), "folds")

    def encoded(f: int) -> tuple[DataFrame, DataFrame, float]:
        fit_part = folded.where(F.col("fold") != f)
        held = folded.where(F.col("fold") == f)
        prep = PipelineModel(stages=fit_encoding(fit_part, num, cat).stages())
        w = class_weights(fit_part).select(
            "label", "weight", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(1.0).alias("boost_weight"))
        fit_vec = stored(prep.transform(fit_part.join(F.broadcast(w), "label")).select(
            "label", "weight", "boost_weight", "features"), "fold-fit")
        held_vec = stored(prep.transform(held).select(key, "label", "features"), "fold-held-out")
        return fit_vec, held_vec, float(fit_vec.agg(F.sum("weight")).first()[0])

    # Each fold is a row of short jobs, most of whose time goes into planning.
    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(encoded, range(k)))


def random_search(train: DataFrame, family: str, num: Sequence[str], cat: Sequence[str], n_draws: int = 20,
                  k: int = 5, key: str = "EmployeeNumber", folds=None, parallelism: int = 1,
                  search_tol: float = 1e-10) -> list[dict]:
    """Mean k-fold ROC-AUC of each seeded draw; preprocessing and weights refit on each fold.

    All logistic draws and folds are fitted together.  Those of the tree families
    are independent Spark ML jobs; ``parallelism`` of them run concurrently from a thread pool (the driver then needs memory for
    that many fits), each distributed by Spark.  Draws are ranked with a
    solver tolerance of ``search_tol`` (the final refit uses the model's own).
    Pass ``folds`` from :func:`encoded_folds` to share them across families.
    """
    folds = folds or encoded_folds(train, num, cat, k, key)
    draws = search_space(family, n_draws)
    if family == "logistic":
        scores = _penalty_scores(folds, [draw["C"] for draw in draws])
    else:
        scores = _fitted_scores(family, draws, folds, parallelism, search_tol)
    results = []
    for i, params in enumerate(draws):
        aucs = [a for j, a in scores if j == i and a is not None]
        results.append({"model": family, "draw": i + 1, "params": json.dumps(params, sort_keys=True),
                        "mean_cv_auc": sum(aucs) / len(aucs) if aucs else None})
    best = max(range(len(results)), key=lambda j: (results[j]["mean_cv_auc"] or -1, -j))
    for j, r in enumerate(results):
        r["best"] = j == best
    return results


def _penalty_scores(folds, penalties: Sequence[float]) -> list[tuple[int, float | None]]:
    """ROC-AUC of every penalty on every fold, from passes over the rows that all of them share."""
    fit = reduce(DataFrame.unionByName, [part.select(F.lit(f).alias("fold"), "label", "weight", "features")
                                         for f, (part, _, _) in enumerate(folds)])
    held = reduce(DataFrame.unionByName, [part.select(F.lit(f).alias("fold"), "label", "features")
                                          for f, (_, part, _) in enumerate(folds)])
    widths = {f: len(part.first()["features"]) for f, (part, _, _) in enumerate(folds)}
    scored = logistic_grid.score_grid(held, logistic_grid.fit_penalties(fit, widths, penalties))
    return [(r["model"], r["roc_auc"]) for r in roc_auc(scored, by=["fold", "model"]).collect()]


def _fitted_scores(family: str, draws: list[dict], folds, parallelism: int, search_tol: float) -> list[tuple[int, float]]:
    """ROC-AUC of every draw on every fold, each from a fit of its own."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC", numBins=0)

    def cv_auc(task):
        i, f = task
        fit_vec, held_vec, weight_sum = folds[f]
        data = fit_vec.withColumn("weight", F.col("boost_weight")) if family == "boosted" else fit_vec
        clf = make_classifier(family, {**draws[i], "tol": search_tol}, weight_sum)
        model = with_split_size(clf.fit(data), draws[i].get("min_samples_split", 2))
        return i, evaluator.evaluate(model.transform(held_vec))

    tasks = [(i, f) for i in range(len(draws)) for f in range(len(folds))]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(cv_auc, tasks))
