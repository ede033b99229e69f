"""Default-risk models with Spark ML: logistic baseline, boosted-tree champion,
random-forest fallback, seed ensembles, cross-validation and tuning.

Training rows get balanced class weights (rarer class weighs more).  Inputs
are laid out deterministically (hash-partitioned by id into a count that
depends only on the row count, sorted within partitions), so a seed gives
the same model whatever the partitioning of the source tables.
"""

from __future__ import annotations

import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators import preprocess as PP
from creditspark.operators.explain import TreeEnsemble
from creditspark.operators.features import with_class_weights

KEY = "SK_ID_CURR"
LABEL = "TARGET"
WEIGHT = "class_weight"
ROWS_PER_PARTITION = 200_000

# Boosted-tree champion defaults (tree count, learning rate, leaves, sampling, class balance).
CHAMPION_DEFAULTS = {
    "n_estimators": 900, "learning_rate": 0.03, "num_leaves": 64, "min_child_samples": 20,
    "subsample": 0.85, "colsample_bytree": 0.85, "min_split_gain": 0.0,
}
FOREST_DEFAULTS = {"n_estimators": 800, "min_samples_leaf": 5, "max_depth": 30}
BASELINE_DEFAULTS = {"reg": 1e-4, "max_iter": 25}
# Tuning search space: (low, high, kind, step).  Spark's boosted trees have no
# penalties on leaf weights, so none are drawn.
SEARCH_SPACE = {
    "n_estimators": (500, 1400, "int", 100),
    "learning_rate": (0.015, 0.08, "log", None),
    "num_leaves": (31, 255, "int", 1),
    "min_child_samples": (20, 300, "int", 1),
    "subsample": (0.6, 1.0, "float", None),
    "colsample_bytree": (0.6, 1.0, "float", None),
    "min_split_gain": (0.0, 0.5, "float", None),
}
MODEL_KEYS = ("baseline", "champion", "forest")


def stable_layout(df: DataFrame, key: str = KEY) -> DataFrame:
    """Partition by id into ceil(n / ROWS_PER_PARTITION) parts, sorted within
    each: the layout depends on the data only, so seeded sampling inside the
    learners repeats across runs and input partitionings."""
    n = df.count()
    parts = max(1, math.ceil(n / ROWS_PER_PARTITION))
    return df.repartition(parts, key).sortWithinPartitions(key)


def champion_estimator(params: dict | None = None, seed: int = 42) -> GBTClassifier:
    p = {**CHAMPION_DEFAULTS, **(params or {})}
    unknown = set(p) - set(CHAMPION_DEFAULTS)
    if unknown:
        raise ValueError(f"unknown champion parameters: {sorted(unknown)}")
    depth = max(1, min(30, math.ceil(math.log2(max(2, int(p["num_leaves"]))))))
    return GBTClassifier(
        featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, maxIter=int(p["n_estimators"]),
        stepSize=float(p["learning_rate"]), maxDepth=depth, minInstancesPerNode=int(p["min_child_samples"]),
        subsamplingRate=float(p["subsample"]), featureSubsetStrategy=str(float(p["colsample_bytree"])),
        minInfoGain=float(p["min_split_gain"]), seed=int(seed), lossType="logistic", maxBins=64)


def forest_estimator(params: dict | None = None, seed: int = 42) -> RandomForestClassifier:
    p = {**FOREST_DEFAULTS, **(params or {})}
    return RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, numTrees=int(p["n_estimators"]),
        maxDepth=int(min(30, p["max_depth"])), minInstancesPerNode=int(p["min_samples_leaf"]), seed=int(seed),
        maxBins=64)


def baseline_estimator(params: dict | None = None) -> LogisticRegression:
    p = {**BASELINE_DEFAULTS, **(params or {})}
    return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, regParam=float(p["reg"]),
                              elasticNetParam=0.0, maxIter=int(p["max_iter"]), standardization=True)


def estimator(model_key: str, params: dict | None = None, seed: int = 42):
    if model_key == "champion":
        return champion_estimator(params, seed)
    if model_key == "forest":
        return forest_estimator(params, seed)
    if model_key == "baseline":
        return baseline_estimator(params)
    raise ValueError(f"unknown model key {model_key!r}; expected one of {MODEL_KEYS}")


@dataclass
class FittedModel:
    """A preprocessor plus one or more fitted Spark ML classifiers (a seed
    ensemble averages member probabilities)."""
    model_key: str
    preprocessor: PP.Preprocessor
    members: list = field(default_factory=list)
    params: dict = field(default_factory=dict)

    def score(self, df: DataFrame, keep: list[str] | None = None, pd_col: str = "pd") -> DataFrame:
        """``keep`` columns plus the probability of default, averaged over members."""
        keep = [c for c in (keep or [KEY, LABEL]) if c in df.columns]
        x = self.preprocessor.transform(df, keep=keep)
        probs = []
        for i, m in enumerate(self.members):
            x = m.setProbabilityCol(f"_prob{i}").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}") \
                .transform(x)
            probs.append(vector_to_array(F.col(f"_prob{i}"))[1])
        avg = probs[0] if len(probs) == 1 else sum(probs[1:], probs[0]) / float(len(probs))
        return x.select(*keep, avg.alias(pd_col))


def fit_model_preprocessor(train: DataFrame) -> PP.Preprocessor:
    """Preprocessing without protected columns and without features derived from them."""
    return PP.fit_preprocessor(train, protected=[*PP.PROTECTED, *PP.DERIVED_FROM_PROTECTED])


def fit_model(train: DataFrame, model_key: str = "champion", params: dict | None = None,
              seeds=(42,), key: str = KEY, preprocessor: PP.Preprocessor | None = None) -> FittedModel:
    """Fit preprocessing on ``train`` (labelled rows only) and one model per seed.

    A preprocessor already fitted on the same rows can be passed to share it
    between models.
    """
    pre = preprocessor or fit_model_preprocessor(train)
    rows = with_class_weights(train.withColumn(LABEL, F.col(LABEL).cast("int")))
    x = pre.transform(rows, keep=[key, LABEL, WEIGHT])
    x = stable_layout(x.withColumn(LABEL, F.col(LABEL).cast("double")), key).persist()
    try:
        members = [estimator(model_key, params, s).fit(x) for s in seeds]
    finally:
        x.unpersist()
    return FittedModel(model_key, pre, members, dict(params or {}))


# ------------------------------------------------------------ explainability

def model_nodes(model, spark) -> DataFrame:
    """The fitted trees as a node table ``(treeID, id, prediction, impurityStats,
    rawCount, leftChild, rightChild, featureIndex, threshold)``, read from the
    model's saved form (Parquet) in the shared scratch folder."""
    from creditspark.session import scratch_path
    path = scratch_path(spark, "tree-model")
    model.write().overwrite().save(path)
    return spark.read.parquet(path + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.rawCount",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))


def tree_ensemble(model, n_features: int, spark) -> TreeEnsemble:
    """The fitted boosted-tree or forest model as a :class:`TreeEnsemble`.

    Boosted trees explain the log-odds (Spark's GBT probability is
    sigmoid(2 x weighted sum of trees)); forests explain the probability of
    default (the mean of the trees' leaf default shares).  The node table is
    a bounded model artefact (trees x nodes), so it is collected once.
    """
    nodes = model_nodes(model, spark).toPandas().sort_values(["treeID", "id"]).reset_index(drop=True)
    weights = list(model.treeWeights)
    sizes = nodes.groupby("treeID", sort=True).size()
    offsets = dict(zip(sizes.index, np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]])))
    base = nodes["treeID"].map(offsets).to_numpy()
    lc, rc = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
    left = np.where(lc >= 0, lc + base, -1)
    right = np.where(rc >= 0, rc + base, -1)
    thr = nodes["threshold"].fillna(0.0).to_numpy(dtype=float)
    tw = nodes["treeID"].map(lambda t: weights[t]).to_numpy(dtype=float)
    if isinstance(model, GBTClassificationModel):
        value = 2.0 * tw * nodes["prediction"].to_numpy(dtype=float)
        output = "log_odds"
    else:
        share = np.array([(s[1] / sum(s)) if s is not None and len(s) > 1 and sum(s) > 0 else 0.0
                          for s in nodes["impurityStats"]])
        value = share * tw / float(sum(weights))
        output = "probability"
    roots = [int(offsets[t]) for t in sorted(offsets)]
    return TreeEnsemble(roots=roots, left=left, right=right, feature=nodes["featureIndex"].to_numpy(),
                        threshold=thr, value=value, cover=nodes["rawCount"].to_numpy(dtype=float),
                        n_features=n_features, output=output)


def native_importance(fitted: FittedModel, spark) -> DataFrame:
    """``(feature, importance)``: split counts for boosted trees, impurity gain
    for forests, signed coefficients for the linear baseline."""
    names = fitted.preprocessor.feature_names
    m = fitted.members[0]
    name_df = spark.createDataFrame(list(enumerate(names)), "featureIndex int, feature string")
    if fitted.model_key == "champion":
        splits = (model_nodes(m, spark).where(F.col("leftChild") >= 0)
                  .groupBy("featureIndex").agg(F.count("*").cast("double").alias("importance")))
        return name_df.join(splits, on="featureIndex", how="inner").select("feature", "importance")
    values = m.coefficients.toArray() if fitted.model_key == "baseline" else m.featureImportances.toArray()
    imp = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "featureIndex int, importance double")
    return name_df.join(imp, on="featureIndex").where(F.col("importance") != 0).select("feature", "importance")


# ------------------------------------------------------------------- tuning

def draw_params(rng: random.Random) -> dict:
    """One random draw from the tuning search space."""
    out = {}
    for name, (lo, hi, kind, step) in SEARCH_SPACE.items():
        if kind == "int":
            k = rng.randrange(0, (hi - lo) // step + 1)
            out[name] = float(lo + k * step)
        elif kind == "log":
            out[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
        else:
            out[name] = float(rng.uniform(lo, hi))
    return out


def side_by_side(spark: SparkSession, work, items, at_once: int) -> list:
    """``work`` of each item in order, up to ``at_once`` of them running as Spark jobs at the same time.

    Trees grow in many small jobs, one after another; a cluster that one model
    leaves idle can fit several.  The first error ends the call.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def search(spark: SparkSession, evaluate, n_trials: int, timeout_s: float, seed: int = 42,
           at_once: int = 4) -> list[tuple[int, dict, object]]:
    """``(trial, params, evaluate(params))`` of every trial that began within the time budget.

    Trial ``i`` draws the same parameters however many run at once.
    """
    rng = random.Random(seed)
    drawn = [(i, draw_params(rng)) for i in range(n_trials)]
    end = time.monotonic() + timeout_s

    def run(trial):
        return (*trial, evaluate(trial[1])) if time.monotonic() < end else None

    return [done for done in side_by_side(spark, run, drawn, at_once) if done is not None]
