"""Explanations: path-dependent tree Shapley values and business reason codes.

Attributions follow Lundberg, Erion and Lee, "Consistent Individualized
Feature Attribution for Tree Ensembles" (2018): the polynomial-time
path-dependent TreeSHAP, using each node's training cover for the unknown
branch.  The tree ensemble is a small table of nodes shipped to every task;
rows are attributed batch by batch with ``mapInPandas`` (the only Python on
executors).  Everything after the attribution vector -- ranking, labelling,
de-duplicating reason codes -- is built-in array expressions.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions.reasons import (BASE_RISK_PROFILE, DEFAULT_REASON_MAPPER, direction_suffix,
                                           reason_by_keyword, reason_by_mapper)

KEY = "SK_ID_CURR"
MIN_ATTRIBUTION = 1e-6
MAX_REASONS = 5


@dataclass
class TreeEnsemble:
    """Nodes of additive trees on the log-odds (or probability) scale.

    Arrays are indexed by global node id; ``roots`` lists each tree's root.
    A leaf has ``left == -1``; ``value`` is the leaf's contribution already
    multiplied by the tree's weight, so the model output is ``sum of leaf values``.
    """
    roots: list[int]
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    n_features: int
    output: str = "log_odds"  # or "probability"

    def expected_value(self) -> float:
        total = 0.0
        for r in self.roots:
            total += self._expect(r)
        return total

    def _expect(self, j: int) -> float:
        if self.left[j] < 0:
            return float(self.value[j])
        l, r = self.left[j], self.right[j]
        return (self.cover[l] * self._expect(l) + self.cover[r] * self._expect(r)) / self.cover[j]

    def predict_margin(self, x: np.ndarray) -> float:
        total = 0.0
        for j in self.roots:
            while self.left[j] >= 0:
                j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
            total += self.value[j]
        return total

    def leaf_paths(self) -> list[tuple[float, list[int], list[list[tuple[float, bool]]], np.ndarray]]:
        """Per leaf: value, the distinct features on its path, each feature's
        split conditions ``(threshold, goes_left)`` and its zero fraction
        (product of cover ratios along the path)."""
        out = []

        def walk(j, conds):
            if self.left[j] < 0:
                feats, zs, splits = [], [], []
                for f, thr, left, z in conds:
                    if f in feats:
                        k = feats.index(f)
                        zs[k] *= z
                        splits[k].append((thr, left))
                    else:
                        feats.append(f)
                        zs.append(z)
                        splits.append([(thr, left)])
                out.append((float(self.value[j]), feats, splits, np.array(zs, dtype=float)))
                return
            f, thr, c = int(self.feature[j]), float(self.threshold[j]), self.cover[j]
            walk(self.left[j], conds + [(f, thr, True, self.cover[self.left[j]] / c)])
            walk(self.right[j], conds + [(f, thr, False, self.cover[self.right[j]] / c)])

        for r in self.roots:
            walk(r, [])
        return out

    def shap_values_batch(self, X: np.ndarray, paths=None) -> np.ndarray:
        """Path-dependent TreeSHAP for a batch of rows, vectorised over rows.

        For a leaf whose path holds features P with zero fractions z and, per
        row, one fractions o (1 when the row follows every split of that
        feature on the path), feature i receives
        ``v (o_i - z_i) sum_s w(s, |P|) c_s`` where ``c_s`` is the coefficient
        of t^s in prod over j != i of (z_j + o_j t) and
        ``w(s, d) = s! (d - s - 1)! / d!`` -- the same values as the
        recursive algorithm, computed with array operations.
        """
        X = np.asarray(X, dtype=float)
        n = X.shape[0]
        phi = np.zeros((n, self.n_features))
        for v, feats, splits, z in (paths if paths is not None else self.leaf_paths()):
            d = len(feats)
            if d == 0:
                continue
            o = np.ones((n, d))
            for k, f in enumerate(feats):
                for thr, left in splits[k]:
                    goes_left = X[:, f] <= thr
                    o[:, k] *= goes_left if left else ~goes_left
            w = np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])
            for i in range(d):
                coef = np.zeros((n, d))
                coef[:, 0] = 1.0
                for j in range(d):
                    if j == i:
                        continue
                    shifted = np.zeros_like(coef)
                    shifted[:, 1:] = coef[:, :-1] * o[:, j:j + 1]
                    coef = coef * z[j] + shifted
                phi[:, feats[i]] += v * (o[:, i] - z[i]) * (coef @ w)
        return phi

    def predict_margin_batch(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        total = np.zeros(X.shape[0])
        for r in self.roots:
            node = np.full(X.shape[0], r)
            for _ in range(64):
                internal = self.left[node] >= 0
                if not internal.any():
                    break
                f = np.where(internal, self.feature[node], 0)
                go_left = X[np.arange(X.shape[0]), f] <= self.threshold[node]
                node = np.where(internal, np.where(go_left, self.left[node], self.right[node]), node)
            total += self.value[node]
        return total

    def shap_values(self, x: np.ndarray) -> np.ndarray:
        phi = np.zeros(self.n_features)
        for r in self.roots:
            self._recurse(r, x, phi, [], 1.0, 1.0, -1)
        return phi

    # --- path-dependent TreeSHAP (Algorithm 2 of the paper) ---
    def _recurse(self, j, x, phi, path, pz, po, pi):
        m = [e[:] for e in path]
        _extend(m, pz, po, pi)
        if self.left[j] < 0:
            for i in range(1, len(m)):
                w = _unwound_sum(m, i)
                phi[m[i][0]] += w * (m[i][2] - m[i][1]) * self.value[j]
            return
        f = self.feature[j]
        hot, cold = ((self.left[j], self.right[j]) if x[f] <= self.threshold[j]
                     else (self.right[j], self.left[j]))
        iz = io = 1.0
        k = next((i for i in range(1, len(m)) if m[i][0] == f), None)
        if k is not None:
            iz, io = m[k][1], m[k][2]
            _unwind(m, k)
        cj = self.cover[j]
        self._recurse(hot, x, phi, m, iz * self.cover[hot] / cj, io, f)
        self._recurse(cold, x, phi, m, iz * self.cover[cold] / cj, 0.0, f)


def _extend(m, pz, po, pi):
    l = len(m)
    m.append([pi, pz, po, 1.0 if l == 0 else 0.0])
    for i in range(l - 1, -1, -1):
        m[i + 1][3] += po * m[i][3] * (i + 1) / (l + 1)
        m[i][3] = pz * m[i][3] * (l - i) / (l + 1)


def _unwind(m, i):
    l = len(m) - 1
    n = m[l][3]
    pz, po = m[i][1], m[i][2]
    for j in range(l - 1, -1, -1):
        if po != 0:
            t = m[j][3]
            m[j][3] = n * (l + 1) / ((j + 1) * po)
            n = t - m[j][3] * pz * (l - j) / (l + 1)
        else:
            m[j][3] = m[j][3] * (l + 1) / (pz * (l - j))
    for j in range(i, l):
        m[j][0], m[j][1], m[j][2] = m[j + 1][0], m[j + 1][1], m[j + 1][2]
    m.pop()


def _unwound_sum(m, i):
    l = len(m) - 1
    pz, po = m[i][1], m[i][2]
    n = m[l][3]
    total = 0.0
    for j in range(l - 1, -1, -1):
        if po != 0:
            t = n * (l + 1) / ((j + 1) * po)
            total += t
            n = m[j][3] - t * pz * (l - j) / (l + 1)
        else:
            total += m[j][3] / pz / ((l - j) / (l + 1))
    return total


def fixed_tree() -> TreeEnsemble:
    """A fixed one-tree model: x0 <= 0.5 ? (x1 <= 2 ? 1.0 : 2.0) : -1.0,
    leaves in log-odds, node covers 100, 40, 10, 30, 60."""
    return TreeEnsemble(
        roots=[0], left=np.array([1, 2, -1, -1, -1]), right=np.array([4, 3, -1, -1, -1]),
        feature=np.array([0, 1, -1, -1, -1]), threshold=np.array([0.5, 2.0, 0.0, 0.0, 0.0]),
        value=np.array([0.0, 0.0, 1.0, 2.0, -1.0]), cover=np.array([100.0, 40.0, 10.0, 30.0, 60.0]),
        n_features=2)


def fixed_tree_margin(x0: Column, x1: Column) -> Column:
    """The same one-tree model as a column expression (no Python needed to score it)."""
    return F.when(x0 <= 0.5, F.when(x1 <= 2.0, F.lit(1.0)).otherwise(F.lit(2.0))).otherwise(F.lit(-1.0))


def attribute(df: DataFrame, model: TreeEnsemble, features_col: str = "x", keep: list[str] | None = None,
              out_col: str = "attributions") -> DataFrame:
    """Add per-row TreeSHAP values (array<double>, one per feature), the model
    margin and the base value, computed with array operations per Arrow batch
    on the executors."""
    keep = list(keep or [KEY])
    base = float(model.expected_value())
    # Ship this module's code with the task so executors need no installed copy.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"{out_col} array<double>", "margin double", "base_value double"])

    paths = model.leaf_paths()

    def run(batches):
        for pdf in batches:
            out = pdf[keep].copy()
            if len(pdf) == 0:
                out[out_col], out["margin"], out["base_value"] = [], [], []
                yield out
                continue
            X = np.stack([np.asarray(v, dtype=float) for v in pdf[features_col]])
            out[out_col] = list(model.shap_values_batch(X, paths))
            out["margin"] = model.predict_margin_batch(X)
            out["base_value"] = base
            yield out

    return df.select(*keep, features_col).mapInPandas(run, schema)


@dataclass
class LinearTerms:
    """A linear model's weight for each feature, on the log-odds scale, and the feature's mean over the training rows."""
    weights: list[float]
    means: list[float]


def linear_terms(model: LogisticRegressionModel, vectors: DataFrame, features_col: str = "features") -> LinearTerms:
    """The terms of a fitted logistic model; ``vectors`` are the rows it was trained on."""
    means = vectors.select(Summarizer.mean(F.col(features_col))).first()[0]
    return LinearTerms([float(w) for w in model.coefficients], [float(m) for m in means])


def attribute_linear(df: DataFrame, terms: LinearTerms, features_col: str = "x", keep: list[str] | None = None,
                     out_col: str = "attributions") -> DataFrame:
    """Add each feature's attribution: its weight times its distance from the mean.

    They add up to the row's log-odds less those of an average row.
    """
    distance = F.zip_with(F.col(features_col), F.lit(terms.means), lambda x, mean: x - mean)
    return df.select(*(keep or [KEY]), F.zip_with(distance, F.lit(terms.weights), lambda d, weight: d * weight).alias(out_col))


# ------------------------------------------------------------- reason codes

def _ranked_pairs(names: Column, values: Column) -> Column:
    """(feature, value, position) structs sorted by |value| descending, ties by position."""
    idx = F.sequence(F.lit(0), F.size(values) - 1)
    z = F.arrays_zip(names.alias("f"), values.alias("v"), idx.alias("i"))

    def cmp(a, b):
        da, db = F.abs(a["v"]), F.abs(b["v"])
        return (F.when(da > db, -1).when(da < db, 1)
                .when(a["i"] < b["i"], -1).when(a["i"] > b["i"], 1).otherwise(0))

    return F.array_sort(z, cmp)


def reason_codes_expr(names: Column, values: Column, mapper: dict[str, str] | None = None,
                      max_reasons: int = MAX_REASONS, min_abs: float = MIN_ATTRIBUTION) -> Column:
    """Up to ``max_reasons`` distinct codes: rank by |value|, drop tiny values,
    label with the mapper, add the direction, de-duplicate, keep the first ones.
    None left gives 'Base risk profile'; a missing or mis-sized attribution
    vector gives an empty list."""
    mapper = DEFAULT_REASON_MAPPER if mapper is None else mapper
    ranked = F.filter(_ranked_pairs(names, values), lambda s: F.abs(s["v"]) >= min_abs)
    labelled = F.transform(ranked, lambda s: F.concat(reason_by_mapper(s["f"], mapper), direction_suffix(s["v"])))
    codes = F.slice(F.array_distinct(labelled), 1, max_reasons)
    ok = values.isNotNull() & (F.size(values) == F.size(names))
    return (F.when(~ok, F.array().cast("array<string>"))
            .when(F.size(codes) == 0, F.array(F.lit(BASE_RISK_PROFILE)))
            .otherwise(codes))


def keyword_codes_expr(names: Column, values: Column, top: int = MAX_REASONS) -> Column:
    """Top ``top`` values by |value|, labelled by keyword rules with direction,
    then de-duplicated (keeping the first)."""
    ranked = F.slice(_ranked_pairs(names, values), 1, top)
    labelled = F.transform(ranked, lambda s: F.concat(reason_by_keyword(s["f"]), direction_suffix(s["v"])))
    return F.array_distinct(labelled)


def long_attributions(df: DataFrame, names: list[str], values_col: str = "attributions",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per applicant and feature: ``(keep..., feature, attribution)``."""
    keep = list(keep or [KEY])
    name_arr = F.array(*[F.lit(n) for n in names])
    return df.select(*keep, F.inline(F.arrays_zip(name_arr.alias("feature"), F.col(values_col).alias("attribution"))))


def global_attribution(long: DataFrame, top_n: int = 30) -> DataFrame:
    """Mean |attribution| per feature, top n, ranked (ties by name).

    The ranked table has one row per feature (a bounded model dimension), so
    the final ordering runs over a small table.
    """
    agg = long.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    w = F.row_number().over(Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc()))
    return agg.withColumn("rank", w.cast("int")).where(F.col("rank") <= top_n)
