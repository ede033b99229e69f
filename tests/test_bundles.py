"""Published bundles of a small logistic model."""

import math

import pytest

from creditspark.functions.reasons import DEFAULT_REASON_MAPPER
from creditspark.operators.decisions import decide
from creditspark.operators.explain import attribute_linear, linear_terms
from creditspark.operators.models import fit_model
from creditspark.sources import bundle
from creditspark.sources.bundle import BundleError, load_bundle, publish_bundle, published_bundle


def test_a_failed_save_leaves_the_published_bundle_in_use(spark, tmp_path, monkeypatch):
    rows = [(i, int(i % 7 < 2 + i // 100), float(i), float(i * 37 % 101), "ab"[i % 2]) for i in range(200)]
    train = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, AMT_CREDIT double, AMT_ANNUITY double, KIND string")
    fitted, root = fit_model(train, "baseline"), str(tmp_path)
    vectors = fitted.preprocessor.transform(train, keep=["SK_ID_CURR"], array_col="x")
    terms = linear_terms(fitted.members[0], vectors)
    with pytest.raises(BundleError, match="no bundle"):
        published_bundle(spark, root)
    first = publish_bundle(spark, root, fitted, terms, DEFAULT_REASON_MAPPER, {"auto_approve_threshold": 0.1})
    assert published_bundle(spark, root) == first

    with monkeypatch.context() as broken:
        broken.setattr(bundle, "checksums", lambda *_: 1 / 0)  # the save stops before its manifest
        with pytest.raises(ZeroDivisionError):
            publish_bundle(spark, root, fitted, terms, DEFAULT_REASON_MAPPER)
    assert published_bundle(spark, root) == first
    assert publish_bundle(spark, root, fitted, terms, DEFAULT_REASON_MAPPER) == published_bundle(spark, root) != first

    loaded = load_bundle(spark, first)
    assert loaded.explainer == terms and loaded.policy == {"auto_approve_threshold": 0.1}
    decided = {r["SK_ID_CURR"]: r for r in decide(train, loaded).collect()}
    base = fitted.members[0].intercept + sum(w * m for w, m in zip(terms.weights, terms.means))
    for row in attribute_linear(vectors, terms).collect():  # attributions and the average row add up to the score
        pd = 1 / (1 + math.exp(-base - sum(row["attributions"])))
        assert decided[row["SK_ID_CURR"]]["pd_score"] == pytest.approx(pd)
    assert any("Total Credit Amount" in code for code in decided[199]["reason_codes"])
