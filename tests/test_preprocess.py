"""The feature matrix against a direct pandas computation of fills and indicators."""

import numpy as np
import pandas as pd
import pytest

from creditspark.plans import explanations
from creditspark.operators import features as FE
from creditspark.sources.tables import read_table

PROTECTED = {"CODE_GENDER", "NAME_FAMILY_STATUS", "DAYS_BIRTH", "AGE_YEARS", "FLAG_OWN_REALTY"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_matrix_matches_pandas(spark, scale):
    from conftest import data_root
    import os
    data_dir = os.path.join(data_root(), scale)
    train = FE.add_business_features(read_table(spark, data_dir, "application_train")).toPandas()
    got = {r["SK_ID_CURR"]: (r["feature_names"], r["features"])
           for r in explanations.feature_matrix_job(spark, data_dir).collect()}
    cols = [c for c in train.columns if c not in {"SK_ID_CURR", "TARGET"} | PROTECTED]
    num = [c for c in cols if not pd.api.types.is_object_dtype(train[c]) and not pd.api.types.is_string_dtype(train[c])]
    cat = [c for c in cols if c not in num]
    names, fills, cats, modes = [], {}, {}, {}
    for c in num:
        vals = train[c].dropna().astype(float)
        if len(vals):
            fills[c] = float(np.median(vals))
            names.append(f"num__{c}")
    for c in cat:
        counts = train[c].dropna().value_counts()
        if len(counts):
            top = counts.max()
            modes[c] = min((v for v, n in counts.items() if n == top), key=lambda s: s.encode())
            cats[c] = sorted(set(train[c].fillna(modes[c])), key=lambda s: s.encode())
            names += [f"cat__{c}_{v}" for v in cats[c]]
    assert len(got) == len(train)
    for _, row in train.iterrows():
        fn, fv = got[row["SK_ID_CURR"]]
        assert fn == names
        want = [float(row[c]) if pd.notna(row[c]) else fills[c] for c in num if c in fills]
        for c in cats:
            v = row[c] if pd.notna(row[c]) else modes[c]
            want += [1.0 if v == k else 0.0 for k in cats[c]]
        assert fv == pytest.approx(want, rel=1e-12, abs=1e-9)
