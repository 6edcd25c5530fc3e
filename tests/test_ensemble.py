import math

import pytest
from cohortlab.plans.mortality import MortalityFeatures


def _parse(line):
    tok = line.split()
    entries = [t.split(":") for t in tok[1:]]
    return int(tok[0]), [int(i) for i, _ in entries], [float(v) for _, v in entries]


def _sequential_sgd(rows, eta=0.01, mu=0.001):
    w = {}
    for _, line in sorted(rows):
        y, idx, val = _parse(line)
        m = sum(w.get(i, 0.0) * v for i, v in zip(idx, val))
        p = 1.0 / (1.0 + math.exp(-m))
        for i, v in zip(idx, val):
            w[i] = (1 - 2 * mu * eta) * w.get(i, 0.0) - eta * (p - y) * v
    return w


def test_roc_auc_with_ties(spark):
    from cohortlab.operators.metrics import roc_auc, roc_curve
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    assert abs(roc_auc(df).first().auc - 0.875) < 1e-12
    pts = sorted((r.fpr, r.tpr) for r in roc_curve(df).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
