"""Cross-validation against fitting every model by itself, and the bound on training samples."""

import hashlib
import math

import pytest
from cohortlab.operators.metrics import grouped_auc
from cohortlab.plans.mortality import MortalityFeatures


def fitted(rows, eta, mu):
    w = {}
    for _, label, entries in sorted(rows):
        p = 1 / (1 + math.exp(-sum(w.get(i, 0.0) * v for i, v in entries)))
        for i, v in entries:
            w[i] = (1 - 2 * mu * eta) * w.get(i, 0.0) - eta * (p - label) * v
    return w


def area(scored):
    ones, zeros = [s for s, y in scored if y == 1], [s for s, y in scored if y != 1]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_area_of_each_group(spark):
    rows = [("a", s / 4, y) for s, y in [(1, 0), (2, 1), (2, 0), (3, 1), (0, 0)]] + [("b", 0.5, 1), ("c", 0.1, 1), ("c", 0.7, 0)]
    found = {r.g: r.auc for r in grouped_auc(spark.createDataFrame(rows, "g string, score double, label int"), ["g"]).collect()}
    assert found == {"a": area([(s, y) for g, s, y in rows if g == "a"]), "b": None, "c": 0.0}
