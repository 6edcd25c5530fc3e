import numpy as np
import pytest
from cohortlab.plans import signals as SG


def _sparse(spark, rows):
    return spark.createDataFrame(rows, "patient_id string, indices array<int>, values array<double>")


def test_seizure_classifier_laws(spark, sf001):
    pred = SG.seizure_signal_classification(spark, sf001).collect()
    assert pred and all(abs(sum(r.probabilities) - 1) < 1e-6 and min(r.probabilities) >= 0 for r in pred)
    assert all(r.predicted == int(np.argmax(r.probabilities)) for r in pred)
    acc = np.mean([r.predicted == r.label for r in pred])
    share = max(np.bincount([r.label for r in pred])) / len(pred)
    assert acc > share
    cm = SG.confusion_matrix(spark, sf001).collect()
    assert len(cm) == 25
    metrics = {r.split: r for r in SG.classification_metrics(spark, sf001).collect()}
    assert abs(metrics["test"].accuracy - 100 * acc) < 1e-9


def test_batch_scoring_matches_linear_model(spark):
    from cohortlab.operators.signals import linear_predictor, score_batches
    w = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    b = np.array([0.0, 0.5, -1.0])
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, -1.0])], "id long, x array<double>")
    got = {r.id: r for r in score_batches(df, linear_predictor(w, b), "x", "id", 3).collect()}
    for i, x in ((1, [1.0, 2.0]), (2, [3.0, -1.0])):
        logits = w @ np.array(x) + b
        assert np.allclose(got[i].logits, logits)
        assert np.allclose(got[i].probabilities, np.exp(logits) / np.exp(logits).sum())
        assert got[i].predicted == int(np.argmax(logits))
