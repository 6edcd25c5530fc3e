import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.epochs import Perceptron, measure, train_by_epochs
from cohortlab.operators.signals import score_batches
from cohortlab.plans import signals

SCHEMA = "split string, signal array<float>, label int"


def _rows(n=240, seed=3):
    """Points made up for the test: three classes around three corners, one row without a signal and one of another split."""
    draw = np.random.default_rng(seed)
    corners = np.array([[0, 0, 4], [4, 0, 0], [0, 4, 0]])
    rows = [("train" if i % 3 else "validation", (corners[i % 7 % 3] + draw.normal(size=3)).tolist(), i % 7 % 3) for i in range(n)]
    return [*rows, ("train", None, 1), ("test", [9.0, 9.0, 9.0], 0)]


def test_gradient_equals_numeric_differences():
    draw = np.random.default_rng(1)
    layers = [(draw.normal(size=(3, 4)), draw.normal(size=4)), (draw.normal(size=(4, 2)), draw.normal(size=2))]
    block = draw.normal(size=(9, 3)), draw.integers(0, 2, 9), np.arange(9) < 6
    got = measure(layers)(block)
    expected = []
    for layer in layers:
        for part in layer:
            for at in np.ndindex(part.shape):
                part[at] += 1e-6
                above = measure(layers)(block)[2]
                part[at] -= 2e-6
                below = measure(layers)(block)[2]
                part[at] += 1e-6
                expected.append((above - below) / 2e-6)
    assert got[0] == 6 and got[3] == 3
    assert np.allclose(got[6:], expected, atol=1e-6)


def test_partitions_and_block_sizes_do_not_change_the_curve(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    one = train_by_epochs(rows.coalesce(1), 3, (5,), epochs=12)
    many = train_by_epochs(rows.repartition(7), 3, (5,), epochs=12, block_rows=8)
    assert [r[:3] for r in one.curve] == [r[:3] for r in many.curve]
    assert np.allclose([r[3:5] for r in one.curve], [r[3:5] for r in many.curve])
    assert {r[2] for r in one.curve if r[1] == "train"} == {160}
    assert one.curve[-1][3] > 80


def test_missing_splits(spark):
    train = spark.createDataFrame(_rows(), SCHEMA).where("split = 'train'")
    fitted = train_by_epochs(train, 3, (5,), epochs=3)
    assert [r[1] for r in fitted.curve] == ["train"] * 3 and not any(r[5] for r in fitted.curve)
    with pytest.raises(ValueError):
        train_by_epochs(train.where("label > 5"), 3)


def test_stored_model_repeats_the_best_epoch(spark, sf001, scratch_dir):
    curve = signals.learning_curve_columns(spark, sf001, scratch_dir).collect()
    assert len(curve) == 1000
    validation = {r.epoch: r for r in curve if r.split == "validation"}
    best = max(validation.values(), key=lambda r: (r.accuracy, -r.epoch))
    assert {r.epoch for r in curve if r.best} == {best.epoch}
    assert all(r.loss >= np.log(2) * (1 - r.accuracy / 100) for r in curve)

    segments = signals.load_seizure_signals(spark, sf001).where("split = 'validation'")
    model = Perceptron.load(spark, f"{scratch_dir}/model")
    scored = score_batches(segments, model.predictor(), "signal", "signal_id", 5, extra_cols=["label"])
    assert scored.where("predicted = label").count() == round(best.accuracy * best.n / 100)
    common = segments.groupBy("label").count().agg(F.max("count")).first()[0]
    assert best.accuracy * best.n / 100 > common
