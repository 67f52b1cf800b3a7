"""The family classifier separates families whose traffic differs, on held-out samples."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sandflow.operators import classify
from sandflow.schema import FLOW_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def flows_for(family, sample, port, proto, n, rng):
    rows = []
    for i in range(n):
        start = T0 + dt.timedelta(seconds=i * 3)
        end = start + dt.timedelta(seconds=rng.uniform(0.1, 5.0))
        name = f"x{rng.randint(0, 9)}.example" if port == 53 else None
        rows.append((family, sample, i + 1, "10.127.1.9", f"198.18.{rng.randint(0, 3)}.{rng.randint(1, 250)}",
                     rng.randint(40000, 60000), port, proto, start, end, name, 1 if name else 0,
                     rng.randint(40, 400), rng.randint(0, 4000), rng.randint(1, 5), rng.randint(0, 5), 0, 0, None))
    return rows


def test_held_out_samples_are_classified(spark):
    rng = random.Random(3)
    rows = []
    for s in range(40):
        rows += flows_for("WEBBY", f"w{s}.csv", 443, 6, 30, rng)
        rows += flows_for("CHATTY", f"c{s}.csv", 6667, 6, 30, rng)
        rows += flows_for("NOISY", f"n{s}.csv", 53, 17, 30, rng)
    flows = spark.createDataFrame(rows, FLOW_SCHEMA)
    predictions = classify.train_and_predict(classify.sample_features(flows))
    assert predictions.count() == 120
    assert predictions.where(F.col("predicted").isNull()).count() == 0
    result = classify.held_out_accuracy(predictions).first()
    assert result.samples > 0
    assert result.accuracy >= 0.9
