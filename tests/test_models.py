"""Held-out quality of the learned jobs on the sample tables."""

import os

from feedrelay.plans import models
from feedrelay.sources.tables import Tables


def _tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_failure_predictor_auc(spark):
    t = _tables(spark)
    assert models.failure_predictor_auc(t.feed_polls, t.deliveries) >= 0.6
    scores = models.failure_predictor(t.feed_polls, t.deliveries).collect()
    assert scores and all(0.0 <= r.reject_score <= 1.0 for r in scores)


def test_record_type_classifier_beats_majority(spark):
    acc, majority = models.record_type_accuracy(_tables(spark).feed_polls)
    assert acc >= majority + 0.05
