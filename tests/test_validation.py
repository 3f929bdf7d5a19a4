"""Saved models against the ones in memory, and out-of-fold predictions."""

import threading

from tests.helpers import data_dir
from trailcast.operators import model as md
from trailcast.operators import vocabulary as vc
from trailcast.operators.features import LABEL
from trailcast.plans import training as pt
from trailcast.plans.context import context


def test_saved_model_is_compared_with_the_one_in_memory(spark):
    ctx = context(spark, data_dir("sf0.001"))
    both = pt.model_roundtrip(spark, data_dir("sf0.001"))
    assert both.count() == pt.test_side(ctx).count() > 0
    assert both.where("not (prediction_before <=> prediction_after)").count() == 0
    saved = pt.trained_model(ctx).stages[0].labelsArray  # shorter lists are filled up with nulls
    assert vc.vocabulary_labels(pt.vocabulary_table(ctx)) == [[label for label in a if label is not None] for a in saved]


def test_trees_do_not_keep_the_node_of_every_row():
    assert not md.BoostedTreeSettings().estimator().getCacheNodeIds()
