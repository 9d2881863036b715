"""Tests for tree scoring, feature encoding, model export, and the model registry."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, explode, lit, sequence

from offerloom.models import leaf_masks, trees
from offerloom.models.assessment import with_agreement
from offerloom.models.boosting import BoostingSettings, apply_stages, fit_models
from offerloom.models.credits import ATTRIBUTION_COLUMNS, explain_margins
from offerloom.models.encoder import FEATURES_COL, fit_encoder
from offerloom.models.export import attribute_importances, to_tree_model
from offerloom.models.nodes import Feature, ModelTooLargeError, Node
from offerloom.models.registry import ModelRegistry, load_model
from offerloom.models.tracing import trace_stages
from offerloom.models.trees import TreeModel, margin_column_name
from offerloom.operators.preparation import fill_and_label
from offerloom.operators.reshaping import literal_rows
from offerloom.plans.features import scale_features
from offerloom.plans.preparation import drop_incomplete_profiles, training_set
from offerloom.schema import (
    ATTRIBUTE_TYPES,
    FUNCTIONS,
    HISTORY_SCHEMA,
    NUMERIC_ATTRIBUTES,
    PREDICTIONS,
    TARGETS,
    TEXT_ATTRIBUTES,
    predicted,
)
from tests import samples
from tests.comparison import assert_same_rows, index_by_key, records
from tests.query_plans import get_plan_operators


@pytest.fixture(scope="module")
def training_rows(spark):
    return fill_and_label(
        literal_rows(
            spark, samples.make_history_rows(random.Random(2), 500), HISTORY_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def trained(training_rows):
    return fit_models(training_rows, settings=BoostingSettings(trees=3))


@pytest.fixture
def profiles(spark, awkward_dir):
    """Return complete profiles at every age, so some fall exactly on a split threshold."""
    ages = explode(sequence(lit(-2), lit(100)))
    return drop_incomplete_profiles(spark, awkward_dir).withColumn("child_age", ages)


def offers(model, df):
    return model.transform(df).select("id", "child_age", *PREDICTIONS)


def predict_tree(model: TreeModel, node: Node, row: dict) -> float:
    while node.feature_id is not None:
        feature = model.features[node.feature_id]
        value = row[feature.attribute_name]
        raw = value if feature.category is None else float(value == feature.category)
        scaled = raw / feature.std_dev if feature.std_dev else 0
        node = model.nodes[node.left_id if scaled <= node.threshold else node.right_id]
    return node.node_value


def test_full_size_ensemble_margins_match_tree_traversal(spark, awkward_dir, tmp_path):
    model = TreeModel.load(
        spark, samples.add_model(tmp_path, seed=4, trees=50, depth=6)
    )
    roots = [node for node in model.nodes.values() if node.node_depth == 0]
    for row in records(
        model.with_margins(drop_incomplete_profiles(spark, awkward_dir))
    ):
        for target in TARGETS:
            leaf_values = [
                predict_tree(model, root, row)
                for root in roots
                if root.target_name == target
            ]
            assert row[margin_column_name(target)] == sum(leaf_values)


def test_deep_trees_score_extreme_values_correctly_at_any_batch_size(
    spark, configure, tmp_path
):
    model = TreeModel.load(spark, samples.add_model(tmp_path, seed=9, trees=3, depth=9))
    roots = [node for node in model.nodes.values() if node.node_depth == 0]
    values = [-(2**31), *range(-3, 6), 9, 10, 36, 37, 2**31 - 1]
    pairs = [
        {"is_organic": flag, "child_age": age} for flag in values for age in values
    ]
    df = literal_rows(
        spark, [samples.DEFAULT_ATTRIBUTES | pair for pair in pairs], ATTRIBUTE_TYPES
    )
    for batch_size in ("1", "10000"):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        for row in records(model.with_margins(df)):
            for target in TARGETS:
                leaf_values = [
                    predict_tree(model, root, row)
                    for root in roots
                    if root.target_name == target
                ]
                assert row[margin_column_name(target)] == sum(leaf_values)


def test_load_raises_when_leaf_masks_exceed_size_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(leaf_masks, "MOST_MASK_BYTES", 10)
    with pytest.raises(ModelTooLargeError):
        TreeModel.load(spark, awkward_dir)


def test_node_with_incomplete_split_is_treated_as_leaf(spark, caplog):
    root = Node(0, "cost", 1, 0, 0, 0.5, 1, None, 2.0)
    leaf = Node(1, "cost", 1, 1, None, None, None, None, 9.0)
    model = TreeModel([Feature(0, "platform", "zz", 1.0)], [root, leaf])
    df = literal_rows(spark, [samples.DEFAULT_ATTRIBUTES], ATTRIBUTE_TYPES)
    assert model.transform(df).first()["predicted_cost"] == 2.0
    assert "incomplete split" in caplog.text


def test_join_based_encoding_matches_fitted_encoder(spark, awkward_dir):
    encoder = fit_encoder(training_set(spark, awkward_dir))
    vectors_df = encoder.transform(drop_incomplete_profiles(spark, awkward_dir)).select(
        "id", FEATURES_COL
    )
    feature_rows = scale_features(spark, awkward_dir).collect()
    for profile_id, vector in vectors_df.collect():
        expected = sorted(value for value in vector.toArray() if value != 0)
        scaled = sorted(
            row["scaled_value"] for row in feature_rows if row["id"] == profile_id
        )
        assert scaled == pytest.approx(expected)


def test_exported_model_matches_mllib_predictions(trained, profiles):
    expected_df = offers(trained, profiles)
    assert_same_rows(offers(to_tree_model(trained), profiles), expected_df)
    assert np.isfinite(expected_df.toPandas().to_numpy()).all()


def test_agreement_check_detects_faulty_conversion(trained, profiles):
    valid_model = to_tree_model(trained)
    nodes = [
        node._replace(node_value=node.node_value + 1e-3)
        for node in valid_model.nodes.values()
    ]
    faulty_model = TreeModel(valid_model.features.values(), nodes)
    for other_models, expected in (
        ([trained, trained], True),
        ([faulty_model, trained], False),
    ):
        agreement_df = (
            with_agreement(profiles, valid_model, other_models)
            .select("agreed")
            .distinct()
        )
        assert agreement_df.collect() == [(expected,)]


def test_applying_stages_sequentially_matches_full_pipeline(trained, profiles):
    stage_outputs = list(apply_stages(trained, profiles))
    assert [name for name, _ in stage_outputs] == [
        stage.uid for stage in trained.stages
    ]
    _, final_df = stage_outputs[-1]
    assert_same_rows(
        final_df.select("id", "child_age", *PREDICTIONS), offers(trained, profiles)
    )


def test_importances_identify_predictive_attribute(trained):
    importances = attribute_importances(trained)
    assert importances["cost"]["platform"] > 0.5
    assert sum(importances["cost"].values()) == pytest.approx(1)
    assert set(importances["function_sos_signal"].values()) == {0}


def test_served_model_changes_only_on_release(
    spark, awkward_dir, trained, profiles, tmp_path
):
    registry = ModelRegistry(spark, tmp_path)
    deployed_model = load_model(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        registry.load()
    first_version = registry.add(deployed_model)
    registry.release(first_version)
    second_version = registry.add(trained, {"note": spark.range(1)})
    assert load_model(spark, tmp_path).nodes == deployed_model.nodes

    registry.release(second_version)
    assert load_model(spark, tmp_path).nodes == to_tree_model(trained).nodes
    assert (
        offers(registry.load_stages(), profiles).collect()
        == offers(trained, profiles).collect()
    )
    assert registry.report("note").count() == 1

    registry.release(first_version)
    assert load_model(spark, tmp_path).features == deployed_model.features
    with pytest.raises(ValueError, match="no model version"):
        registry.release("v9")


def test_model_too_large_to_compile_falls_back_to_mllib(
    spark, trained, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "MOST_MODEL_ROWS", 10)
    registry = ModelRegistry(spark, tmp_path)
    registry.release(registry.add(trained))
    assert isinstance(load_model(spark, tmp_path), PipelineModel)


def test_trace_reports_frequency_ordered_category_indexes_and_feature_vector(
    trained, training_rows, profiles
):
    history, vocabularies = records(training_rows), []
    for name in TEXT_ATTRIBUTES:
        counts = Counter(row[name] for row in history)
        # MLlib breaks ties by UTF-16 code units.
        ranked = sorted(
            (-n, label.encode("utf-16-be"), label)
            for label, n in counts.items()
            if n >= 5
        )
        vocabularies.append(
            {category: index for index, (*_, category) in enumerate(ranked)}
        )
    sizes = [len(vocab) for vocab in vocabularies]
    *offsets, numeric_offset = accumulate(sizes, initial=0)
    std_devs = trained.stages[-len(TARGETS) - 1].std

    sample_df = profiles.where("child_age IN (0, 9)")
    inputs = index_by_key(sample_df, "id", "child_age")
    predictions = index_by_key(offers(trained, sample_df), "id", "child_age")
    traces = index_by_key(
        trace_stages(sample_df, trained, "id", "child_age"), "id", "child_age"
    )
    assert traces.keys() == inputs.keys()
    for key, row in traces.items():
        values = inputs[key]
        indexes = [
            vocab.get(values[name], len(vocab))
            for name, vocab in zip(TEXT_ATTRIBUTES, vocabularies)
        ]
        vector = {
            offset + index: 1
            for offset, index, size in zip(offsets, indexes, sizes)
            if index < size
        }
        numeric_features = enumerate(
            (values[name] for name in NUMERIC_ATTRIBUTES), numeric_offset
        )
        vector |= {position: value for position, value in numeric_features if value}
        assert (row["block_sizes"], row["category_indexes"]) == (sizes, indexes)
        assert (row["positions"], row["entries"]) == (
            list(vector),
            list(vector.values()),
        )
        scaled = [value / std_devs[position] for position, value in vector.items()]
        assert row["scaled_entries"] == pytest.approx(scaled)
        assert predictions[key].items() <= row.items()
        assert [p > 0.5 for p in row["probabilities"]] == [
            row[predicted(f)] for f in FUNCTIONS
        ]


def test_margins_decompose_into_base_value_and_attributions(
    trained, training_rows, profiles
):
    sample_df = profiles.where("child_age = 9")
    explained_df = explain_margins(sample_df, to_tree_model(trained), "id")
    assert (
        "Exchange" not in get_plan_operators(explained_df)
        and get_plan_operators(explained_df).count("ArrowEvalPython") == 1
    )

    costs = dict(trained.transform(sample_df).select("id", "predicted_cost").collect())
    mean_cost = training_rows.agg(avg("total_payments_usd")).first()[0]
    rows = index_by_key(explained_df.where("target_name = 'cost'"), "id")
    assert rows.keys() == costs.keys()
    for user_id, row in rows.items():
        *contributions, margin = (row[name] for name in ATTRIBUTION_COLUMNS)
        assert sum(contributions) == pytest.approx(margin) and margin == pytest.approx(
            costs[user_id]
        )
        assert row["base_value"] == pytest.approx(mean_cost, rel=0.1)


def test_conversion_does_not_resave_trained_model(trained, profiles, monkeypatch):
    for ensemble in trained.stages[-len(TARGETS) :]:
        monkeypatch.setattr(type(ensemble), "save", None)
    assert_same_rows(
        offers(to_tree_model(trained), profiles), offers(trained, profiles)
    )
