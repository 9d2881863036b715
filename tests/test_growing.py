"""Check that histogram-based boosting matches MLlib and all models share each pass over the data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand, randn

from offerloom.models import binning, boosting, growing, histograms
from offerloom.models.boosting import BoostingSettings, Trainer, fit_models
from offerloom.schema import LABEL_COLUMNS
from tests.test_boosting import users

TARGETS = ("cost", "subscription", "function_map")


def make_noisy_users(spark, num_rows: int, num_ages: int):
    """Generate synthetic users with enough label noise to avoid ties in split gain."""
    signal = col("child_age") / num_ages + (col("platform") == "3").cast("int")
    df = users(spark, num_rows, platforms=23).withColumn(
        "child_age", (rand(1) * num_ages).cast("int")
    )
    labels = {
        "total_payments_usd": 30 * signal + 10 * randn(100),
        "function_map": (signal + 0.2 * randn(200) > 0.6).cast("int"),
    }
    return df.withColumns(labels)


def count_jobs_per_round(spark, train_fn) -> float:
    """Return the number of Spark jobs ``train_fn(settings)`` runs per additional boosting round."""

    def run_marker_job() -> int:
        sc = spark.sparkContext
        sc.parallelize([0], 1).count()
        return max(sc.statusTracker().getJobIdsForGroup())

    def count_jobs(num_trees: int) -> int:
        start_job_id = run_marker_job()
        train_fn(BoostingSettings(trees=num_trees, amount_depth=2, function_depth=2))
        return run_marker_job() - start_job_id

    return (count_jobs(11) - count_jobs(1)) / 10


def assert_same_ensemble(actual, expected, df):
    assert actual.totalNumNodes == expected.totalNumNodes
    assert actual.treeWeights == expected.treeWeights
    importances = actual.featureImportances.toArray()
    assert importances == pytest.approx(expected.featureImportances.toArray())
    actual_predictions, expected_predictions = (
        [
            pred
            for (pred,) in model.transform(df)
            .select(model.getPredictionCol())
            .collect()
        ]
        for model in (actual, expected)
    )
    assert actual_predictions == pytest.approx(expected_predictions)


def test_all_models_share_one_job_per_tree_level(spark):
    df = users(spark, 500)
    assert (
        count_jobs_per_round(spark, lambda settings: fit_models(df, TARGETS, settings))
        < 3
    )


@pytest.mark.parametrize(("ages", "partitions_per_core"), [(17, 0), (200, 2)])
def test_trees_match_mllib(spark, monkeypatch, ages, partitions_per_core):
    num_partitions = 1 + partitions_per_core * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(boosting, "task_count", lambda *_: num_partitions)
    monkeypatch.setattr(growing, "_ROUNDS_PER_LINEAGE", 2)
    settings = BoostingSettings(
        trees=4, amount_depth=4, function_depth=2, min_gain=0.01
    )
    targets = ("cost", "function_map")
    label_cols = [LABEL_COLUMNS[target] for target in targets]
    trainer = Trainer(
        make_noisy_users(spark, 4000, ages), label_cols, settings, len(targets)
    )
    estimators = [settings.estimator(target) for target in targets]
    encoded_df = trainer.encode(trainer.rows)
    for estimator, model in zip(
        estimators, trainer.fit_together(estimators), strict=True
    ):
        assert_same_ensemble(model, estimator.fit(encoded_df), encoded_df)


def test_early_stopping_matches_mllib(spark):
    settings = BoostingSettings(trees=12, amount_depth=2)
    is_validation = col("split_bucket") >= 60
    passthrough_cols = ["total_payments_usd", "split_bucket"]
    trainer = Trainer(make_noisy_users(spark, 2000, 17), passthrough_cols, settings, 1)
    estimator = settings.estimator("cost").setParams(validationTol=0.02)
    model = trainer.fit(estimator, validation=is_validation)
    df = trainer.encode(trainer.rows).withColumn("validates", is_validation)
    assert 1 < model.getNumTrees < settings.trees
    assert_same_ensemble(
        model, estimator.setValidationIndicatorCol("validates").fit(df), df
    )


def test_high_cardinality_numeric_column_is_binned_by_quantiles(spark, monkeypatch):
    monkeypatch.setattr(binning, "_MOST_VALUES", 100)
    lower_bounds = [
        lower for lower, _ in binning._find_bin_boundaries(spark.range(4000), "id", 4)
    ]
    assert lower_bounds == pytest.approx([1000, 2000, 3000], abs=50)


def test_infinite_label_is_rejected(spark):
    df = users(spark, 50).withColumn("total_payments_usd", lit(float("inf")))
    with pytest.raises(Exception, match="invalid label"):
        fit_models(df, ["cost"], BoostingSettings(trees=1))


@pytest.mark.parametrize(("sorted_rows", "cohorts"), [(10_000, 8), (1000, 16)])
def test_rows_with_identical_bins_share_margin_but_keep_sample_masks_and_labels(
    monkeypatch, sorted_rows, cohorts
):
    monkeypatch.setattr(histograms, "_SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(histograms, "_BLOCK_COHORTS", 3)
    rng, num_rows = np.random.default_rng(5), 1503
    bins = (rng.integers(2, size=(3, num_rows)) + [[0], [2], [4]]).astype(np.uint8)
    sample_masks = rng.random((2, num_rows)) < 0.8
    amounts = rng.normal(20, 5, num_rows)
    class_labels = rng.choice(np.int8([-1, 1]), num_rows)
    binned = [
        (
            bins[:, idx],
            np.packbits(sample_masks[:, idx], axis=1),
            [amounts[idx], class_labels[idx]],
        )
        for idx in np.split(np.arange(num_rows), 3)
    ]
    splits = {histograms.ROOT: (0, 1)}
    updates = [(model, splits, {2: -0.5, 3: 0.25}) for model in (0, 1)]
    blocks = [
        histograms.advanced(updates, block) for block in histograms.started(binned)
    ]
    assert sum(len(margins[0]) for *_, margins in blocks) == cohorts

    sampled_blocks = [
        histograms.drawn(1, {0: False, 1: True}, block) for block in blocks
    ]
    (node_stats,) = histograms.node_histograms(
        [(model, splits, {2, 3}) for model in (0, 1)], 6, sampled_blocks
    )
    margin = np.where(bins[0], 0.25, -0.5)
    residuals = 2 * (amounts - margin), 4 * class_labels / (
        1 + np.exp(2 * class_labels * margin)
    )
    assert len(node_stats) == 4
    for (model, node), histogram in node_stats.items():
        for bin_id in range(6):
            values = residuals[model][
                sample_masks[1] & (bins[0] == node - 2) & (bins == bin_id).any(axis=0)
            ]
            assert histogram[:, bin_id] == pytest.approx(
                [len(values), values.sum(), values @ values]
            )


def test_partitions_are_balanced_and_colocate_rows_with_identical_bins():
    row_ids, num_tasks = np.arange(4000), 4
    cohort_ids = np.where(row_ids % 2, row_ids % 200, 0)
    bins = np.uint8([cohort_ids % 10, cohort_ids // 10 + 10])
    sample_masks = np.array([row_ids % 3 == 0])
    partitions = dict(
        histograms.dealt(
            num_tasks, (bins, np.packbits(sample_masks, axis=1), [row_ids])
        )
    )
    assert sorted(
        np.concatenate([ids for _, _, (ids,) in partitions.values()])
    ) == list(row_ids)
    for partition_bins, packed_masks, (ids,) in partitions.values():
        assert len(ids) == len(row_ids) / num_tasks
        assert (partition_bins == bins[:, ids]).all()
        assert (np.unpackbits(packed_masks, 1, len(ids)) == sample_masks[:, ids]).all()
    blocks = [
        block
        for partition in partitions.values()
        for block in histograms.started([partition])
    ]
    assert (
        sum(len(margins[0]) for *_, margins in blocks)
        < len(set(cohort_ids)) + num_tasks
    )
