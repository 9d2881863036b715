"""Expose the intermediate outputs of a trained pipeline as plain array columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    transform,
    unwrap_udt,
)

from offerloom.models.boosting import probability_column_name
from offerloom.models.encoder import FEATURES_COL, RAW_FEATURES_COL
from offerloom.schema import FUNCTIONS, PREDICTIONS


def trace_stages(
    df: DataFrame, model: PipelineModel, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` with each stage's output, from category index to prediction.

    Rows must have no missing attributes. ``block_sizes`` is each text attribute's number of learned
    categories, which is also the index assigned to unseen values. ``positions`` holds the nonzero
    indices of the feature vector; ``entries`` and ``scaled_entries`` hold the corresponding values
    before and after scaling. No stages are fitted.
    """
    indexer = next(
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    probabilities = [
        vector_to_array(probability_column_name(name))[1] for name in FUNCTIONS
    ]
    transformed_df = model.transform(df).withColumn("_places", _nonzero_features())
    return transformed_df.select(
        *passthrough_cols,
        lit([len(labels) for labels in indexer.labelsArray]).alias("block_sizes"),
        array(*indexer.getOutputCols()).cast("array<int>").alias("category_indexes"),
        col("_places.position").alias("positions"),
        col("_places.raw").alias("entries"),
        col("_places.scaled").alias("scaled_entries"),
        array(*probabilities).alias("probabilities"),
        *PREDICTIONS,
    )


def _nonzero_features() -> Column:
    """Return an array with a ``position, raw, scaled`` struct for each nonzero raw feature.

    Sparse vectors are not densified, so a large vocabulary adds no cost. Dense vectors have no
    indices, and scaling preserves a vector's layout.
    """
    raw = unwrap_udt(RAW_FEATURES_COL)
    scaled = unwrap_udt(FEATURES_COL)
    positions = coalesce(
        raw["indices"], transform(raw["values"], lambda _, index: index)
    )
    entries = arrays_zip(
        positions.alias("position"),
        raw["values"].alias("raw"),
        scaled["values"].alias("scaled"),
    )
    return F.filter(entries, lambda entry: entry["raw"] != 0)
