"""MLlib pipeline stages that encode the nine attributes as a feature vector."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    var_samp,
)

from offerloom.models.nodes import ModelTooLargeError
from offerloom.operators.encoding import category_counts
from offerloom.operators.reshaping import literal_rows, total
from offerloom.schema import (
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    UNKNOWN_CATEGORY,
    uniform_schema,
)
from offerloom.session import MODEL_BYTES, configured_limit, materialize

RAW_FEATURES_COL = "raw_features"
FEATURES_COL = "scaled_features"

# MLlib uses categories as feature names and rejects empty names, so each category gets this prefix.
LABEL_PREFIX = "="

# Model size overhead per category, excluding its text: index, name and standard deviation.
_MAX_CATEGORY_BYTES = 128

# Row counts keyed by (attribute, category).
_CategoryCounts = Mapping[tuple[str, str], int]


def fit_encoder(df: DataFrame, min_category_rows: int = 1) -> PipelineModel:
    """Fit a pipeline that indexes, one-hot encodes, assembles and scales the nine attributes."""
    label_cols, index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in TEXT_ATTRIBUTES]
        for suffix in ("label", "index", "block")
    )
    label_exprs = [
        f"concat('{LABEL_PREFIX}', {name}) AS {name}_label" for name in TEXT_ATTRIBUTES
    ]
    counts = _count_frequent_categories(df, min_category_rows)
    indexer = StringIndexer(
        inputCols=label_cols, outputCols=index_cols, handleInvalid="keep"
    ).fit(_ranked_labels(df.sparkSession, counts, min_category_rows))
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(label_exprs)} FROM __THIS__"),
        indexer,
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *NUMERIC_ATTRIBUTES],
            outputCol=RAW_FEATURES_COL,
            handleInvalid="keep",
        ),
        _fit_scaler(df, indexer, counts),
    ]
    return Pipeline(stages=stages).fit(df)


def feature_count(encoder: PipelineModel) -> int:
    """Return the size of a fitted encoder's feature vector."""
    return len(encoder.stages[-1].std)


def _count_frequent_categories(df: DataFrame, min_rows: int) -> _CategoryCounts:
    """Count rows per candidate category, checking the model size limit before collecting."""
    is_candidate = (col("row_count") >= min_rows) | (
        col("category") == UNKNOWN_CATEGORY
    )
    candidates_df = materialize(category_counts(df).where(is_candidate).dropna())
    frequent_df = candidates_df.where(col("row_count") >= min_rows)
    size_bytes = frequent_df.agg(
        total(octet_length("category") + _MAX_CATEGORY_BYTES)
    ).first()[0]
    if size_bytes > configured_limit(df.sparkSession, MODEL_BYTES):
        raise ModelTooLargeError(
            f"the categories take {size_bytes} bytes, more than {MODEL_BYTES}"
        )
    return {
        (name, category): count for name, category, count in candidates_df.collect()
    }


def _ranked_labels(
    spark: SparkSession, counts: _CategoryCounts, min_rows: int
) -> DataFrame:
    """Build the DataFrame of frequent labels used to fit the indexer.

    A tree cannot split on a category with fewer rows than the minimum node size. Treating such
    categories as unseen leaves predictions unchanged and keeps rare, noisy values out of the model.
    """
    vocabulary = [(*key, count) for key, count in counts.items() if count >= min_rows]
    # MLlib requires at least one category per attribute.
    empty_attributes = set(TEXT_ATTRIBUTES) - {name for name, _, _ in vocabulary}
    vocabulary += [(name, UNKNOWN_CATEGORY, 0) for name in empty_attributes]
    # StringIndexer orders labels by descending frequency. Repeating each label by its frequency
    # rank preserves that order without another scan of the data.
    ranks = {
        count: rank
        for rank, count in enumerate(sorted({n for _, _, n in vocabulary}), start=1)
    }
    records = [
        {f"{name}_label": LABEL_PREFIX + category, "rank": ranks[count]}
        for name, category, count in vocabulary
    ]
    schema = uniform_schema([f"{name}_label" for name in TEXT_ATTRIBUTES], "string") | {
        "rank": "int"
    }
    labels_df = literal_rows(spark, records, schema)
    return labels_df.withColumn("rank", explode(sequence(lit(1), "rank")))


def _fit_scaler(
    df: DataFrame, indexer: StringIndexerModel, counts: _CategoryCounts
) -> StandardScalerModel:
    """Fit the scaler from summary statistics of ``df``, without building a vector for each row.

    The mean and variance of each one-hot feature are derived from its count. The scaler is then
    fitted on two synthetic vectors with the same means and variances as the full dataset.
    """
    numeric_aggs = [array(avg(name), var_samp(name)) for name in NUMERIC_ATTRIBUTES]
    num_rows, *numeric_stats = df.agg(F.count("*"), *numeric_aggs).first()
    label_counts = [
        counts.get((name, label.removeprefix(LABEL_PREFIX)), 0)
        for name, labels in zip(TEXT_ATTRIBUTES, indexer.labelsArray, strict=True)
        for label in labels
    ]
    moments = [
        (n / max(num_rows, 1), n * (num_rows - n) / max(num_rows * (num_rows - 1), 1))
        for n in label_counts
    ]
    moments += [(mean or 0.0, variance or 0.0) for mean, variance in numeric_stats]
    records = [
        {
            RAW_FEATURES_COL: [
                mean + sign * math.sqrt(variance / 2) for mean, variance in moments
            ]
        }
        for sign in (-1, 1)
    ]
    synthetic_df = literal_rows(
        df.sparkSession, records, {RAW_FEATURES_COL: "array<double>"}
    ).coalesce(1)
    scaler = StandardScaler(inputCol=RAW_FEATURES_COL, outputCol=FEATURES_COL)
    return scaler.fit(
        synthetic_df.withColumn(RAW_FEATURES_COL, array_to_vector(RAW_FEATURES_COL))
    )
