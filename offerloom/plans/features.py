"""Jobs that fit the feature encoding on the history and apply it to profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators.encoding import FeatureSpace, learn_vocabulary
from offerloom.operators.preparation import fill_text_nulls
from offerloom.plans.preparation import drop_incomplete_profiles, training_set
from offerloom.sources.tables import read_table


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each text attribute's vocabulary, indexed by descending category frequency."""
    return learn_vocabulary(_history_texts(spark, data_dir))


def one_hot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each profile's text attributes; unseen and null values encode as all zeros."""
    profiles_df = read_table(spark, data_dir, "user_profiles")
    return FeatureSpace(_history_texts(spark, data_dir)).one_hot(profiles_df)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse feature vector for each complete profile."""
    profiles_df = drop_incomplete_profiles(spark, data_dir)
    return FeatureSpace(_history_texts(spark, data_dir)).vectors(profiles_df)


def feature_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each feature over the imputed history."""
    return FeatureSpace(training_set(spark, data_dir)).deviations()


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete profiles' non-zero features, scaled to unit variance without centring."""
    profiles_df = drop_incomplete_profiles(spark, data_dir)
    return FeatureSpace(training_set(spark, data_dir)).scaled_entries(profiles_df)


def _history_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_text_nulls(read_table(spark, data_dir, "user_history"))
