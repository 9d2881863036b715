"""One-hot encoding and feature scaling with distributed vocabularies.

Free-text attributes have unbounded cardinality, so vocabularies are kept as DataFrames and
profiles are encoded by joining to them.
"""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    lit,
    octet_length,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from offerloom.operators.keyed import lookup_join, running_sum
from offerloom.operators.reshaping import aggregate_measures, stack_measures
from offerloom.schema import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from offerloom.session import BROADCAST_BYTES, configured_limit, materialize

_BYTES_PER_BROADCAST_ROW = 64


def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the text attributes into ``attribute_name`` and ``category``, keeping ``id_cols``."""
    return df.unpivot(
        list(id_cols), list(TEXT_ATTRIBUTES), "attribute_name", "category"
    )


def category_counts(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` for each text attribute and category in a single pass."""
    grouped = unpivot_categories(df).groupBy("attribute_name", "category")
    return grouped.agg(F.count("*").alias("row_count"))


def learn_vocabulary(df: DataFrame) -> DataFrame:
    """Index each attribute's categories from 0 by descending frequency, then code point order."""
    counts_df = materialize(category_counts(df))
    order_cols = [desc("row_count"), "category"]
    ranked_df = running_sum(counts_df, ["attribute_name"], order_cols, lit(1), "rank")
    index = (col("rank") - 1).cast("int").alias("category_index")
    return ranked_df.select("attribute_name", "category", index, "row_count")


class FeatureSpace:
    """A feature space fitted on imputed training data.

    A feature vector has a one-hot block per text attribute, with one position per category,
    followed by the two numeric attributes.
    """

    def __init__(self, training_df: DataFrame) -> None:
        self._training_rows = training_df
        self.vocabulary = materialize(learn_vocabulary(training_df))
        summary_df = self.vocabulary.groupBy("attribute_name").agg(
            F.count("*").alias("size"),
            F.sum(octet_length("category") + _BYTES_PER_BROADCAST_ROW).alias("bytes"),
            F.sum("row_count").alias("rows"),
        )
        attribute_stats = summary_df.collect()
        self._row_count = attribute_stats[0]["rows"] if attribute_stats else 0
        self._bytes = {row["attribute_name"]: row["bytes"] for row in attribute_stats}
        self.sizes = dict.fromkeys(TEXT_ATTRIBUTES, 0) | dict.fromkeys(
            NUMERIC_ATTRIBUTES, 1
        )
        self.sizes |= {row["attribute_name"]: row["size"] for row in attribute_stats}
        self.starts = dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def with_indexes(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``<attribute>_index`` and ``<attribute>_deviation``, null for unseen categories.

        A vocabulary is broadcast if its measured size is within the broadcast threshold.
        Otherwise a shuffle join is used, with skewed categories salted.
        """
        broadcast_threshold = configured_limit(
            profiles_df.sparkSession, BROADCAST_BYTES
        )
        indexed_df = profiles_df
        for name in TEXT_ATTRIBUTES:
            lookup_df = self.vocabulary.where(col("attribute_name") == name).select(
                col("category").alias(name),
                col("category_index").alias(f"{name}_index"),
                self._category_deviation.alias(f"{name}_deviation"),
            )
            if self._bytes.get(name, 0) <= broadcast_threshold:
                indexed_df = indexed_df.join(broadcast(lookup_df), name, "left")
            else:
                indexed_df = lookup_join(
                    indexed_df, lookup_df, [name], "left", profiles_df
                )
        return indexed_df

    def one_hot(self, profiles_df: DataFrame) -> DataFrame:
        """Return the category index and one-hot position, if any, per ``id`` and text attribute."""
        blocks = {
            name: {
                "category_index": coalesce(f"{name}_index", lit(self.sizes[name])),
                "vector_size": lit(self.sizes[name]),
                "hot_position": col(f"{name}_index"),
            }
            for name in TEXT_ATTRIBUTES
        }
        return self.with_indexes(profiles_df).select(
            "id", stack_measures("attribute_name", blocks)
        )

    def vectors(self, profiles_df: DataFrame) -> DataFrame:
        """Return the sparse feature vector for each ``id``."""
        features = self._places().values()

        def select_nonzero(field: str) -> Column:
            return array_compact(
                array(*[when(f["raw"] != 0, f[field]) for f in features])
            )

        return self.with_indexes(profiles_df).select(
            "id",
            lit(sum(self.sizes.values())).alias("vector_size"),
            select_nonzero("feature_position").alias("positions"),
            select_nonzero("raw").alias("entries"),
        )

    def scaled_entries(self, profiles_df: DataFrame) -> DataFrame:
        """Return the non-zero features per ``id``, each divided by its standard deviation."""
        numeric_std = {
            row["attribute_name"]: row["std_dev"] for row in self._numeric().collect()
        }
        std_devs = {name: col(f"{name}_deviation") for name in TEXT_ATTRIBUTES}
        std_devs |= {name: lit(std_dev) for name, std_dev in numeric_std.items()}
        entries = {
            name: {
                "feature_position": feature["feature_position"],
                "scaled_value": try_divide(feature["raw"], std_devs[name]),
            }
            for name, feature in self._places().items()
        }
        scaled_df = self.with_indexes(profiles_df).select(
            "id", stack_measures("attribute_name", entries)
        )
        return scaled_df.where(col("scaled_value") != 0).drop("attribute_name")

    def deviations(self) -> DataFrame:
        """Return the sample standard deviation of each feature over the training data."""
        offsets = create_map(
            *[lit(item) for entry in self.starts.items() for item in entry]
        )
        categories_df = self.vocabulary.withColumn("std_dev", self._category_deviation)
        position = offsets[col("attribute_name")] + coalesce("category_index", lit(0))
        return categories_df.unionByName(
            self._numeric(), allowMissingColumns=True
        ).select(
            position.alias("feature_position"), "attribute_name", "category", "std_dev"
        )

    @cached_property
    def _category_deviation(self) -> Column:
        """A binary feature's standard deviation, derived from counts to avoid building vectors."""
        count = col("row_count").cast("double")
        n = float(self._row_count)
        return sqrt(count * (n - count) / max(n * (n - 1), 1.0))

    def _numeric(self) -> DataFrame:
        measures = {
            name: {"std_dev": coalesce(stddev_samp(name), lit(0.0))}
            for name in NUMERIC_ATTRIBUTES
        }
        return aggregate_measures(self._training_rows, "attribute_name", measures)

    def _places(self) -> dict[str, dict[str, Column]]:
        """Return the vector position and raw value for each attribute of an indexed profile."""
        features = {}
        for name in TEXT_ATTRIBUTES:
            position = col(f"{name}_index") + self.starts[name]
            features[name] = {
                "feature_position": position,
                "raw": when(position >= 0, 1.0),
            }
        for name in NUMERIC_ATTRIBUTES:
            position = lit(self.starts[name])
            features[name] = {
                "feature_position": position,
                "raw": col(name).cast("double"),
            }
        return features
