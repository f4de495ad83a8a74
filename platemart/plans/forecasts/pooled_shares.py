"""A pooled market-share model for all type codes.

Most codes have too few sales for an individual model, and the pooled data is too large for a single task, so the
model is trained with MLlib's distributed gradient boosting.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from platemart.operators.boosting import SEED, SUBSAMPLE
from platemart.operators.sales import TYPE_CODE_COLUMN
from platemart.operators.share_features import SHARE_FEATURES
from platemart.plans.monthly.type_codes import build_code_share_features
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

LEARNING_RATE = 0.3
TREE_DEPTH = 4

# MLlib sampling depends on partitioning and row order, so derive both from the data rather than the session config.
ROWS_PER_PARTITION = 20_000

# Hold out one in N codes for validation. Stop early once a tree's relative error improvement is below the threshold.
VALIDATION_INTERVAL = 5
MIN_IMPROVEMENT = 1e-4

# Scale labels to millionths because MLlib treats a node with very low variance as pure.
_UNIT = 1e-6


def _repartition_deterministically(train_df: DataFrame) -> DataFrame:
    n_partitions = train_df.count() // ROWS_PER_PARTITION + 1
    return materialize(
        train_df.repartition(n_partitions, TYPE_CODE_COLUMN).sortWithinPartitions(
            TYPE_CODE_COLUMN, "month_start", "validates"
        )
    )


def type_code_share_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict each type code's share one month ahead over the test year, using one model trained on prior years."""
    register = read_table(spark, data_dir, "registrations").filter(
        col("datv") < study.forecast_start
    )
    features_df = materialize(
        build_code_share_features(
            register, read_table(spark, data_dir, "calendar_periods")
        ).selectExpr(
            TYPE_CODE_COLUMN,
            "month_start",
            "total",
            "share",
            "share_ma6",
            f"(share - share_ma6) / {_UNIT}D AS label",
            f"array({', '.join(SHARE_FEATURES)}) AS features",
            f"pmod(xxhash64({TYPE_CODE_COLUMN}), {VALIDATION_INTERVAL}) = 0 AS validates",
        )
    ).withColumn("features", array_to_vector("features"))
    is_test = col("month_start") >= study.test_start
    train_df, test_df = features_df.filter(~is_test), features_df.filter(is_test)

    validation_flags = {
        row.validates for row in train_df.select("validates").distinct().collect()
    }
    if not validation_flags:
        predictions = test_df.withColumn("prediction", lit(0.0))
    else:
        regressor = GBTRegressor(
            maxIter=study.share_trees,
            stepSize=LEARNING_RATE,
            maxDepth=TREE_DEPTH,
            minInstancesPerNode=20,
            seed=SEED,
        ).setParams(
            validationIndicatorCol="validates",
            validationTol=MIN_IMPROVEMENT,
            subsamplingRate=SUBSAMPLE,
        )
        if len(validation_flags) == 1:
            # Too few codes for a holdout set, so use the same rows for training and validation.
            train_df = train_df.withColumn("validates", explode(lit([False, True])))
        predictions = regressor.fit(_repartition_deterministically(train_df)).transform(
            test_df
        )
    return predictions.selectExpr(
        TYPE_CODE_COLUMN,
        "month_start",
        "total",
        "share AS actual_share",
        f"least(greatest(share_ma6 + prediction * {_UNIT}D, 0), 1) AS predicted_share",
        "predicted_share * total AS predicted_volume",
    )
