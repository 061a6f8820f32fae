"""Regression models of a power plant's net output (``pe``) from ambient temperature
(``at``), exhaust vacuum (``v``), pressure (``ap``) and humidity (``rh``).

Readings come as a folder of tab-separated sheets. Rows with any missing value are left
out of modelling. The training/test split and the cross-validation folds come from a
seeded hash of each row's values, so they repeat exactly under any partitioning. The
labelled rows are pinned once to reliable storage so the many fits of a search read a
materialised table instead of re-reading and re-hashing the sheets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.operators import ridge
from quarry.operators.sampling import uniform
from quarry.operators.stats import describe_columns
from quarry.session import pin, scratch_dir
from quarry.sources.delimited import read_tsv
from quarry.sources.tables import read_table

READINGS = "plant_readings"
FEATURES = ["at", "v", "ap", "rh"]
LABEL = "pe"
PREDICTION = "prediction"
VALUES = FEATURES + [LABEL]

# Declared layout of one sheet: five readings per row, with a header line.
SHEET_SCHEMA = StructType([StructField(c, DoubleType()) for c in VALUES])

SPLIT_SEED = 1900009193
FOLD_SEED = 1900009194
FOREST_SEED = 190088121
TEST_SHARE = 0.15
FOLDS = 3
LINEAR_PENALTY = 0.15
PENALTY_GRID = [round(0.005 * i, 3) for i in range(1, 11)]
TREE_DEPTHS = [2, 3]
FOREST_BINS = [50, 100]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of all sheets as one table."""
    return read_table(spark, folder, READINGS)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read every sheet below ``path`` with the declared schema (no inference).

    Sheets are kept one per ``source_file=<name>`` sub-folder, which Spark turns into the
    ``source_file`` column. A blank cell reads as null; no row is dropped or merged.
    """
    return read_tsv(spark, path, SHEET_SCHEMA).select("source_file", *VALUES)


def usable(rows: DataFrame) -> DataFrame:
    """Rows with all five values present."""
    return rows.dropna(subset=VALUES)


def split(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Every usable row once, with ``is_test`` drawn independently with probability ``test_share``."""
    u = uniform(seed, *[c for c in rows.columns if c in ["source_file", *VALUES]])
    return usable(rows).withColumn("is_test", u < F.lit(test_share))


def labelled(rows: DataFrame) -> DataFrame:
    """Split rows plus a cross-validation ``fold`` in 0..2, pinned to reliable storage."""
    keys = [c for c in rows.columns if c in ["source_file", *VALUES]]
    fold = F.least(F.floor(uniform(FOLD_SEED, *keys) * FOLDS), F.lit(FOLDS - 1)).cast("int")
    return pin(split(rows).withColumn("fold", fold))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def assemble(df: DataFrame, features: list[str] | None = None, name: str = "features") -> DataFrame:
    """Pack numeric columns into one feature vector column."""
    return VectorAssembler(inputCols=features or FEATURES, outputCol=name).transform(df)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows with a fitted pipeline; adds ``prediction`` (the vector column is dropped)."""
    return model.transform(df).drop("features")


def linear_pipeline(penalty: float = LINEAR_PENALTY) -> tuple[Pipeline, LinearRegression]:
    """Ridge regression with intercept on standardised features (Spark's defaults)."""
    lr = LinearRegression(
        featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION, regParam=penalty, elasticNetParam=0.0,
        maxIter=100,
    )
    return Pipeline(stages=[_assembler(), lr]), lr


def tree_pipeline() -> tuple[Pipeline, DecisionTreeRegressor]:
    """Regression tree with features cut into at most 100 bins."""
    dt = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION, maxBins=100)
    return Pipeline(stages=[_assembler(), dt]), dt


def forest_pipeline() -> tuple[Pipeline, RandomForestRegressor]:
    """Random forest of 25 regression trees of depth at most 8, with a fixed seed."""
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION, numTrees=25, maxDepth=8, seed=FOREST_SEED
    )
    return Pipeline(stages=[_assembler(), rf]), rf


def metrics(scored: DataFrame) -> DataFrame:
    """RMSE and R^2 = 1 - SSE/SST in one pass; SST is n times the (stable) population variance."""
    err = F.col(LABEL) - F.col(PREDICTION)
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(LABEL) * F.count(LABEL))).alias("r2"),
    )


def rmse_of(model: PipelineModel, rows: DataFrame) -> float:
    """Root mean squared error of a fitted pipeline on ``rows``."""
    return RegressionEvaluator(labelCol=LABEL, predictionCol=PREDICTION, metricName="rmse").evaluate(
        model.transform(rows)
    )


def linear_terms(model: PipelineModel) -> DataFrame:
    """Intercept (rank 0), then each coefficient ranked by absolute size."""
    lr = model.stages[-1]
    coef = [float(x) for x in lr.coefficients]
    order = sorted(range(len(coef)), key=lambda i: -abs(coef[i]))
    rows = [("intercept", 0, float(lr.intercept))] + [
        (FEATURES[i], rank + 1, coef[i]) for rank, i in enumerate(order)
    ]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "term string, rank int, weight double")


def equation(model: PipelineModel) -> str:
    """The fitted linear model as text, features in descending order of their absolute weight."""
    lr = model.stages[-1]
    terms = sorted(zip(map(float, lr.coefficients), FEATURES), key=lambda t: -abs(t[0]))
    return f"y = {float(lr.intercept)!r}" + "".join(f" {'+' if w > 0 else '-'} ({abs(w)!r} * {name})" for w, name in terms)


def fill_output(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Every row, with the model's estimate where the output is missing and all features are there."""
    known = F.lit(True)
    for name in FEATURES:
        known = known & F.col(name).isNotNull()
    given = F.struct(*rows.columns).alias("given")
    scored = model.transform(rows.select(given, known.alias("known"), *[F.coalesce(f, F.lit(0.0)).alias(f) for f in FEATURES]))
    estimated = F.col("known") & F.col(f"given.{LABEL}").isNull()
    output = F.when(estimated, F.col(PREDICTION)).otherwise(F.col(f"given.{LABEL}"))
    return scored.select("given.source_file", *[f"given.{f}" for f in FEATURES], output.alias(LABEL), estimated.alias("estimated"))


def fit_linear(train: DataFrame, penalty: float = LINEAR_PENALTY) -> PipelineModel:
    """Fit the ridge pipeline on the value columns of ``train``."""
    pipeline, _ = linear_pipeline(penalty)
    return pipeline.fit(train.select(*VALUES))


def residuals(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Test rows with prediction, residual and residual in units of the test RMSE."""
    scored = model.transform(test.select(*VALUES)).drop("features")
    resid = F.col(LABEL) - F.col(PREDICTION)
    rmse = scored.agg(F.sqrt(F.avg(resid * resid))).scalar()
    return scored.select(*VALUES, PREDICTION, resid.alias("residual"), F.try_divide(resid, rmse).alias("z"))


def residual_histogram(resid: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per bin of scaled residual ``z``; ``lower`` is the bin's lower edge."""
    b = F.floor(F.col("z") / width).cast("int")
    return (
        resid.groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bin", (F.col("bin") * width).alias("lower"), "n")
        .orderBy("bin")
    )


def residual_bands(resid: DataFrame) -> DataFrame:
    """Counts within one RMSE, within two, and beyond two; with shares of all test rows."""
    a = F.abs(F.col("z"))
    band = F.when(a <= 1, 1).when(a <= 2, 2).otherwise(3)
    counts = resid.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    total = resid.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("n") / total).orderBy("band")


def _search(estimator: Pipeline, param, values, train: DataFrame, test: DataFrame, name: str, cast):
    grid = ParamGridBuilder().addGrid(param, values).build()
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=LABEL, predictionCol=PREDICTION, metricName="rmse"),
        numFolds=FOLDS,
        foldCol="fold",
        parallelism=4,
    )
    model = cv.fit(train.select(*VALUES, "fold"))
    scores = list(model.avgMetrics)
    best = min(range(len(values)), key=lambda i: (scores[i], values[i]))
    test_rmse = rmse_of(model.bestModel, test.select(*VALUES))
    rows = [
        (cast(values[i]), float(scores[i]), i == best, test_rmse if i == best else None) for i in range(len(values))
    ]
    spark = train.sparkSession
    ddl = "int" if cast is int else "double"
    table = spark.createDataFrame(rows, f"{name} {ddl}, cv_rmse double, best boolean, test_rmse double")
    return table, model.bestModel


def tune_linear(data: DataFrame) -> tuple[DataFrame, float]:
    """Cross-validate the ridge penalty over the grid; returns the table and the winning penalty.

    One pass gathers the moments of each fold and of the test rows; all fits and errors follow from them.
    """
    parts = ridge.moments(data.withColumn("part", F.when(F.col("is_test"), -1).otherwise(F.col("fold"))), FEATURES, LABEL, "part")
    test = parts.pop(-1, None)
    folds = [parts[fold] for fold in sorted(parts)]
    if len(folds) < 2:
        raise ValueError(f"cross-validation needs training rows in two folds or more, not {len(folds)}")
    scores = ridge.tune(folds, PENALTY_GRID)
    best = min(range(len(scores)), key=lambda i: (scores[i], PENALTY_GRID[i]))
    refitted = ridge.fit(reduce(ridge.Moments.__add__, folds), PENALTY_GRID[best])
    test_rmse = ridge.rmse(test, *refitted) if test else None
    rows = [(PENALTY_GRID[i], score, i == best, test_rmse if i == best else None) for i, score in enumerate(scores)]
    columns = "reg_param double, cv_rmse double, best boolean, test_rmse double"
    return data.sparkSession.createDataFrame(rows, columns), PENALTY_GRID[best]


def cut_off(model: PipelineModel, depth: int) -> Column:
    """The estimate of a fitted tree as if it had been grown to ``depth`` only.

    Trees grow level by level, and the deeper levels never change the splits above them.
    """

    def estimate(node, left: int) -> Column:
        if not left or node.numDescendants() == 0:
            return F.lit(node.prediction())
        feature, threshold = FEATURES[node.split().featureIndex()], node.split().threshold()
        return F.when(F.col(feature) <= threshold, estimate(node.leftChild(), left - 1)).otherwise(estimate(node.rightChild(), left - 1))

    return estimate(model.stages[-1]._call_java("rootNode"), depth)


def tune_tree(data: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Cross-validate the tree depth (2 or 3); returns the table and the refitted best model.

    Each fold grows one tree to the largest depth, which is scored cut off at every depth in one pass.
    """
    pipeline, tree = tree_pipeline()
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    errors = []
    for fold in range(FOLDS):
        grown = pipeline.fit(train.where(F.col("fold") != fold).select(*VALUES), {tree.maxDepth: max(TREE_DEPTHS)})
        off = [F.col(LABEL) - cut_off(grown, depth) for depth in TREE_DEPTHS]
        errors.append(train.where(F.col("fold") == fold).agg(*[F.sqrt(F.avg(e * e)) for e in off]).first())
    scores = [sum(fold) / FOLDS for fold in zip(*errors, strict=True)]
    best = min(range(len(scores)), key=lambda i: (scores[i], TREE_DEPTHS[i]))
    model = pipeline.fit(train.select(*VALUES), {tree.maxDepth: TREE_DEPTHS[best]})
    test_rmse = rmse_of(model, test.select(*VALUES))
    rows = [(depth, scores[i], i == best, test_rmse if i == best else None) for i, depth in enumerate(TREE_DEPTHS)]
    return data.sparkSession.createDataFrame(rows, "max_depth int, cv_rmse double, best boolean, test_rmse double"), model


def tune_forest(data: DataFrame):
    """Cross-validate the forest bin count (50 or 100); returns the table and the refitted best model."""
    pipeline, rf = forest_pipeline()
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    return _search(pipeline, rf.maxBins, FOREST_BINS, train, test, "max_bins", int)


def compare_models(data: DataFrame) -> DataFrame:
    """Test RMSE and R^2 of the linear, tuned linear, tree and forest models."""
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    models = {
        "linear": fit_linear(train),
        "linear_tuned": fit_linear(train, tune_linear(data)[1]),
        "tree": tune_tree(data)[1],
        "forest": tune_forest(data)[1],
    }
    out = None
    for name, model in models.items():
        m = metrics(model.transform(test.select(*VALUES))).select(F.lit(name).alias("model"), "rmse", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def linear_evaluation(data: DataFrame, penalty: float = LINEAR_PENALTY) -> DataFrame:
    """Fit on the training rows, score the test rows: RMSE, R^2 and both row counts.

    Scoring is a narrow map, so every row is scored and one conditional aggregate yields
    the test metrics and the counts together.
    """
    model = fit_linear(data.where(~F.col("is_test")), penalty)
    scored = model.transform(data.select(*VALUES, "is_test"))
    err = F.when(F.col("is_test"), F.col(LABEL) - F.col(PREDICTION))
    test_label = F.when(F.col("is_test"), F.col(LABEL))
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.sum(err * err) / (F.var_pop(test_label) * F.count(test_label))).alias("r2"),
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if("is_test").alias("test_rows"),
    )


def tree_nodes(model: PipelineModel, name: str, path: str) -> DataFrame:
    """Every split and leaf of a fitted tree or forest as rows.

    The model stage is saved with Spark ML's writer to ``path`` (which must not exist yet)
    and its node table read back, so the
    table is exactly what Spark stores: tree, node id, children, split feature and
    threshold, prediction, impurity, gain and training row count.
    """
    spark = SparkSession.getActiveSession()
    stage = model.stages[-1]
    stage.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        nodes = data.select("treeID", "nodeData.*")
    else:
        nodes = data.select(F.lit(0).alias("treeID"), "*")
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.lit(name).alias("model"),
        F.col("treeID").cast("int").alias("tree"),
        F.col("id").cast("int").alias("node"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.element_at(F.array(*[F.lit(f) for f in FEATURES]), F.col("split.featureIndex") + 1)).alias(
            "feature"
        ),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.col("rawCount").alias("count"),
    )


# -- jobs over the readings table ---------------------------------------------------------------

def plant_describe(rows: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each value column."""
    return describe_columns(rows, VALUES)


def feature_correlation(rows: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the label over rows where both are present."""
    corr = rows.agg(*[F.corr(f, LABEL).alias(f) for f in FEATURES])
    stacked = corr.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("corr")) for f in FEATURES])).alias("fc")
    ).select("fc.*")
    return stacked.select("feature", F.when(~F.isnan("corr"), F.col("corr")).alias("corr"))


def plant_describe_job(spark, folder):
    return plant_describe(readings(spark, folder))


def plant_feature_correlation_job(spark, folder):
    return feature_correlation(readings(spark, folder))


def plant_split_job(spark, folder):
    return split(readings(spark, folder)).select("source_file", *VALUES, "is_test")


def plant_linear_model_job(spark, folder):
    return linear_terms(fit_linear(usable(readings(spark, folder))))


def plant_linear_evaluation_job(spark, folder):
    return linear_evaluation(labelled(readings(spark, folder)))


def _test_residuals(spark, folder):
    data = labelled(readings(spark, folder))
    model = fit_linear(data.where(~F.col("is_test")))
    return residuals(model, data.where("is_test"))


def plant_residuals_job(spark, folder):
    return _test_residuals(spark, folder)


def plant_residual_histogram_job(spark, folder):
    return residual_histogram(_test_residuals(spark, folder))


def plant_residual_bands_job(spark, folder):
    return residual_bands(_test_residuals(spark, folder))


def plant_tune_linear_job(spark, folder):
    return tune_linear(labelled(readings(spark, folder)))[0]


def plant_tune_tree_job(spark, folder):
    return tune_tree(labelled(readings(spark, folder)))[0]


def plant_tune_forest_job(spark, folder):
    return tune_forest(labelled(readings(spark, folder)))[0]


def plant_compare_models_job(spark, folder):
    return compare_models(labelled(readings(spark, folder)))


def plant_tree_nodes_job(spark, folder):
    data = labelled(readings(spark, folder))
    tree = tune_tree(data)[1]
    forest = tune_forest(data)[1]
    root = scratch_dir(spark, "plant_tree_nodes")
    return tree_nodes(tree, "tree", f"{root}/tree").unionByName(tree_nodes(forest, "forest", f"{root}/forest"))


def plant_model_equation_job(spark, folder):
    return spark.createDataFrame([(equation(fit_linear(usable(readings(spark, folder)))),)], "equation string")


def plant_fill_output_job(spark, folder):
    rows, path = readings(spark, folder), scratch_dir(spark, "plant-model")
    fit_linear(usable(rows)).write().save(path)
    return fill_output(rows, PipelineModel.load(path))


PLANT_LOAD_SQL = 'SELECT source_file, "at", v, ap, rh, pe FROM plant_readings'

PLANT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}")::BIGINT AS count, avg("{c}") AS mean, stddev_samp("{c}") AS std,
       min("{c}") AS min, max("{c}") AS max FROM plant_readings"""
    for c in VALUES
)

PLANT_FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, CASE WHEN isnan(corr("{f}", pe)) THEN NULL ELSE corr("{f}", pe) END AS corr
FROM plant_readings"""
    for f in FEATURES
)
