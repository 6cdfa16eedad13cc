"""Jobs over survey records: validation, encoding, splits, logistic models and AUC."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeat.operators import survey as ops
from reelfeat.plans.common import written
from reelfeat.session import new_run_dir
from reelfeat.sources.readers import read_survey
from reelfeat.sources.schemas import SURVEY_NUMERIC


def _clean(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return ops.clean_survey(read_survey(spark, folder, fmt))


def survey_ingest(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Valid records (normalized categories, label) and a quarantine with reasons, written."""
    raw = read_survey(spark, folder, fmt)
    run = new_run_dir(spark, "survey_ingest")
    ops.clean_survey(raw).write.parquet(f"{run}/records")
    ops.survey_quarantine(raw).write.parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/records")


def survey_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ops.survey_quarantine(read_survey(spark, folder))


def survey_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Stored gender / children values numbered most frequent first, per column."""
    return ops.category_index(ops.distinct_records(read_survey(spark, folder)))


def survey_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record's vector: category indicators, then the six numbers."""
    _, out = ops.feature_vectors(_clean(spark, folder))
    return out.select("response_id", vector_to_array("features").alias("features"), "label")


def survey_train_test_split(spark: SparkSession, folder: str,
                            target: str | None = None) -> DataFrame:
    """Stable 60/40 assignment of valid records by a seeded draw on response_id.

    The assignment and a report of each split's row count are written below
    ``target``, by default a new folder.
    """
    run = target or new_run_dir(spark, "survey_split")
    ops.stable_split(_clean(spark, folder)).select("response_id", "split").write.parquet(f"{run}/split")
    split = spark.read.parquet(f"{run}/split")
    ops.split_sizes(split).coalesce(1).write.json(f"{run}/report")
    return split


def survey_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_sizes(ops.stable_split(_clean(spark, folder)))


def fit_all_records(spark: SparkSession, folder: str, family: str = "binomial"):
    records = ops.indicator_features(_clean(spark, folder)).cache()
    label = "label" if family == "binomial" else "class_index"
    if family != "binomial":
        mapping = F.create_map(*[x for i, v in enumerate(ops.LABEL_VALUES)
                                 for x in (F.lit(v), F.lit(float(i)))])
        records = records.withColumn("class_index", mapping[F.col("affairs")])
    return ops.fit_logistic(records, label=label, family=family), records


def survey_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalized logistic coefficients of any affair on all valid records; model saved."""
    model, _ = fit_all_records(spark, folder)
    run = new_run_dir(spark, "survey_logistic")
    model.save(f"{run}/model")
    saved = LogisticRegressionModel.load(f"{run}/model")
    rows = [("intercept", float(saved.intercept))] + [
        (name, float(c)) for name, c in zip(ops.MODEL_FEATURES, saved.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def survey_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid record scored by the logistic model fitted on all of them."""
    model, records = fit_all_records(spark, folder)
    p1 = vector_to_array("probability")[1]
    return model.transform(records).select(
        "response_id", "label", p1.alias("probability"),
        (p1 > 0.5).cast("double").alias("prediction"))


def survey_multiclass_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic probabilities of each affairs class, per valid record."""
    model, records = fit_all_records(spark, folder, family="multinomial")
    classes = F.array(*[F.lit(v) for v in ops.LABEL_VALUES])
    probs = vector_to_array("probability")
    scored = model.transform(records).select("response_id", probs.alias("p"))
    return scored.select("response_id", F.explode(F.arrays_zip(classes.alias("class"), F.col("p")))
                         .alias("z")).select("response_id", F.col("z.class").alias("class"),
                                             F.col("z.p").alias("probability"))


def feature_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each numeric answer used alone as a score for any affair."""
    records = _clean(spark, folder)
    stacked = records.select("label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("score")) for c in SURVEY_NUMERIC]))
        .alias("fs")).select("label", "fs.feature", "fs.score")
    return ops.roc_auc(stacked, "label", "score", group="feature")


def _train_test(spark: SparkSession, folder: str, fmt: str = "parquet"):
    split = ops.stable_split(_clean(spark, folder, fmt)).cache()
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test"), split


def survey_test_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split ROC AUC of the classifier fitted on the train split, by MLlib's evaluator."""
    train, test, _ = _train_test(spark, folder)
    model = ops.classifier_pipeline().fit(train)
    auc = ops.mllib_roc_auc(model.transform(test))
    return spark.createDataFrame([(float(auc), train.count(), test.count())],
                                 "auc double, train_rows bigint, test_rows bigint")


def survey_classifier_job(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Train on the 60% split, score the 40%, report exact test AUC on every row.

    Writes the split assignment, saves the fitted pipeline model and the AUC report.
    """
    run = new_run_dir(spark, "survey_classifier")
    train, test, split = _train_test(spark, folder, fmt)
    split.select("response_id", "split").write.parquet(f"{run}/split")
    model = ops.classifier_pipeline().fit(train)
    model.save(f"{run}/model")
    p1 = vector_to_array("probability")[1]
    scored = (model.transform(test)
              .select("response_id", "label", p1.alias("probability"),
                      (p1 > 0.5).cast("double").alias("prediction"))).cache()
    auc = ops.roc_auc(scored, "label", "probability").cache()
    auc.coalesce(1).write.json(f"{run}/report")
    value = auc.first()["auc"]
    return scored.withColumn("auc", F.lit(value).cast("double"))


def survey_model_selection_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compare classifiers of any affair by five-fold cross-validation and keep the best one.

    The chosen pipeline, fitted on all records, is saved as ``target``/model (by default below
    a new folder), the figures of every model and fold as ``target``/folds.  Without both
    labels no model can be fitted, and none is saved.
    """
    run = target or new_run_dir(spark, "survey_model_selection")
    records = written(ops.with_folds(_clean(spark, folder)), f"{run}/records")
    models = ops.candidate_classifiers()
    results = ops.cross_validate(records, models).cache()
    chosen, means = ops.best_model(results, list(models))
    if records.select("label").distinct().count() == 2:
        models[chosen].fit(records).save(f"{run}/model")
    summary = spark.createDataFrame([(name, means[name], name == chosen) for name in models],
                                    "model string, mean_auc double, chosen boolean")
    return written(results.join(summary, "model"), f"{run}/folds")
