"""Learned jobs: rejection risk of pending records and document kind from text (Spark MLlib).

Training and scoring are distributed MLlib pipelines over DataFrames. Evaluation folds are
chosen by a hash of the record key, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrelay.functions import records as R
from feedrelay.operators import ledger as L
from feedrelay.operators import records as RC
from feedrelay.plans.relay import pending_items
from feedrelay.session import keep

FOLDS = 5


def fold_of(feed: Column, item_key: Column) -> Column:
    """Evaluation fold of a record (0 is held out)."""
    return F.pmod(F.xxhash64(feed, item_key), F.lit(FOLDS))


# Rejection risk ----------------------------------------------------------------------------------

_FORMS = ("iso", "iso_offset", "day_first", "missing", "invalid")
_KINDS = ("missing", "blank", "formatted", "padded", "digits_only", "other")


def record_features(polls: DataFrame) -> DataFrame:
    """Numeric features of each record's latest version: field presence, forms and lengths."""
    v = RC.latest_versions(polls, ["case_no", "folder", "data_raw", "data_type", "tipo", "orgao", "descricao"])
    form, _ = R.document_date(F.col("data_raw"))
    form = F.when(F.col("data_type").isNull() | (F.col("data_type") == "null"), "missing").when(
        F.col("data_type") != "string", "invalid").otherwise(form)
    kind = R.case_number_kind(F.col("case_no"))
    feats = [
        (F.col("feed") == "distribution").cast("double").alias("f_dist"),
        *[(form == f).cast("double").alias(f"f_date_{f}") for f in _FORMS],
        *[(kind == k).cast("double").alias(f"f_case_{k}") for k in _KINDS],
        F.col("folder").isNull().cast("double").alias("f_no_folder"),
        F.col("tipo").isNull().cast("double").alias("f_no_tipo"),
        F.col("orgao").isNull().cast("double").alias("f_no_orgao"),
        F.col("descricao").isNull().cast("double").alias("f_no_desc"),
        (F.col("descricao") != F.trim(F.col("descricao"))).cast("double").alias("f_desc_padded"),
        (F.col("descricao") == F.upper(F.col("descricao"))).cast("double").alias("f_desc_upper"),
        F.coalesce(F.instr("descricao", "\t") > 0, F.lit(False)).cast("double").alias("f_desc_tab"),
    ]
    out = v.select("feed", "item_key", *feats).na.fill(0.0)
    return out


def rejection_training(features: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records whose first attempt got a reply, labelled 1 when it was rejected, with their features."""
    first = L.record_state(ledger).where(F.col("first.status").isNotNull()).select(
        *L.RECORD, (F.col("first.status") >= 400).cast("double").alias("label"))
    return first.join(features, L.RECORD)


def _rejection_pipeline(feature_cols: list[str]) -> Pipeline:
    # Indicator features (date form, missing folder, case-number form, title shape) with a
    # logistic model: as accurate as boosted trees on held-out folds and steadier across them.
    return Pipeline(stages=[VectorAssembler(inputCols=feature_cols, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.001)])


def failure_predictor(polls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rejection score in [0, 1] for every pending record, from a model trained on the other
    folds' first-attempt outcomes. Only record content is used as features."""
    features = keep(record_features(polls), "record-features")  # for training and scoring
    train = rejection_training(features, ledger)
    feature_cols = [c for c in train.columns if c.startswith("f_")]
    model = _rejection_pipeline(feature_cols).fit(train.where(fold_of(F.col("feed"), F.col("item_key")) != 0))
    pend = pending_items(polls, ledger).select(*L.RECORD).join(features, L.RECORD)
    scored = model.transform(pend)
    return scored.select(*L.RECORD, vector_to_array("probability")[1].cast("double").alias("reject_score"))


def failure_predictor_auc(polls: DataFrame, ledger: DataFrame) -> float:
    """Area under the ROC curve of the model on the held-out fold."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    train = rejection_training(record_features(polls), ledger)
    feature_cols = [c for c in train.columns if c.startswith("f_")]
    fold = fold_of(F.col("feed"), F.col("item_key"))
    model = _rejection_pipeline(feature_cols).fit(train.where(fold != 0))
    held = model.transform(train.where(fold == 0))
    return BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC").evaluate(held)


# Document kind -----------------------------------------------------------------------------------

def _kind_frame(polls: DataFrame) -> DataFrame:
    v = RC.latest_versions(polls, ["tipo", "orgao", "descricao", "texto"])
    text = F.concat_ws(" ", F.coalesce("descricao", F.lit("")), F.coalesce("texto", F.lit("")),
                       F.coalesce("orgao", F.lit("")))
    return v.select(*L.RECORD, R.fold_text(F.col("tipo")).alias("kind"), R.fold_text(text).alias("text"))


def _kind_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="kind", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(modelType="multinomial", smoothing=1.0),
    ])


def record_type_classifier(polls: DataFrame) -> DataFrame:
    """Predicted document kind (folded Tipo) and confidence for every record, from its title,
    text and court; trained on the labelled records outside the held-out fold."""
    frame = keep(_kind_frame(polls), "record-texts")  # folded once for all steps
    labelled = frame.where(F.col("kind").isNotNull() & (fold_of(F.col("feed"), F.col("item_key")) != 0))
    model = _kind_pipeline().fit(labelled)
    labels = model.stages[0].labels
    scored = model.stages[1].transform(frame.withColumn("label", F.lit(0.0)))
    for stage in model.stages[2:]:
        scored = stage.transform(scored)
    probs = vector_to_array("probability")
    best = F.array_max(probs)
    idx = F.array_position(probs, best) - 1
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(*L.RECORD, F.get(names, idx.cast("int")).alias("predicted"), best.cast("double").alias("confidence"))


def record_type_accuracy(polls: DataFrame) -> tuple[float, float]:
    """(held-out accuracy, share of the most frequent label among held-out records)."""
    pred = record_type_classifier(polls)
    truth = _kind_frame(polls).where(F.col("kind").isNotNull() & (fold_of(F.col("feed"), F.col("item_key")) == 0))
    j = truth.join(pred, L.RECORD)
    n = j.count()
    acc = j.where(F.col("kind") == F.col("predicted")).count() / n
    top = j.groupBy("kind").count().agg(F.max("count")).first()[0] / n
    return acc, top
