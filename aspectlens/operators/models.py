"""Aspect classifiers: training, persistence, tuning and one-pass prediction.

Each aspect gets its own MLlib pipeline: letter-run tokenizer, stop-word
remover, CountVectorizer and IDF (the text encoder, fitted on training rows
only) and a multinomial classifier on ``label - 1``. Column names carry the
aspect, so the three fitted pipelines can be applied one after another to a
single scan of the corpus: scoring all aspects costs one pass and no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.functions.numbers import argmax_class
from aspectlens.operators.labels import LABELS
from aspectlens.operators.scores import ASPECTS

DEFAULT_CLASSIFIER = {"kind": "naive_bayes", "smoothing": 1.0}


def _classifier(aspect: str, setting: dict):
    cols = dict(featuresCol=f"{aspect}_features", labelCol="class_index",
                predictionCol=f"{aspect}_prediction", probabilityCol=f"{aspect}_probability",
                rawPredictionCol=f"{aspect}_raw")
    if setting.get("kind", "naive_bayes") == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=float(setting.get("smoothing", 1.0)), **cols)
    return LogisticRegression(family="multinomial", maxIter=int(setting.get("max_iter", 100)),
                              regParam=float(setting.get("reg_param", 0.01)),
                              elasticNetParam=float(setting.get("elastic_net", 0.0)), **cols)


def encoder_stages(aspect: str, stop_words: list[str], text_col: str = "text",
                   min_df: float = 2.0, vocab_size: int = 1 << 18) -> list:
    """Tokenizer, stop words, term counts and IDF, all named after the aspect.

    Every word of two or more labelled texts counts; ``vocab_size`` only bounds the model.
    """
    return [
        RegexTokenizer(inputCol=text_col, outputCol=f"{aspect}_words", pattern="[A-Za-z]+",
                       gaps=False, toLowercase=True, minTokenLength=1),
        StopWordsRemover(inputCol=f"{aspect}_words", outputCol=f"{aspect}_tokens",
                         stopWords=stop_words, caseSensitive=True),
        CountVectorizer(inputCol=f"{aspect}_tokens", outputCol=f"{aspect}_tf",
                        minDF=min_df, vocabSize=vocab_size),
        IDF(inputCol=f"{aspect}_tf", outputCol=f"{aspect}_features"),
    ]


def aspect_pipeline(aspect: str, stop_words: list[str], setting: dict | None = None,
                    text_col: str = "text") -> Pipeline:
    stages = encoder_stages(aspect, stop_words, text_col)
    return Pipeline(stages=stages + [_classifier(aspect, setting or DEFAULT_CLASSIFIER)])


def require_all_labels(train: DataFrame, aspect: str) -> None:
    """Refuse to train an aspect whose training rows lack one of the classes."""
    present = {r["label"] for r in train.select("label").distinct().collect()}
    missing = set(LABELS) - present
    if missing:
        raise ValueError(f"aspect {aspect!r} has no training rows for labels {sorted(missing)}")


def with_class_index(df: DataFrame) -> DataFrame:
    return df.withColumn("class_index", (F.col("label") - 1).cast("double"))


def fit_aspect_model(train: DataFrame, aspect: str, stop_words: list[str],
                     setting: dict | None = None) -> PipelineModel:
    """Fit one aspect's pipeline on its training rows (label, text)."""
    require_all_labels(train, aspect)
    return aspect_pipeline(aspect, stop_words, setting).fit(with_class_index(train))


def model_path(model_dir: str, aspect: str) -> str:
    return f"{model_dir.rstrip('/')}/{aspect}"


def save_model(model: PipelineModel, model_dir: str, aspect: str) -> str:
    path = model_path(model_dir, aspect)
    model.write().save(path)
    return path


def load_models(model_dir: str, aspects=ASPECTS) -> dict[str, PipelineModel]:
    """Load each aspect's persisted pipeline once."""
    return {a: PipelineModel.load(model_path(model_dir, a)) for a in aspects}


def aspect_outputs(df: DataFrame, aspect: str) -> DataFrame:
    """Percent probabilities and the arg-max rating of one aspect's model output."""
    probs = vector_to_array(F.col(f"{aspect}_probability"))
    return (df.withColumn(f"{aspect}_pos", probs[0] * 100)
            .withColumn(f"{aspect}_neu", probs[1] * 100)
            .withColumn(f"{aspect}_neg", probs[2] * 100)
            .withColumn(f"{aspect}_rating", argmax_class(F.col(f"{aspect}_pos"),
                                                         F.col(f"{aspect}_neu"),
                                                         F.col(f"{aspect}_neg"))))


def predict_long(reviews: DataFrame, models: dict[str, PipelineModel], scored: str = "scored",
                 keep=("review_id", "business_id")) -> DataFrame:
    """Long predictions (keep..., aspect, rating, prob_pos, prob_neu, prob_neg, scored).

    Rows with ``scored`` false get the neutral fallback: rating 2 and
    probabilities 0, 0, 0. The models run on one scan, one after another.
    """
    out = reviews
    for aspect, model in models.items():
        out = aspect_outputs(model.transform(out), aspect)
    entries = []
    for aspect in models:
        ok = F.col(scored)
        entries.append(F.struct(
            F.lit(aspect).alias("aspect"),
            F.when(ok, F.col(f"{aspect}_rating")).otherwise(F.lit(2)).cast("int").alias("rating"),
            F.when(ok, F.col(f"{aspect}_pos")).otherwise(F.lit(0.0)).alias("prob_pos"),
            F.when(ok, F.col(f"{aspect}_neu")).otherwise(F.lit(0.0)).alias("prob_neu"),
            F.when(ok, F.col(f"{aspect}_neg")).otherwise(F.lit(0.0)).alias("prob_neg")))
    return out.select(*keep, F.inline(F.array(*entries)), F.col(scored).alias("scored"))


def split_metrics(scored_rows: DataFrame) -> DataFrame:
    """Per aspect and split: rows, accuracy and the majority rate of the training
    part's most frequent label (ties to the lower label)."""
    counts = (scored_rows.where(F.col("split") == "train").groupBy("aspect", "label")
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("aspect").orderBy(F.col("n").desc(), F.col("label"))
    major = (counts.withColumn("r", F.row_number().over(w)).where("r = 1")
             .select("aspect", F.col("label").alias("major")))
    return (scored_rows.join(major, "aspect", "left").groupBy("aspect", "split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
                 F.avg((F.col("label") == F.col("major")).cast("double")).alias("majority_rate")))


def predicted_label(df: DataFrame, aspect: str) -> DataFrame:
    return aspect_outputs(df, aspect).withColumn("predicted", F.col(f"{aspect}_rating"))
