"""The sentence that moved a review's rating most."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.models import aspect_outputs


def sentences(text: Column) -> Column:
    """Stretches without ``.``, ``!``, ``?`` or line feed that hold a letter, trimmed, in order."""
    trimmed = F.transform(F.split(text, "[.!?\n]"), lambda s: F.regexp_replace(s, "(?U)^\\s+|\\s+$", ""))
    return F.filter(trimmed, lambda s: s.rlike("\\p{L}"))


def _percent(scores: Column, rating: Column) -> Column:
    """The percentage of class ``rating`` (from 1) given each class's log score."""
    own = F.element_at(scores, rating)
    return 100 / F.aggregate(scores, F.lit(0.0), lambda total, s: total + F.exp(s - own))


def _rated(rows: DataFrame, aspect: str, model: PipelineModel, read: PipelineModel) -> DataFrame:
    """``rows`` with the outputs of ``model``. Their ``tokens`` come from the first two stages of
    ``read``; a model with other words is run whole."""
    if model.stages[1].getStopWords() != read.stages[1].getStopWords() or model.stages[0].getPattern() != read.stages[0].getPattern():
        return model.transform(rows)
    return PipelineModel(model.stages[2:]).transform(rows.withColumn(model.stages[1].getOutputCol(), F.col("tokens")))


def _read(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` with the words that ``model`` counts, as ``tokens``."""
    return PipelineModel(model.stages[:2]).transform(rows).select(*rows.columns, F.col(model.stages[1].getOutputCol()).alias("tokens"))


def telling_sentences(reviews: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """(review_id, aspect, rating, sentence, position, drop) of each review with a sentence.

    ``sentence`` is the one without which the model gives its rating the lowest percentage;
    ties go to the first. ``drop`` is how far the percentage falls.

    The models add up word weights, and no word spans two sentences. The score of a text
    without a sentence is thus the text's score less what the sentence adds, so each text is
    scored once whole and once in sentences, however many it has.
    """
    read = next(iter(models.values()))
    blank = reviews.sparkSession.createDataFrame([("",)], "text string")
    whole = _read(reviews.select("review_id", "text"), read)
    for aspect, model in models.items():
        scored = aspect_outputs(_rated(whole, aspect, model, read), aspect)
        own = F.struct(F.col(f"{aspect}_rating").cast("int").alias("rating"), vector_to_array(f"{aspect}_raw").alias("scores"))
        whole = scored.select(*whole.columns, own.alias(f"whole_{aspect}"))
    before = {f"before_{aspect}": _percent(F.col(f"whole_{aspect}")["scores"], F.col(f"whole_{aspect}")["rating"]) for aspect in models}
    whole = whole.withColumns(before)
    kept = ["review_id", *[f"whole_{aspect}" for aspect in models], *before]
    parts = (whole.select(*kept, F.posexplode(sentences(F.col("text"))).alias("position", "text"))
             .withColumn("position", F.col("position") + 1)).transform(_read, read)
    least, entries = [], []
    for aspect, model in models.items():
        bias = model.transform(blank).select(vector_to_array(f"{aspect}_raw")).first()[0]
        parts = _rated(parts, aspect, model, read).withColumn(f"part_{aspect}", vector_to_array(f"{aspect}_raw")).select(
            *parts.columns, f"part_{aspect}")
        full = F.col(f"whole_{aspect}")
        added = F.zip_with(f"part_{aspect}", F.array(*map(F.lit, bias)), lambda s, b: s - b)
        parts = parts.withColumn(f"rest_{aspect}", F.zip_with(full["scores"], added, lambda s, p: s - p))
        after = _percent(F.col(f"rest_{aspect}"), full["rating"]).alias("after")
        least.append(F.min(F.struct(after, "position", "text", F.col(f"before_{aspect}").alias("before"), full["rating"].alias("rating"))).alias(aspect))
        found = F.col(aspect)
        entries.append(F.struct(F.lit(aspect).alias("aspect"), found["rating"].alias("rating"), found["text"].alias("sentence"),
                                found["position"].alias("position"), (found["before"] - found["after"]).alias("drop")))
    return parts.groupBy("review_id").agg(*least).select("review_id", F.inline(F.array(*entries)))
