"""Declared schemas of every table the jobs read or write.

Raw inputs are never schema-inferred: a declared schema keeps types stable
across files and avoids an extra pass over the data.
"""

from pyspark.sql import types as T

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L), ("categories", S))

REVIEW = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", TS))

ASPECT_LABEL = _struct(
    ("label_id", L), ("review_id", S), ("aspect", S), ("label", I), ("text", S),
    ("labeller", S), ("labelled_at", TS))

ASPECT_SCORE = _struct(
    ("row_index", S), ("review_id", S), ("business_id", S), ("aspect", S),
    ("rating", I), ("prob_pos", S), ("prob_neu", S), ("prob_neg", S), ("shard", S))

POLARITY_SCORE = _struct(
    ("id", S), ("review_id", S), ("negative", D), ("neutral", D), ("positive", D),
    ("composite", D))

REVIEW_EDIT = _struct(
    ("edit_id", L), ("review_id", S), ("edited_at", TS), ("action", S), ("stars", D),
    ("text", S))

WORD_LIST = _struct(("word", S), ("kind", S), ("lang", S), ("weight", D))

# Review-level corpus as the scoring jobs read it.
CORPUS = _struct(("business_id", S), ("review_id", S), ("text", S))

# One aspect's classifier output file: row index inside the file, business id,
# the words that were classified, the rating, three probability texts and the
# review id.
PREDICTION_FILE = _struct(
    ("row_index", S), ("business_id", S), ("text", S), ("rating", I),
    ("prob_pos", S), ("prob_neu", S), ("prob_neg", S), ("review_id", S))

# The same files from tools that keep no review ids.
KEYLESS_PREDICTION_FILE = T.StructType(PREDICTION_FILE.fields[:-1])

# Lexicon score file as written by the polarity job; ``id`` is the business id.
POLARITY_FILE = _struct(
    ("id", S), ("review_id", S), ("negative", D), ("neutral", D), ("positive", D),
    ("composite", D))

SCORECARD = _struct(
    ("business_id", S), ("name", S), ("latitude", D), ("longitude", D), ("categories", S),
    ("stars", D), ("review_count", L),
    ("f_positive", L), ("f_neutral", L), ("f_negative", L),
    ("p_positive", L), ("p_neutral", L), ("p_negative", L),
    ("s_positive", L), ("s_neutral", L), ("s_negative", L),
    ("v_composite", D), ("v_positive", D), ("v_neutral", D), ("v_negative", D))

TABLES = {
    "business": BUSINESS,
    "review": REVIEW,
    "aspect_label": ASPECT_LABEL,
    "aspect_score": ASPECT_SCORE,
    "polarity_score": POLARITY_SCORE,
    "review_edit": REVIEW_EDIT,
    "word_list": WORD_LIST,
}
