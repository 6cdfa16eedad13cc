"""Declared schemas of the raw inputs.  Jobs never infer schemas."""

from pyspark.sql import types as T

# The rating feed: rating stays text because the feed types it by hand.
RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])


def as_text(schema: T.StructType) -> T.StructType:
    """The same columns as delivered in CSV: every one a string until converted."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

SURVEY_NUMERIC = ["age", "yearsmarried", "religiousness", "education", "occupation", "rating"]

SURVEY = T.StructType(
    [T.StructField("response_id", T.LongType()),
     T.StructField("affairs", T.DoubleType()),
     T.StructField("gender", T.StringType()),
     T.StructField("children", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SURVEY_NUMERIC])

TEXT_LINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])
