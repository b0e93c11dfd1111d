"""Hashed TF-IDF text features.

The stages are standard MLlib pipeline stages, so a fitted pipeline can be
saved, reloaded and used by batch and streaming scoring alike:

* tokenizer   lower-cases and splits at non-word characters (``SQLTransformer``
              over native Spark SQL, so a null text gives no tokens)
* hashing     ``HashingTF``: token counts per MurmurHash3 bucket (seed 42);
              no vocabulary, so the feature state stays bounded at any scale
* idf         ``IDF``: ln((m + 1) / (df + 1)) per bucket, 0 below a minimum
              document frequency; the only stage fitted on data
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hatesift.functions.text import WORD_PATTERN

NUM_FEATURES = 150
MIN_DOC_FREQ = 5
TOKENS_COL = "words"
COUNTS_COL = "rawFeatures"
FEATURES_COL = "features"


def tokenizer_stage(text_col: str = "tweet_text", output_col: str = TOKENS_COL) -> SQLTransformer:
    """Word tokens of a text column (see ``hatesift.functions.text.tokens``)."""
    return SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower(coalesce(`{text_col}`, '')), "
        f"'{WORD_PATTERN}', 0) AS `{output_col}` FROM __THIS__"))


def hashing_stage(num_features: int = NUM_FEATURES, input_col: str = TOKENS_COL,
                  output_col: str = COUNTS_COL) -> HashingTF:
    """Raw token counts per hash bucket; collisions add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf_stage(min_doc_freq: int = MIN_DOC_FREQ, input_col: str = COUNTS_COL,
              output_col: str = FEATURES_COL) -> IDF:
    """Inverse-document-frequency weighting fitted on the training rows."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=min_doc_freq)


def count_stages(text_col: str = "tweet_text", num_features: int = NUM_FEATURES) -> list:
    """The stateless stages: tokenize then hash."""
    return [tokenizer_stage(text_col), hashing_stage(num_features)]


def add_counts(df: DataFrame, text_col: str = "tweet_text",
               num_features: int = NUM_FEATURES) -> DataFrame:
    """Append ``words`` and ``rawFeatures`` to rows holding a text column."""
    for stage in count_stages(text_col, num_features):
        df = stage.transform(df)
    return df


def token_bucket(df: DataFrame, token_col: str, bucket_col: str = "bucket",
                 num_features: int = NUM_FEATURES) -> DataFrame:
    """Append the hash bucket of a single-token column, as ``HashingTF`` assigns it."""
    tmp_in, tmp_out = f"_{bucket_col}_terms", f"_{bucket_col}_vector"
    hashed = HashingTF(inputCol=tmp_in, outputCol=tmp_out, numFeatures=num_features).transform(
        df.withColumn(tmp_in, F.array(F.col(token_col))))
    cell = F.unwrap_udt(F.col(tmp_out))["indices"][0]
    return hashed.withColumn(bucket_col, cell).drop(tmp_in, tmp_out)


def explode_vector(df: DataFrame, vector_col: str, keep: list, value_col: str = "value",
                   extra: dict | None = None) -> DataFrame:
    """One row per stored cell of a sparse vector column: kept columns, ``bucket`` and the value.

    ``extra`` maps output names to vectors made from that one cell by cell,
    whose values ride along (TF-IDF weights with their counts, say).
    """
    vectors = {value_col: vector_col, **(extra or {})}
    values = [F.unwrap_udt(F.col(col))["values"].alias(name) for name, col in vectors.items()]
    cells = F.arrays_zip(F.unwrap_udt(F.col(vector_col))["indices"].alias("bucket"), *values)
    return (df.select(*keep, F.explode(cells).alias("cell"))
            .select(*keep, *[F.col("cell")[name].alias(name) for name in ("bucket", *vectors)]))
