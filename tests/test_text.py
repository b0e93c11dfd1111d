from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import functions as F

from hatesift.functions.text import (
    account_from_url, hashtags, mentions, normalized_text, tokens,
)
from hatesift.operators import features as fx


def test_tokens_examples(spark):
    # Made-up texts covering the tokenizer's edge cases.
    cases = [("Don't STOP @a_b #Tag https://t.co/X1", ["don", "t", "stop", "a_b", "tag", "https", "t", "co", "x1"]),
             ("café über niño", ["caf", "ber", "ni", "o"]),
             ("a  a\nA", ["a", "a", "a"]), ("", []), ("!!! 🙂", []), (None, [])]
    df = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    assert [r[0] for r in df.select(tokens("text")).collect()] == [w for _, w in cases]


def test_tokens_match_regex_tokenizer(spark):
    texts = ["Hello, World! x_y z9", "ÀB c'd  e\tf", "#Tag @Who 12:30", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    mllib = RegexTokenizer(inputCol="text", outputCol="w", pattern="\\W").transform(df)
    rows = mllib.select("w", tokens("text").alias("ours")).collect()
    assert all(r["w"] == r["ours"] for r in rows)


def test_tags_accounts_and_normalised_text(spark):
    # A made-up post and link.
    df = spark.createDataFrame(
        [("RT @Ann_1: see #Big_Deal and ##x #é @b!", "https://social.example/Ann_1/status/9",
          "  Hello \n  World  ")],
        "text string, url string, raw string")
    r = df.select(hashtags("text"), mentions("text"), account_from_url("url"),
                  account_from_url(F.lit(None).cast("string")), normalized_text("raw")).first()
    assert r[0] == ["big_deal", "x"]
    assert r[1] == ["ann_1", "b"]
    assert r[2] == "Ann_1" and r[3] is None
    assert r[4] == "hello world"


def test_hash_buckets_match_hashing_tf(spark):
    expected = {"a": 67, "the": 17, "a_b": 21, "data": 145, "spark": 36, "hello": 39,
                "pipeline": 3, "cat": 101, "sand": 101, "dog": 114, "sun": 114}
    df = spark.createDataFrame([(t,) for t in expected], "token string")
    got = {r["token"]: r["bucket"] for r in fx.token_bucket(df, "token").collect()}
    assert got == expected


def test_bucket_counts_sum_to_token_count(spark):
    texts = ["the cat and the sand", "", None, "dog sun dog " * 50, "niño ñ 🙂 a_b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, tweet_text string")
    counted = fx.add_counts(df)
    cells = fx.explode_vector(counted, fx.COUNTS_COL, ["id"], value_col="count")
    sums = {r["id"]: r["s"] for r in cells.groupBy("id").agg(F.sum("count").alias("s")).collect()}
    lengths = {r["id"]: r["n"] for r in counted.select("id", F.size("words").alias("n")).collect()}
    assert {k: v for k, v in lengths.items() if v} == {k: int(v) for k, v in sums.items()}
    direct = HashingTF(inputCol="words", outputCol="v", numFeatures=150).transform(counted)
    assert [r["v"] for r in direct.orderBy("id").collect()] == \
           [r[fx.COUNTS_COL] for r in counted.orderBy("id").collect()]
