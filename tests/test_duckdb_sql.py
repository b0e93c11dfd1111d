"""Each job whose result SQL can state must return the same rows in Spark and in DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from hatesift.plans import classification as cl
from hatesift.plans import corpus_reports as cr
from hatesift.plans import feed_jobs as fj
from hatesift.plans import stream_jobs as sj
from tests.conftest import data_root

TABLES = ["tweets", "tweet_feed", "manifest", "split_ids", "vote_codes"]

CASES = {
    "read_id_lists": (cr.read_id_lists, cr.READ_ID_LISTS_SQL),
    "eligible_split_ids": (cr.eligible_split_ids, cr.ELIGIBLE_SPLIT_IDS_SQL),
    "select_split_records": (cr.select_split_records, cr.SELECT_SPLIT_RECORDS_SQL),
    "majority_vote_labels": (cr.majority_vote_labels, cr.MAJORITY_VOTE_LABELS_SQL),
    "majority_category_labels": (cr.majority_category_labels, cr.MAJORITY_CATEGORY_LABELS_SQL),
    "label_balance_by_split": (cr.label_balance_by_split, cr.LABEL_BALANCE_BY_SPLIT_SQL),
    "split_membership_audit": (cr.split_membership_audit, cr.SPLIT_MEMBERSHIP_AUDIT_SQL),
    "cross_split_text_leakage": (cr.cross_split_text_leakage, cr.CROSS_SPLIT_TEXT_LEAKAGE_SQL),
    "vote_agreement_profile": (cr.vote_agreement_profile, cr.VOTE_AGREEMENT_PROFILE_SQL),
    "fleiss_kappa_votes": (cr.fleiss_kappa_votes, cr.FLEISS_KAPPA_VOTES_SQL),
    "vote_category_counts": (cr.vote_category_counts, cr.VOTE_CATEGORY_COUNTS_SQL),
    "vote_code_cooccurrence": (cr.vote_code_cooccurrence, cr.VOTE_CODE_COOCCURRENCE_SQL),
    "duplicate_id_versions": (cr.duplicate_id_versions, cr.DUPLICATE_ID_VERSIONS_SQL),
    "tokenize_tweets": (cr.tokenize_tweets, cr.TOKENIZE_TWEETS_SQL),
    "daily_volume_by_label": (cr.daily_volume_by_label, cr.DAILY_VOLUME_BY_LABEL_SQL),
    "weekly_hate_share_trend": (cr.weekly_hate_share_trend, cr.WEEKLY_HATE_SHARE_TREND_SQL),
    "top_hashtags_daily": (cr.top_hashtags_daily, cr.TOP_HASHTAGS_DAILY_SQL),
    "author_label_stats": (cr.author_label_stats, cr.AUTHOR_LABEL_STATS_SQL),
    "image_reuse_label_stats": (cr.image_reuse_label_stats, cr.IMAGE_REUSE_LABEL_STATS_SQL),
    "hashtag_label_stats": (cr.hashtag_label_stats, cr.HASHTAG_LABEL_STATS_SQL),
    "mention_label_stats": (cr.mention_label_stats, cr.MENTION_LABEL_STATS_SQL),
    "term_document_frequency": (cr.term_document_frequency, cr.TERM_DOCUMENT_FREQUENCY_SQL),
    "top_terms_per_label": (cr.top_terms_per_label, cr.TOP_TERMS_PER_LABEL_SQL),
    "vote_quality_audit": (cr.vote_quality_audit, cr.VOTE_QUALITY_AUDIT_SQL),
    "prepare_labelled_splits": (cl.prepare_labelled_splits, cr.PREPARE_LABELLED_SPLITS_SQL),
    "hashed_term_counts": (cl.hashed_term_counts, cl.HASHED_TERM_COUNTS_SQL),
    "hash_bucket_collisions": (cr.hash_bucket_collisions, cl.HASH_BUCKET_COLLISIONS_SQL),
    "idf_weights": (cl.idf_weights, cl.IDF_WEIGHTS_SQL),
    "tfidf_features": (cl.tfidf_features, cl.TFIDF_FEATURES_SQL),
    "naive_bayes_parameters": (cl.naive_bayes_parameters, cl.NAIVE_BAYES_PARAMETERS_SQL),
    "score_test_split_naive_bayes": (cl.score_test_split_naive_bayes,
                                     cl.SCORE_TEST_SPLIT_NAIVE_BAYES_SQL),
    "classify_tweets_naive_bayes": (cl.classify_tweets_naive_bayes,
                                    cl.CLASSIFY_TWEETS_NAIVE_BAYES_SQL),
    "prediction_label_pairs": (cl.prediction_label_pairs, cl.PREDICTION_LABEL_PAIRS_SQL),
    "confusion_matrix_naive_bayes": (cl.confusion_matrix_naive_bayes,
                                     cl.CONFUSION_MATRIX_NAIVE_BAYES_SQL),
    "misclassified_test_posts": (cl.misclassified_test_posts, cl.MISCLASSIFIED_TEST_POSTS_SQL),
    "test_accuracy_naive_bayes": (cl.test_accuracy_naive_bayes, cl.TEST_ACCURACY_NAIVE_BAYES_SQL),
    "per_class_metrics_naive_bayes": (cl.per_class_metrics_naive_bayes,
                                      cl.PER_CLASS_METRICS_NAIVE_BAYES_SQL),
    "weighted_f1_naive_bayes": (cl.weighted_f1_naive_bayes, cl.WEIGHTED_F1_NAIVE_BAYES_SQL),
    "accuracy_by_vote_agreement": (cl.accuracy_by_vote_agreement,
                                   cl.ACCURACY_BY_VOTE_AGREEMENT_SQL),
    "scan_feed_json": (fj.scan_feed_json, fj.SCAN_FEED_JSON_SQL),
    "quarantine_feed_lines": (fj.quarantine_feed_lines, fj.QUARANTINE_FEED_LINES_SQL),
    "validated_feed_records": (fj.validated_feed_records, fj.VALIDATED_FEED_RECORDS_SQL),
    "feed_file_summary": (fj.feed_file_summary, fj.FEED_FILE_SUMMARY_SQL),
    "feed_arrival_lag_report": (fj.feed_arrival_lag_report, fj.FEED_ARRIVAL_LAG_REPORT_SQL),
    "label_change_audit": (fj.label_change_audit, fj.LABEL_CHANGE_AUDIT_SQL),
    "stream_dedup_feed": (sj.stream_dedup_feed, sj.STREAM_DEDUP_FEED_SQL),
    "stream_daily_label_counts": (sj.stream_daily_label_counts, sj.STREAM_DAILY_LABEL_COUNTS_SQL),
    "stream_image_counts": (sj.stream_image_counts, sj.STREAM_IMAGE_COUNTS_SQL),
    "stream_hate_alerts": (sj.stream_hate_alerts, sj.STREAM_HATE_ALERTS_SQL),
    "stream_score_feed": (sj.stream_score_feed, sj.STREAM_SCORE_FEED_SQL),
    "repartition_corpus_by_cores": (cr.repartition_corpus_by_cores,
                                    cr.REPARTITION_CORPUS_BY_CORES_SQL),
    "export_corpus_layout": (fj.export_corpus_layout, fj.EXPORT_CORPUS_LAYOUT_SQL),
    "score_val_split_with_saved_model": (cl.score_val_split_with_saved_model,
                                         cl.SCORE_VAL_SPLIT_WITH_SAVED_MODEL_SQL),
    "account_error_rate": (cl.account_error_rate, cl.ACCOUNT_ERROR_RATE_SQL),
    "vocabulary_drift": (cl.vocabulary_drift, cl.VOCABULARY_DRIFT_SQL),
    "duplicate_text_clusters": (cr.duplicate_text_clusters, cr.DUPLICATE_TEXT_CLUSTERS_SQL),
    "feed_label_drift_weekly": (cl.feed_label_drift_weekly, cl.FEED_LABEL_DRIFT_WEEKLY_SQL),
    "annotator_disagreement_by_account": (cr.annotator_disagreement_by_account,
                                          cr.ANNOTATOR_DISAGREEMENT_BY_ACCOUNT_SQL),
    "split_leakage_by_account": (cr.split_leakage_by_account, cr.SPLIT_LEAKAGE_BY_ACCOUNT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, __import__("decimal").Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return con


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, data):
    folder = os.path.join(data_root(), data)
    query, sql = CASES[name]
    got = query(spark, folder)
    want = duck(folder).sql(sql).fetchall()
    assert _rows(got.collect()) == _rows(want)


@pytest.mark.parametrize("name", ["daily_volume_by_label", "weekly_hate_share_trend",
                                  "top_hashtags_daily"])
def test_calendar_reports_are_utc_whatever_the_session_zone(spark, name):
    folder = os.path.join(data_root(), "sf0.01")
    query, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in query(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert _rows(got) == _rows(duck(folder).sql(sql).fetchall())
