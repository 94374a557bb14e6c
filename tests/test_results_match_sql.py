"""Check that every job expressible in SQL matches its DuckDB reference query on the same input tables."""

import pytest

from plaudit.plans import (
    collection,
    collection_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    language,
    language_sql,
    sentiment,
    sentiment_sql,
    training,
    training_sql,
)
from plaudit.streaming import final_tables_sql, monitoring, reviews, serving
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    collection.collect_reviews: collection_sql.COLLECTED_REVIEWS,
    collection.audit_page_fetches: collection_sql.PAGE_AUDIT,
    collection.upsert_edited_reviews: collection_sql.CURRENT_REVIEWS,
    collection.review_csv_round_trip: collection_sql.CSV_ROUND_TRIP_REVIEWS,
    intake.load_opinion_lexicon: intake_sql.OPINION_LEXICON,
    intake.load_word_vectors: intake_sql.WORD_VECTORS,
    intake.validate_predict_requests: intake_sql.VALIDATED_REQUESTS,
    intake.profile_reviews: intake_sql.REVIEW_PROFILE,
    intake.rating_distribution: intake_sql.RATING_DISTRIBUTION,
    intake.first_and_last_reviews: intake_sql.FIRST_AND_LAST_REVIEWS,
    intake.dedupe_review_texts: intake_sql.REVIEWS_DEDUPLICATED_BY_TEXT,
    language.build_frequency_dictionary: language_sql.FREQUENCY_DICTIONARY,
    language.suggest_spelling_corrections: language_sql.SPELLING_SUGGESTIONS,
    language.correct_review_spelling: language_sql.CORRECTED_REVIEWS,
    language.repair_word_breaks: language_sql.REPAIRED_WORD_BREAKS,
    language.lemmatize_reviews: language_sql.LEMMATIZED_REVIEWS,
    language.lemmatize_reviews_by_suffix: language_sql.REVIEWS_LEMMATIZED_BY_SUFFIX,
    language.tag_parts_of_speech: language_sql.TAGGED_TOKENS,
    sentiment.word_list_sentiment: sentiment_sql.WORD_LIST_SENTIMENT,
    sentiment.sense_score_sentiment: sentiment_sql.SENSE_SCORE_SENTIMENT,
    sentiment.lexical_baseline_metrics: sentiment_sql.LEXICAL_BASELINE_METRICS,
    sentiment.word_list_topic_breakdown: sentiment_sql.WORD_LIST_TOPIC_BREAKDOWN,
    sentiment.business_topic_scorecard: sentiment_sql.BUSINESS_TOPIC_SCORECARD,
    sentiment.top_opinion_words_by_topic: sentiment_sql.TOP_OPINION_PHRASES,
    sentiment.pages_to_topic_sentiment: sentiment_sql.TOPIC_SENTIMENT_OF_PAGES,
    features.term_idf: features_sql.TERM_IDF,
    features.bag_of_words: features_sql.BAG_OF_WORDS,
    features.mean_word_vectors: features_sql.MEAN_WORD_VECTORS,
    features.idf_weighted_vectors: features_sql.IDF_WEIGHTED_VECTORS,
    features.vector_coverage_by_scheme: features_sql.VECTOR_COVERAGE,
    features.holdout_split: features_sql.HOLDOUT_SPLIT,
    features.stratified_split: features_sql.STRATIFIED_SPLIT,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS,
    training.multinomial_bayes_predictions: training_sql.MULTINOMIAL_BAYES_PREDICTIONS,
    training.gaussian_bayes_predictions: training_sql.GAUSSIAN_BAYES_PREDICTIONS,
    evaluation.call_outside_scorer: evaluation_sql.WORD_COUNT_SCORER_LABELS,
    evaluation.top_model_labels: evaluation_sql.TOP_MODEL_LABELS,
    evaluation.model_comparison: evaluation_sql.MODEL_COMPARISON,
    evaluation.per_class_report: evaluation_sql.PER_CLASS_REPORT,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.roc_auc_by_class: evaluation_sql.ROC_AUC_BY_CLASS,
    evaluation.model_topic_breakdown: evaluation_sql.MODEL_TOPIC_BREAKDOWN,
    evaluation.metric_chart_rows: evaluation_sql.METRIC_CHART_ROWS,
    evaluation.misclassified_reviews: evaluation_sql.MISCLASSIFIED_REVIEWS,
    evaluation.export_wide_predictions: evaluation_sql.WIDE_PREDICTIONS,
    reviews.stream_collect_reviews: final_tables_sql.COLLECTED_REVIEWS_LAST_SEEN,
    reviews.stream_refine_reviews: final_tables_sql.REVIEWS_PREPROCESSED_WITHOUT_SPELLING,
    reviews.stream_label_upserts: final_tables_sql.CURRENT_LABELS,
    serving.stream_word_list_scoring: final_tables_sql.WORD_LIST_RESPONSES,
    monitoring.stream_daily_topic_sentiment: final_tables_sql.DAILY_TOPIC_SENTIMENT,
    monitoring.stream_model_accuracy: final_tables_sql.MONTHLY_MODEL_ACCURACY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, awkward, job):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], awkward)
    assert len(expected) > 0
    assert_same_rows(job(spark, str(awkward)), expected)
