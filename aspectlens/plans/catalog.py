"""Named queries of the library, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aspectlens.plans import geo, insights, jobs, quality, relational, streams, text

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "select_cohort": relational.select_cohort,
    "select_cohort_token_mode": relational.select_cohort_token_mode,
    "reviewed_cohort_businesses": relational.reviewed_cohort_businesses,
    "business_reviews": relational.business_reviews,
    "review_corpus": jobs.written_review_corpus,
    "review_preview": relational.review_preview,
    "import_aspect_scores": relational.import_aspect_scores,
    "scored_predictions": relational.scored_predictions,
    "aspect_rating_indicators": relational.aspect_rating_indicators,
    "aspect_counts": relational.aspect_counts,
    "mean_polarity": relational.mean_polarity,
    "import_polarity_scores": jobs.imported_polarity_scores,
    "business_scorecard": jobs.published_business_scorecard,
    "aspect_totals": relational.aspect_totals,
    "corpus_counts": relational.corpus_counts,
    "align_aspects": relational.align_aspects,
    "align_keyless_aspects": relational.align_keyless_aspects,
    "review_detail_table": jobs.published_review_detail,
    "review_count_audit": quality.review_count_audit,
    "business_star_audit": quality.business_star_audit,
    "orphan_reviews": quality.orphan_reviews,
    "repeated_review_rows": quality.repeated_review_rows,
    "reviewer_activity": quality.reviewer_activity,
    "reviewer_bias": quality.reviewer_bias,
    "category_counts": quality.category_counts,
    "city_name_variants": quality.city_name_variants,
    "specific_categories": quality.specific_categories,
    "clean_review_text": quality.clean_review_text,
    "review_text_length": quality.review_text_length,
    "ingest_business": jobs.ingested_business,
    "ingest_reviews": jobs.ingested_reviews,
    "import_aspect_labels": jobs.imported_aspect_labels,
    "label_conflicts": quality.label_conflicts,
    "label_class_balance": quality.label_class_balance,
    "stratified_label_split": quality.stratified_label_split,
    "confusion_matrix": quality.confusion_matrix,
    "confusion_rates": quality.confusion_rates,
    "validation_metrics": quality.validation_metrics,
    "rating_argmax_check": quality.rating_argmax_check,
    "aspect_rating_model_drift": quality.aspect_rating_model_drift,
    "aspect_sentiment_by_month": quality.aspect_sentiment_by_month,
    "monthly_sentiment_trend": quality.monthly_sentiment_trend,
    "stars_vs_sentiment": quality.stars_vs_sentiment,
    "top_businesses_by_aspect": quality.top_businesses_by_aspect,
    "aspect_share_confidence": quality.aspect_share_confidence,
    "apply_review_edits": jobs.edited_review_table,
    "refresh_scorecard_after_edits": jobs.refreshed_scorecard,
    "edited_review_sentiment_shift": quality.edited_review_sentiment_shift,
    "business_lookup": quality.business_lookup,
    "nearby_business_counts": geo.nearby_business_counts,
    "nearest_cohort_neighbours": geo.nearest_cohort_neighbours,
    "similar_business_counts": geo.similar_business_counts,
    "competitor_report": geo.competitor_report,
    "competitor_geojson": geo.competitor_geojson,
    "competitor_sentiment_gap": geo.competitor_sentiment_gap,
    "business_geo_clusters": geo.business_geo_clusters,
    "normalize_review_tokens": text.normalize_review_tokens,
    "detect_review_language": text.detect_review_language,
    "english_reviews": text.english_reviews,
    "neutral_fallback_audit": text.neutral_fallback_audit,
    "lexicon_polarity": jobs.written_lexicon_polarity,
    "review_polarity_scores": text.review_polarity_scores,
    "build_vocabulary": text.build_vocabulary,
    "idf_weights": text.idf_weights,
    "top_terms_per_business": text.top_terms_per_business,
    "naive_bayes_word_weights": text.naive_bayes_word_weights,
    "approx_review_length_quantiles": text.approx_review_length_quantiles,
    "raw_review_scorecard": jobs.raw_review_scorecard,
    "corpus_file_roundtrip": jobs.corpus_file_roundtrip,
    "incremental_review_ingest": streams.incremental_review_ingest,
    "stream_daily_review_counts": streams.stream_daily_review_counts,
    "stream_business_scorecard": streams.stream_business_scorecard,
    "prediction_file_exchange": jobs.prediction_file_exchange,
    "publish_result_tables": jobs.publish_result_tables,
    "restaurant_review_lookup": jobs.restaurant_review_lookup,
    "review_version_history": insights.review_version_history,
    "erase_reviewer_data": insights.erase_reviewer_data,
    "rating_turning_points": insights.rating_turning_points,
    "error_corrected_scorecard": insights.error_corrected_scorecard,
    "star_drivers": insights.star_drivers,
    "praise_and_complaint_phrases": insights.praise_and_complaint_phrases,
    "next_reviews_to_label": insights.next_reviews_to_label,
    "restaurant_recommendations": insights.restaurant_recommendations,
    "leniency_adjusted_stars": insights.leniency_adjusted_stars,
    "stream_complaint_waves": streams.stream_complaint_waves,
    "shared_category_competitors": geo.shared_category_competitors,
    "keyless_review_detail": jobs.keyless_review_detail,
    "star_history": insights.star_history,
    "guest_return_by_rating": insights.guest_return_by_rating,
    "coordinated_reviewers": insights.coordinated_reviewers,
    "rating_confidence": insights.rating_confidence,
    "search_reviews": insights.search_reviews,
}
