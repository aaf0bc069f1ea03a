"""Names of the shop jobs and their reference SQL.

``JOBS`` maps a job name to its function ``(spark, tables_dir_or_handle, **params)``;
``REFERENCE_SQL`` maps a job name to an independent DuckDB query over the raw tables
(registered as views under their own names) that states the job's result at default
parameters. The command line and the test-suite use these maps.
"""

from __future__ import annotations

from shoplens.streaming import jobs as streams
from shoplens.plans import (
    activity,
    attribution,
    baskets,
    churn,
    customers,
    details,
    early,
    evaluation,
    features,
    funnel,
    history,
    journeys,
    kpis,
    loading,
    marts,
    models,
    problems,
    quality,
    refresh,
    review_feed,
    reviews,
    search,
    settlement,
    text_features,
    upkeep,
)

JOBS = {
    "funnel": funnel.funnel,
    "funnel_rates": funnel.funnel_rates,
    "funnel_by_device": funnel.funnel_by_device,
    "funnel_by_device_range": funnel.funnel_by_device_range,
    "funnel_weekly": funnel.funnel_weekly,
    "device_conversion": funnel.device_conversion,
    "dashboard_kpis": kpis.dashboard_kpis,
    "kpi_deltas": kpis.kpi_deltas,
    "revenue_trend": kpis.revenue_trend,
    "daily_sales": kpis.daily_sales,
    "review_summary": reviews.review_summary,
    "reviews_by_category": reviews.reviews_by_category,
    "recent_reviews": reviews.recent_reviews,
    "review_cards": reviews.review_cards,
    "sentiment_labels": reviews.sentiment_labels,
    "review_topics": reviews.review_topics,
    "keyword_sentiment": reviews.keyword_sentiment,
    "complaint_themes": reviews.complaint_themes,
    "review_word_count_quantiles": reviews.review_word_count_quantiles,
    "customer_list": customers.customer_list,
    "customer_events": customers.customer_events,
    "customer_summary": customers.customer_summary,
    "customer_behavior": customers.customer_behavior,
    "cohort_retention": customers.cohort_retention,
    "campaign_performance": customers.campaign_performance,
    "product_performance": marts.product_performance,
    "product_performance_top": marts.product_performance_top,
    "problem_products": marts.problem_products,
    "rfm_base": marts.rfm_base,
    "customer_rfm": marts.customer_rfm,
    "rfm_details": marts.rfm_details,
    "rfm_segments": marts.rfm_segments,
    "update_customer_segments": refresh.apply_customer_segments,
    "segment_kpis": marts.segment_kpis,
    "table_sizes": marts.table_sizes,
    "activity_feed": activity.activity_feed,
    "detect_conversion_drop": problems.detect_conversion_drop,
    "detect_abandonment_spike": problems.detect_abandonment_spike,
    "detect_product_issues": problems.detect_product_issues,
    "detect_churn_risk": problems.detect_churn_risk,
    "detect_review_deterioration": problems.detect_review_deterioration,
    "detect_complaint_spikes": problems.detect_complaint_spikes,
    "detect_all_problems": problems.detect_all_problems,
    "problem_priority": problems.problem_priority,
    "problem_recommendations": problems.problem_recommendations,
    "impact_scenarios": problems.impact_scenarios,
    "dq_domain": quality.dq_domain,
    "dq_range": quality.dq_range,
    "dq_key": quality.dq_key,
    "dq_length": quality.dq_length,
    "dq_foreign_key": quality.dq_foreign_key,
    "data_quality_report": quality.data_quality_report,
    "asof_order_history": features.asof_order_history,
    "purchase_features": features.purchase_features,
    "cart_features": features.cart_features,
    "model_matrix": features.model_matrix,
    "train_test_split": features.train_test_split,
    "purchase_intent": features.purchase_intent,
    "abandonment_risk": features.abandonment_risk,
    "what_if_grid": features.what_if_grid,
    "binary_metrics": evaluation.binary_metrics,
    "multiclass_metrics": evaluation.multiclass_metrics,
    "extract_stars": review_feed.extract_stars_job,
    "load_review_feed": review_feed.load_review_feed,
    "review_stats": review_feed.review_stats,
    "review_profile": review_feed.review_profile,
    "sample_reviews": review_feed.sample_reviews,
    "review_tfidf": text_features.review_tfidf,
    "train_purchase_model": models.train_purchase_model,
    "train_abandonment_model": models.train_abandonment_model,
    "score_purchase_model": models.score_purchase_model,
    "score_abandonment_model": models.score_abandonment_model,
    "model_store": models.model_store,
    "train_sentiment_model": models.train_sentiment_model,
    "sentiment_naive_bayes": models.sentiment_naive_bayes,
    "sentiment_top_terms": models.sentiment_top_terms,
    "score_reviews": models.score_reviews,
    "settle_checkout": settlement.settle_checkout,
    "settle_returns": settlement.settle_returns,
    "stream_session_event_counts": streams.stream_session_event_counts,
    "stream_cart_totals": streams.stream_cart_totals,
    "stream_product_ratings": streams.stream_product_ratings,
    "stream_customer_ltv": streams.stream_customer_ltv,
    "stream_funnel_windows": streams.stream_funnel_windows,
    "stream_activity_feed": streams.stream_activity_feed,
    "stream_ingest_counters": streams.stream_ingest_counters,
    "ingest_clickstream": streams.ingest_clickstream,
    "compact_stream_logs": streams.compact_stream_logs,
    "refresh_marts": refresh.refresh_marts,
    "dashboard_snapshot": refresh.dashboard_snapshot,
    "repair_stored_totals": upkeep.repair_stored_totals,
    "erase_shoppers": upkeep.erase_shoppers,
    "campaign_attribution": attribution.campaign_attribution,
    "early_purchase_features": early.early_purchase_features,
    "early_cart_features": early.early_cart_features,
    "bought_together": baskets.bought_together,
    "product_return_reasons": baskets.product_return_reasons,
    "search_terms": search.search_terms,
    "problem_history": history.problem_history,
    "segment_migration": history.segment_migration,
    "customer_detail": details.customer_detail,
    "cart_recovery_candidates": details.cart_recovery_candidates,
    "conversion_drop_breakdown": details.conversion_drop_breakdown,
    "train_early_models": early.train_early_models,
    "review_profile_samples": details.review_profile_samples,
    "load_shop_tables": loading.load_shop_tables,
    "visit_transitions": journeys.visit_transitions,
    "campaign_audience": details.campaign_audience,
    "product_recommendations": baskets.product_recommendations,
    "churn_scores": churn.churn_scores,
}

REFERENCE_SQL = {
    "funnel": funnel.FUNNEL_SQL,
    "funnel_rates": funnel.FUNNEL_RATES_SQL,
    "funnel_by_device": funnel.FUNNEL_BY_DEVICE_SQL,
    "funnel_by_device_range": funnel.FUNNEL_BY_DEVICE_RANGE_SQL,
    "funnel_weekly": funnel.FUNNEL_WEEKLY_SQL,
    "device_conversion": funnel.DEVICE_CONVERSION_SQL,
    "dashboard_kpis": kpis.DASHBOARD_KPIS_SQL,
    "kpi_deltas": kpis.KPI_DELTAS_SQL,
    "revenue_trend": kpis.REVENUE_TREND_SQL,
    "daily_sales": kpis.DAILY_SALES_SQL,
    "review_summary": reviews.REVIEW_SUMMARY_SQL,
    "reviews_by_category": reviews.REVIEWS_BY_CATEGORY_SQL,
    "recent_reviews": reviews.RECENT_REVIEWS_SQL,
    "review_cards": reviews.REVIEW_CARDS_SQL,
    "sentiment_labels": reviews.SENTIMENT_LABELS_SQL,
    "review_topics": reviews.REVIEW_TOPICS_SQL,
    "complaint_themes": reviews.COMPLAINT_THEMES_SQL,
    "customer_list": customers.CUSTOMER_LIST_SQL,
    "customer_events": customers.CUSTOMER_EVENTS_SQL,
    "customer_summary": customers.CUSTOMER_SUMMARY_SQL,
    "customer_behavior": customers.CUSTOMER_BEHAVIOR_SQL,
    "cohort_retention": customers.COHORT_RETENTION_SQL,
    "campaign_performance": customers.CAMPAIGN_PERFORMANCE_SQL,
    "product_performance": marts.PRODUCT_PERFORMANCE_SQL,
    "product_performance_top": marts.PRODUCT_PERFORMANCE_TOP_SQL,
    "problem_products": marts.PROBLEM_PRODUCTS_SQL,
    "rfm_base": marts.RFM_BASE_SQL,
    "customer_rfm": marts.CUSTOMER_RFM_SQL,
    "rfm_details": marts.RFM_DETAILS_SQL,
    "rfm_segments": marts.RFM_SEGMENTS_SQL,
    "update_customer_segments": marts.UPDATE_CUSTOMER_SEGMENTS_SQL,
    "segment_kpis": marts.SEGMENT_KPIS_SQL,
    "table_sizes": marts.TABLE_SIZES_SQL,
    "activity_feed": activity.ACTIVITY_FEED_SQL,
    "detect_conversion_drop": problems.DETECT_CONVERSION_DROP_SQL,
    "detect_abandonment_spike": problems.DETECT_ABANDONMENT_SPIKE_SQL,
    "detect_churn_risk": problems.DETECT_CHURN_RISK_SQL,
    "detect_review_deterioration": problems.DETECT_REVIEW_DETERIORATION_SQL,
    "dq_domain": quality.DQ_DOMAIN_SQL,
    "dq_range": quality.DQ_RANGE_SQL,
    "dq_key": quality.DQ_KEY_SQL,
    "dq_length": quality.DQ_LENGTH_SQL,
    "dq_foreign_key": quality.DQ_FOREIGN_KEY_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "asof_order_history": features.ASOF_ORDER_HISTORY_SQL,
    "purchase_features": features.PURCHASE_FEATURES_SQL,
    "cart_features": features.CART_FEATURES_SQL,
    "model_matrix": features.MODEL_MATRIX_SQL,
    "purchase_intent": features.PURCHASE_INTENT_SQL,
    "abandonment_risk": features.ABANDONMENT_RISK_SQL,
    "binary_metrics": evaluation.BINARY_METRICS_SQL,
    "multiclass_metrics": evaluation.MULTICLASS_METRICS_SQL,
    "extract_stars": review_feed.EXTRACT_STARS_SQL,
    "load_review_feed": review_feed.LOAD_REVIEW_FEED_SQL,
    "review_stats": review_feed.REVIEW_STATS_SQL,
    "review_tfidf": text_features.REVIEW_TFIDF_SQL,
    "settle_checkout": settlement.SETTLE_CHECKOUT_SQL,
    "settle_returns": settlement.SETTLE_RETURNS_SQL,
    "stream_session_event_counts": streams.STREAM_SESSION_EVENT_COUNTS_SQL,
    "stream_cart_totals": streams.STREAM_CART_TOTALS_SQL,
    "stream_product_ratings": streams.STREAM_PRODUCT_RATINGS_SQL,
    "stream_customer_ltv": streams.STREAM_CUSTOMER_LTV_SQL,
    "stream_funnel_windows": streams.STREAM_FUNNEL_WINDOWS_SQL,
    "stream_activity_feed": activity.ACTIVITY_RECORDS_SQL,
    "stream_ingest_counters": streams.STREAM_INGEST_COUNTERS_SQL,
    "ingest_clickstream": streams.INGEST_CLICKSTREAM_SQL,
    "repair_stored_totals": upkeep.REPAIR_STORED_TOTALS_SQL,
    "erase_shoppers": upkeep.ERASE_SHOPPERS_SQL,
    "campaign_attribution": attribution.CAMPAIGN_ATTRIBUTION_SQL,
    "early_purchase_features": early.EARLY_PURCHASE_FEATURES_SQL,
    "early_cart_features": early.EARLY_CART_FEATURES_SQL,
    "bought_together": baskets.BOUGHT_TOGETHER_SQL,
    "product_return_reasons": baskets.PRODUCT_RETURN_REASONS_SQL,
    "search_terms": search.SEARCH_TERMS_SQL,
    "problem_history": history.PROBLEM_HISTORY_SQL,
    "segment_migration": history.SEGMENT_MIGRATION_SQL,
    "customer_detail": details.CUSTOMER_DETAIL_SQL,
    "cart_recovery_candidates": details.CART_RECOVERY_CANDIDATES_SQL,
    "conversion_drop_breakdown": details.CONVERSION_DROP_BREAKDOWN_SQL,
    "visit_transitions": journeys.VISIT_TRANSITIONS_SQL,
    "campaign_audience": details.CAMPAIGN_AUDIENCE_SQL,
    "product_recommendations": baskets.PRODUCT_RECOMMENDATIONS_SQL,
}

# Jobs whose rows come in a defined order (compared in order, not as a set).
ORDERED = {
    "funnel_weekly", "revenue_trend", "reviews_by_category", "recent_reviews", "customer_list", "customer_events",
    "cohort_retention", "campaign_performance", "product_performance_top", "problem_products", "rfm_details",
    "rfm_segments", "table_sizes", "activity_feed", "cart_recovery_candidates",
}
