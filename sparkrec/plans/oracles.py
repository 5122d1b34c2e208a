"""Query name -> DuckDB SQL stating its result, for the queries that have one."""

from __future__ import annotations

from sparkrec.plans import oracle_sql as q


def oracle_queries() -> dict[str, str]:
    return {
        "prepare_interactions": q.PREPARE_INTERACTIONS,
        "feature_table": q.FEATURE_TABLE,
        "drop_incomplete": q.DROP_INCOMPLETE,
        "coerce_types": q.COERCE_TYPES,
        "enrich_interactions": q.ENRICH_INTERACTIONS,
        "fill_defaults": q.FILL_DEFAULTS,
        "impute_median": q.IMPUTE_MEDIAN,
        "encode_category": q.ENCODE_CATEGORY,
        "standardize": q.STANDARDIZE,
        "attach_user_features": q.ATTACH_USER_FEATURES,
        "user_activity_frequency": q.USER_ACTIVITY_FREQUENCY,
        "user_avg_rating": q.USER_AVG_RATING,
        "item_avg_rating": q.ITEM_AVG_RATING,
        "item_popularity": q.ITEM_POPULARITY,
        "user_features": q.USER_FEATURES,
        "item_features": q.ITEM_FEATURES,
        "interaction_features": q.INTERACTION_FEATURES,
        "positive_interactions": q.POSITIVE_INTERACTIONS,
        "holdout_last_positive": q.HOLDOUT_LAST_POSITIVE,
        "train_split": q.TRAIN_SPLIT,
        "rating_matrix": q.RATING_MATRIX,
        "align_universe": q.ALIGN_UNIVERSE,
        "relevant_items": q.RELEVANT_ITEMS,
        "score_pairs": q.SCORE_PAIRS,
        "exclude_seen": q.EXCLUDE_SEEN,
        "recommend_all_users": q.RECOMMEND_ALL_USERS,
        "match_relevant": q.MATCH_RELEVANT,
        "precision_at_k": q.PRECISION_AT_K,
        "recall_at_k": q.RECALL_AT_K,
        "ndcg_at_k": q.NDCG_AT_K,
        "ranking_metrics": q.RANKING_METRICS,
        "holdout_rmse": q.HOLDOUT_RMSE,
        "recommendation_sample": q.RECOMMENDATION_SAMPLE,
        "recommend_for_user": q.RECOMMEND_FOR_USER,
        "rating_histogram": q.RATING_HISTOGRAM,
        "interaction_crosstab": q.INTERACTION_CROSSTAB,
        "interaction_sparsity": q.INTERACTION_SPARSITY,
        "top_items": q.TOP_ITEMS,
        "feature_correlation": q.FEATURE_CORRELATION,
        "dq_missing_values": q.DQ_MISSING_VALUES,
        "dq_duplicate_rows": q.DQ_DUPLICATE_ROWS,
        "dq_rating_range": q.DQ_RATING_RANGE,
        "dq_timestamps": q.DQ_TIMESTAMPS,
        "dq_price": q.DQ_PRICE,
        "dq_popularity": q.DQ_POPULARITY,
        "dq_required_values": q.DQ_REQUIRED_VALUES,
        "normalize_ratings": q.NORMALIZE_RATINGS,
        "primary_category": q.PRIMARY_CATEGORY,
        "derive_price": q.DERIVE_PRICE,
        "item_rating_stats": q.ITEM_RATING_STATS,
        "popularity_score": q.POPULARITY_SCORE,
        "build_catalog": q.BUILD_CATALOG,
        "feature_versions": q.FEATURE_VERSIONS,
        "feature_read_version": q.FEATURE_READ_VERSION,
        "scan_latest_batch": q.SCAN_LATEST_BATCH,
        "point_in_time_features": q.POINT_IN_TIME_FEATURES,
        "feature_drift": q.FEATURE_DRIFT,
        "catalog_key_check": q.CATALOG_KEY_CHECK,
        "similar_items": q.SIMILAR_ITEMS,
        "monthly_backtest": q.MONTHLY_BACKTEST,
        "recommend_from_similar_items": q.RECOMMEND_FROM_SIMILAR_ITEMS,
    }
