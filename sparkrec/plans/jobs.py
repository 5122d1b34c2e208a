"""Batch jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the Parquet tables
``interaction_log``, ``product_catalog``, ``rating_events``, ``movie_items``,
``api_snapshots``, ``landing_manifest``, ``feature_registry``,
``feature_requests`` and ``rec_requests``. A job writes what it produces into a
fresh folder under the session's shared checkpoint folder and returns its
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.operators import features as feat
from sparkrec.operators import metrics as met
from sparkrec.operators import nmf
from sparkrec.operators import prepare as prep
from sparkrec.operators import recommend as rec
from sparkrec.operators import split
from sparkrec.plans import stages
from sparkrec.storage import literal_rows, new_run_folder, read_table, write_and_reload


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_log")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


# ---------------------------------------------------------------- preparation steps


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions that have a user, a product and a rating, unchanged."""
    return prep.drop_incomplete(_interactions(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rating, event time and purchase flag of every interaction."""
    return prep.coerce_types(_interactions(spark, data_dir)).select("row_seq", "rating", "event_timestamp", "purchase_flag")


def enrich_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete interactions with their catalog rows attached (values unparsed)."""
    joined = prep.enrich_interactions(prep.drop_incomplete(_interactions(spark, data_dir)), _products(spark, data_dir))
    return joined.select("row_seq", "user_id", "product_id", "rating", "matched", "name", "category", "price", "popularity_score")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of each enriched row, ``Unknown`` when the catalog has none."""
    joined = prep.enrich_interactions(prep.drop_incomplete(_interactions(spark, data_dir)), _products(spark, data_dir))
    return prep.fill_defaults(joined).select("row_seq", "product_id", "matched", "category")


def _parsed_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.enriched_parsed(_interactions(spark, data_dir), _products(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed price and popularity of each enriched row, medians filling the gaps."""
    run = new_run_folder(spark, "impute_median")
    staged = write_and_reload(_parsed_enriched(spark, data_dir).select("row_seq", "product_id", "price", "popularity_score"), f"{run}/enriched")
    return prep.impute_median(staged).select("row_seq", "product_id", "price", "popularity_score")


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the joined price and popularity, for very large inputs."""
    medians = prep.median_values(_parsed_enriched(spark, data_dir), approximate=True)
    return medians.select(F.col("price_median"), F.col("popularity_score_median").alias("popularity_median"))


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each category present in the enriched rows."""
    return prep.category_codes(_parsed_enriched(spark, data_dir)).select("category", "category_code")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored price and popularity of each enriched row after imputation."""
    run = new_run_folder(spark, "standardize")
    staged = write_and_reload(_parsed_enriched(spark, data_dir).select("row_seq", "product_id", "price", "popularity_score"), f"{run}/enriched")
    return prep.standardize(prep.impute_median(staged)).select("row_seq", "product_id", "price_scaled", "popularity_scaled")


def prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table, written under the run folder."""
    return stages.prepared_rows(spark, data_dir, new_run_folder(spark, "prepare_interactions"))


# ---------------------------------------------------------------- features


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feature table."""
    return stages.feature_rows(spark, data_dir, new_run_folder(spark, "feature_table"))


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row with its user's event count and mean rating."""
    return feat.attach_user_features(stages.event_rows(spark, data_dir)).select(
        "row_seq", "user_id", "product_id", "user_activity_frequency", "user_avg_rating"
    )


def user_activity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_aggregates(stages.event_rows(spark, data_dir)).select("user_id", "user_activity_frequency")


def user_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_aggregates(stages.event_rows(spark, data_dir)).select("user_id", "user_avg_rating")


def item_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_aggregates(stages.event_rows(spark, data_dir)).select("product_id", "item_avg_rating")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_aggregates(stages.event_rows(spark, data_dir)).select("product_id", "item_popularity")


def _features(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    run = new_run_folder(spark, name)
    return stages.feature_rows(spark, data_dir, run), run


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.user_aggregates(stages.event_rows(spark, data_dir))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.item_aggregates(stages.event_rows(spark, data_dir))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.interaction_features(_features(spark, data_dir, "interaction_features")[0])


def sink_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three typed feature tables; returns their row counts and key checks."""
    features, run = _features(spark, data_dir, "sink_feature_tables")
    return feat.sink_feature_tables(features, f"{run}/tables")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three feature tables after they are stored."""
    features, run = _features(spark, data_dir, "table_row_counts")
    feat.sink_feature_tables(features, f"{run}/tables")
    return feat.table_row_counts(f"{run}/tables", spark)


# ---------------------------------------------------------------- split and matrix


def _train(spark: SparkSession, data_dir: str, name: str) -> tuple[stages.TrainData, str]:
    run = new_run_folder(spark, name)
    return stages.train_data(write_and_reload(stages.event_rows(spark, data_dir), f"{run}/events"), run), run


def positive_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.positive_interactions(stages.event_rows(spark, data_dir)).select("row_seq", "user_id", "product_id", "rating")


def holdout_last_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "holdout_last_positive")[0].test


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "train_split")[0].train.select("row_seq", "user_id", "product_id", "rating")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "rating_matrix")[0].matrix


def align_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _ = _train(spark, data_dir, "align_universe")
    return split.align_universe(data.features, data.matrix)


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.relevant_items(_train(spark, data_dir, "relevant_items")[0].test)


# ---------------------------------------------------------------- popularity baseline model


def _baseline(spark: SparkSession, data_dir: str, name: str):
    data, run = _train(spark, data_dir, name)
    users, items = rec.popularity_factors(data.features, data.matrix)
    users = write_and_reload(users, f"{run}/user_factors")
    items = write_and_reload(items, f"{run}/item_factors")
    return data, users, items, run


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs scored by the popularity baseline."""
    data, users, items, _ = _baseline(spark, data_dir, "score_pairs")
    return rec.score_pairs(data.test.select("user_id", "product_id", "rating"), users, items).select(
        "user_id", "product_id", "rating", "score"
    )


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unseen (user, product) pair of the universe with its baseline score."""
    data, users, items, _ = _baseline(spark, data_dir, "exclude_seen")
    return rec.exclude_seen(users, items, data.matrix)


def _popular_lists(lengths: DataFrame, items: DataFrame, seen: DataFrame) -> DataFrame:
    """The baseline's products for (user_id, k); it scores every user alike."""
    return rec.popular_unseen(lengths, items.select("product_id", F.col("factors")[0].alias("score")), seen)


def _baseline_lists(spark: SparkSession, data_dir: str, name: str):
    data, users, items, run = _baseline(spark, data_dir, name)
    recs = _popular_lists(users.select("user_id", F.lit(5).alias("k")), items, data.matrix)
    recs = write_and_reload(recs, f"{run}/recommendations")
    return data, recs, run


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five unseen products of every user under the popularity baseline."""
    return _baseline_lists(spark, data_dir, "recommend_all_users")[1]


def match_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    data, recs, _ = _baseline_lists(spark, data_dir, "match_relevant")
    return met.match_relevant(recs, split.relevant_items(data.test))


def _per_user(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data, recs, _ = _baseline_lists(spark, data_dir, name)
    return met.per_user_metrics(met.match_relevant(recs, split.relevant_items(data.test)), k=5)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, "precision_at_k").select("user_id", "precision")


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, "recall_at_k").select("user_id", "recall")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user(spark, data_dir, "ndcg_at_k").select("user_id", "ndcg")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    data, recs, _ = _baseline_lists(spark, data_dir, "ranking_metrics")
    return met.ranking_metrics(met.match_relevant(recs, split.relevant_items(data.test)), k=5)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    data, users, items, _ = _baseline(spark, data_dir, "holdout_rmse")
    scored = rec.score_pairs(data.test.select("user_id", "product_id", "rating"), users, items)
    return met.holdout_rmse(scored)


def recommendation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, items, run = _baseline(spark, data_dir, "recommendation_sample")
    shown = write_and_reload(rec.first_users(data.features), f"{run}/shown")
    seen = data.matrix.join(shown, "user_id", "left_semi")
    return rec.recommendation_sample(shown, _popular_lists(shown.select("user_id", F.lit(5).alias("k")), items, seen))


def recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer ``rec_requests`` with the popularity baseline."""
    data, users, items, _ = _baseline(spark, data_dir, "recommend_for_user")
    requests = read_table(spark, data_dir, "rec_requests")
    return rec.answer_requests(requests, users, lambda wanted: rec.recommendation_lists(_popular_lists(wanted, items, data.matrix)))


# ---------------------------------------------------------------- matrix factorization


def fit_model(data: stages.TrainData, run: str, max_iter: int = 500) -> nmf.NMFResult:
    """Rank-3 NMF of the zero-filled train matrix, factors stored under the run folder."""
    result = nmf.nmf_fit(data.matrix, data.users, data.items, f"{run}/nmf", rank=3, seed=42, max_iter=max_iter, tol=1e-4)
    result.user_factors = write_and_reload(result.user_factors, f"{run}/model/user_factors")
    result.item_factors = write_and_reload(result.item_factors, f"{run}/model/item_factors")
    spark = data.features.sparkSession
    losses = literal_rows(spark, [(i + 1, float(v)) for i, v in enumerate(result.losses)], "iteration int, loss double")
    losses.coalesce(1).write.mode("overwrite").parquet(f"{run}/model/losses")
    return result


def nmf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 non-negative factors of every universe user and product."""
    data, run = _train(spark, data_dir, "nmf_fit")
    result = fit_model(data, run)
    return result.user_factors.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "factors").unionByName(
        result.item_factors.select(F.lit("product").alias("side"), F.col("product_id").alias("id"), "factors")
    )


def evaluate(data: stages.TrainData, users: DataFrame, items: DataFrame, recs: DataFrame) -> DataFrame:
    """One row of rmse, ranking metrics at 5 and split sizes."""
    scored = rec.score_pairs(data.test.select("user_id", "product_id", "rating"), users, items)
    rmse = met.holdout_rmse(scored).select("rmse")
    ranking = met.ranking_metrics(met.match_relevant(recs, split.relevant_items(data.test)), k=5).drop("users")
    sizes = data.train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        data.test.agg(F.count(F.lit(1)).alias("test_rows"))
    )
    return rmse.crossJoin(ranking).crossJoin(sizes)


def train_model(spark: SparkSession, data: stages.TrainData, run: str, run_id: str | None = None) -> tuple[DataFrame, nmf.NMFResult, DataFrame]:
    """Fit, store the model tables and lists, evaluate and append the run record."""
    from sparkrec.plans import model_store

    result = fit_model(data, run)
    seen = write_and_reload(data.matrix, f"{run}/model/seen")
    recs = rec.recommend_all_users(result.user_factors, result.item_factors, seen, k=5)
    run_id = run_id or run.rsplit("-", 1)[-1]
    recs = model_store.store_recommendations(recs, f"{run}/model_runs/recommendations", run_id)
    metrics = write_and_reload(evaluate(data, result.user_factors, result.item_factors, recs), f"{run}/model/metrics")
    record = model_store.append_run_record(metrics, f"{run}/model_runs/runs", run_id, f"{run}/model")
    return metrics, result, record


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out, fit rank-3 NMF, store model tables and lists, and report the metrics."""
    data, run = _train(spark, data_dir, "train_and_evaluate")
    metrics, _, _ = train_model(spark, data, run)
    return metrics.select("rmse", "precision_at_5", "recall_at_5", "ndcg_at_5", "train_rows", "test_rows")


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted factors and the seen matrix, reload them and count their rows."""
    from sparkrec.plans import model_store

    data, run = _train(spark, data_dir, "model_tables")
    result = fit_model(data, run)
    model_store.save_model(result.user_factors, result.item_factors, data.matrix, f"{run}/model_tables")
    users, items, seen = model_store.load_model(spark, f"{run}/model_tables")
    return model_store.model_table_counts(users, items, seen)


def model_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and append one run record; returns the record history."""
    data, run = _train(spark, data_dir, "model_run_record")
    _, _, record = train_model(spark, data, run)
    return record


def nmf_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss after every NMF iteration of a fit, with its relative decrease."""
    data, run = _train(spark, data_dir, "nmf_loss_history")
    fit_model(data, run)
    losses = spark.read.parquet(f"{run}/model/losses")
    previous = F.lag("loss").over(Window.orderBy("iteration"))
    return losses.select("iteration", "loss", ((previous - F.col("loss")) / previous).alias("relative_decrease"))


def nmf_recommend_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer ``rec_requests`` with the fitted NMF factors and the seen train matrix."""
    from sparkrec.plans import model_store

    data, run = _train(spark, data_dir, "nmf_recommend_for_user")
    result = fit_model(data, run)
    model_store.save_model(result.user_factors, result.item_factors, data.matrix, f"{run}/model_tables")
    users, items, seen = model_store.load_model(spark, f"{run}/model_tables")
    return rec.recommend_for_requests(read_table(spark, data_dir, "rec_requests"), users, items, seen)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features of each complete interaction that know only earlier events."""
    return feat.point_in_time_features(prep.coerce_types(prep.drop_incomplete(_interactions(spark, data_dir))))
