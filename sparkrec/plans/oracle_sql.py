"""DuckDB SQL that states what the jobs return, used to test them.

The tables are registered as views under their names. Each constant is a
whole query; the shared common table expressions are composed in front.
"""

from __future__ import annotations

MISSING = "('', 'NA', 'N/A', 'NaN', 'null', 'None')"


def _num(x: str) -> str:
    """A trimmed decimal literal as DOUBLE, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


def _ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S') END"
    )


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN {MISSING})"


ENRICHED_CTE = f"""
WITH complete AS (
  SELECT * FROM interaction_log
  WHERE {_present('user_id')} AND {_present('product_id')} AND {_present('rating')}
),
enriched AS (
  SELECT c.row_seq, c.user_id, c.product_id, c.rating AS rating_text,
         p.product_id IS NOT NULL AS matched, p.name, p.category AS category_text,
         p.price AS price_text, p.popularity_score AS popularity_text,
         c.event_timestamp AS ts_text, c.purchase_flag AS flag_text, c.session_id
  FROM complete c LEFT JOIN product_catalog p ON c.product_id = p.product_id
),
parsed AS (
  SELECT row_seq, user_id, product_id, {_num('rating_text')} AS rating,
         CAST({_ts('ts_text')} AS TIMESTAMP) AS event_timestamp,
         CASE WHEN regexp_full_match(trim(flag_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(flag_text) AS INTEGER) END AS purchase_flag,
         session_id, name, coalesce(category_text, 'Unknown') AS category, matched,
         {_num('price_text')} AS price, {_num('popularity_text')} AS popularity_score
  FROM enriched
)"""

PREPARED_CTE = ENRICHED_CTE + """,
medians AS (SELECT median(price) AS mp, median(popularity_score) AS mq FROM parsed),
imputed AS (
  SELECT parsed.* REPLACE (coalesce(price, mp) AS price, coalesce(popularity_score, mq) AS popularity_score)
  FROM parsed, medians
),
codes AS (
  SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
  FROM (SELECT DISTINCT category FROM imputed)
),
stats AS (
  SELECT avg(price) AS pm, stddev_pop(price) AS ps, min(price) AS plo, max(price) AS phi,
         avg(popularity_score) AS qm, stddev_pop(popularity_score) AS qs,
         min(popularity_score) AS qlo, max(popularity_score) AS qhi
  FROM imputed
),
prepared AS (
  SELECT i.row_seq, i.user_id, i.product_id, i.rating, i.event_timestamp, i.purchase_flag, i.session_id,
         i.name, i.category, i.price, i.popularity_score, c.category_code,
         CASE WHEN plo = phi THEN 0.0 ELSE (i.price - pm) / ps END AS price_scaled,
         CASE WHEN qlo = qhi THEN 0.0 ELSE (i.popularity_score - qm) / qs END AS popularity_scaled
  FROM imputed i JOIN codes c USING (category), stats
)"""

FEATURES_CTE = PREPARED_CTE + """,
users AS (SELECT user_id, count(*) AS user_activity_frequency, avg(rating) AS user_avg_rating FROM prepared GROUP BY user_id),
items AS (SELECT product_id, avg(rating) AS item_avg_rating, count(*) AS item_popularity FROM prepared GROUP BY product_id),
features AS (
  SELECT p.row_seq, p.user_id, p.product_id, p.rating, p.price_scaled, p.popularity_scaled, p.category_code,
         u.user_activity_frequency, u.user_avg_rating, i.item_avg_rating, i.item_popularity
  FROM prepared p JOIN users u USING (user_id) JOIN items i USING (product_id)
)"""

SPLIT_CTE = FEATURES_CTE + """,
positive AS (SELECT * FROM features WHERE rating BETWEEN 1 AND 5 AND rating >= 4),
test AS (
  SELECT user_id, max(row_seq) AS row_seq FROM positive GROUP BY user_id
),
test_rows AS (
  SELECT DISTINCT t.user_id, t.row_seq, f.product_id, f.rating FROM test t JOIN features f USING (user_id, row_seq)
),
train AS (SELECT * FROM features WHERE row_seq NOT IN (SELECT row_seq FROM test_rows)),
matrix AS (
  SELECT user_id, product_id, avg(rating) AS rating FROM train WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, product_id
),
universe_users AS (SELECT DISTINCT user_id FROM features),
universe_items AS (SELECT DISTINCT product_id FROM features),
item_score AS (
  SELECT i.product_id, CAST(coalesce(n, 0) AS DOUBLE) AS score
  FROM universe_items i LEFT JOIN (SELECT product_id, count(DISTINCT user_id) AS n FROM matrix GROUP BY product_id) m USING (product_id)
),
candidates AS (
  SELECT u.user_id, s.product_id, s.score
  FROM universe_users u CROSS JOIN item_score s
  WHERE NOT EXISTS (SELECT 1 FROM matrix m WHERE m.user_id = u.user_id AND m.product_id = s.product_id)
),
recs AS (
  SELECT * FROM (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
           product_id, score FROM candidates) WHERE rank <= 5
),
relevant AS (SELECT user_id, list_sort(list(product_id)) AS relevant FROM test_rows GROUP BY user_id),
matched AS (
  SELECT r.user_id, coalesce((SELECT list(product_id ORDER BY rank) FROM recs x WHERE x.user_id = r.user_id), []) AS recommended,
         r.relevant
  FROM relevant r
),
per_user AS (
  SELECT user_id,
         len(list_intersect(recommended[1:5], relevant)) / 5.0 AS precision,
         len(list_intersect(recommended[1:5], relevant)) / len(relevant) AS recall,
         coalesce(list_sum(list_transform(generate_series(1, len(recommended[1:5])),
             lambda i: CASE WHEN list_contains(relevant, recommended[i]) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0)
         / list_sum(list_transform(generate_series(1, least(len(relevant), 5)), lambda i: 1.0 / log2(i + 1))) AS ndcg
  FROM matched
)"""

PREPARE_INTERACTIONS = PREPARED_CTE + "\nSELECT * FROM prepared"
FEATURE_TABLE = FEATURES_CTE + "\nSELECT * FROM features"
DROP_INCOMPLETE = f"""
SELECT * FROM interaction_log
WHERE {_present('user_id')} AND {_present('product_id')} AND {_present('rating')}
"""
COERCE_TYPES = f"""
SELECT row_seq, {_num('rating')} AS rating, CAST({_ts('event_timestamp')} AS TIMESTAMP) AS event_timestamp,
       CASE WHEN regexp_full_match(trim(purchase_flag), '[+-]?[0-9]+') THEN TRY_CAST(trim(purchase_flag) AS INTEGER) END AS purchase_flag
FROM interaction_log
"""
ENRICH_INTERACTIONS = ENRICHED_CTE + """
SELECT row_seq, user_id, product_id, rating_text AS rating, matched, name, category_text AS category,
       price_text AS price, popularity_text AS popularity_score FROM enriched"""
FILL_DEFAULTS = ENRICHED_CTE + "\nSELECT row_seq, product_id, matched, coalesce(category_text, 'Unknown') AS category FROM enriched"
IMPUTE_MEDIAN = PREPARED_CTE + "\nSELECT row_seq, product_id, price, popularity_score FROM imputed"
ENCODE_CATEGORY = PREPARED_CTE + "\nSELECT category, category_code FROM codes"
STANDARDIZE = PREPARED_CTE + "\nSELECT row_seq, product_id, price_scaled, popularity_scaled FROM prepared"
ATTACH_USER_FEATURES = FEATURES_CTE + """
SELECT p.row_seq, p.user_id, p.product_id, u.user_activity_frequency, u.user_avg_rating FROM prepared p JOIN users u USING (user_id)"""
USER_ACTIVITY_FREQUENCY = FEATURES_CTE + "\nSELECT user_id, user_activity_frequency FROM users"
USER_AVG_RATING = FEATURES_CTE + "\nSELECT user_id, user_avg_rating FROM users"
ITEM_AVG_RATING = FEATURES_CTE + "\nSELECT product_id, item_avg_rating FROM items"
ITEM_POPULARITY = FEATURES_CTE + "\nSELECT product_id, item_popularity FROM items"
USER_FEATURES = FEATURES_CTE + "\nSELECT * FROM users"
ITEM_FEATURES = FEATURES_CTE + "\nSELECT * FROM items"
INTERACTION_FEATURES = FEATURES_CTE + """
SELECT user_id, product_id, rating, price_scaled, popularity_scaled, category_code FROM features"""
POSITIVE_INTERACTIONS = SPLIT_CTE + "\nSELECT row_seq, user_id, product_id, rating FROM positive"
HOLDOUT_LAST_POSITIVE = SPLIT_CTE + "\nSELECT user_id, row_seq, product_id, rating FROM test_rows"
TRAIN_SPLIT = SPLIT_CTE + "\nSELECT row_seq, user_id, product_id, rating FROM train"
RATING_MATRIX = SPLIT_CTE + "\nSELECT * FROM matrix"
ALIGN_UNIVERSE = SPLIT_CTE + """
SELECT 'user' AS side, u.user_id AS id, coalesce(count(m.rating), 0) AS cells, coalesce(sum(m.rating), 0.0) AS rating_sum
FROM universe_users u LEFT JOIN matrix m USING (user_id) GROUP BY u.user_id
UNION ALL
SELECT 'product', i.product_id, coalesce(count(m.rating), 0), coalesce(sum(m.rating), 0.0)
FROM universe_items i LEFT JOIN matrix m USING (product_id) GROUP BY i.product_id"""
RELEVANT_ITEMS = SPLIT_CTE + "\nSELECT * FROM relevant"
SCORE_PAIRS = SPLIT_CTE + """
SELECT t.user_id, t.product_id, t.rating, s.score FROM test_rows t JOIN item_score s USING (product_id)"""
EXCLUDE_SEEN = SPLIT_CTE + "\nSELECT * FROM candidates"
RECOMMEND_ALL_USERS = SPLIT_CTE + "\nSELECT * FROM recs"
MATCH_RELEVANT = SPLIT_CTE + "\nSELECT * FROM matched"
PRECISION_AT_K = SPLIT_CTE + "\nSELECT user_id, precision FROM per_user"
RECALL_AT_K = SPLIT_CTE + "\nSELECT user_id, recall FROM per_user"
NDCG_AT_K = SPLIT_CTE + "\nSELECT user_id, ndcg FROM per_user"
RANKING_METRICS = SPLIT_CTE + """
SELECT coalesce(avg(precision), 0.0) AS precision_at_5, coalesce(avg(recall), 0.0) AS recall_at_5,
       coalesce(avg(ndcg), 0.0) AS ndcg_at_5, count(*) AS users FROM per_user"""
HOLDOUT_RMSE = SPLIT_CTE + """
SELECT sqrt(avg((t.rating - s.score) ^ 2)) AS rmse, count(*) AS test_rows FROM test_rows t JOIN item_score s USING (product_id)"""
RECOMMENDATION_SAMPLE = SPLIT_CTE + """,
firsts AS (SELECT user_id, min(row_seq) AS first_seq FROM features GROUP BY user_id ORDER BY first_seq, user_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY first_seq, user_id) AS INTEGER) AS position, f.user_id,
       coalesce((SELECT string_agg(product_id, ', ' ORDER BY rank) FROM recs r WHERE r.user_id = f.user_id), '') AS products
FROM firsts f"""
RECOMMEND_FOR_USER = SPLIT_CTE + """,
req AS (SELECT request_id, user_id, k, coalesce(k, 5) AS kk FROM rec_requests),
ranked_all AS (
  SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank FROM candidates
)
SELECT r.request_id, r.user_id, r.k,
       CASE WHEN r.kk < 0 THEN 'invalid_k'
            WHEN r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM universe_users) THEN 'user_not_found'
            ELSE 'ok' END AS status,
       CASE WHEN r.kk < 0 OR r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM universe_users) THEN []
            ELSE coalesce((SELECT list(product_id ORDER BY rank) FROM ranked_all a WHERE a.user_id = r.user_id AND a.rank <= r.kk), [])
       END AS recommendations
FROM req r"""
RATING_HISTOGRAM = PREPARED_CTE + """,
bins AS (SELECT * FROM (VALUES (1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 4.0), (4, 4.0, 5.0)) b(bin, lower, upper))
SELECT b.bin, b.lower, b.upper,
       (SELECT count(*) FROM prepared p WHERE p.rating >= b.lower AND (p.rating < b.upper OR (b.bin = 4 AND p.rating <= 5))) AS count
FROM bins b"""
INTERACTION_CROSSTAB = PREPARED_CTE + """
SELECT user_id, product_id, count(*) AS events, count(*) > 0 AS seen FROM prepared GROUP BY user_id, product_id"""
INTERACTION_SPARSITY = PREPARED_CTE + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       count(DISTINCT (user_id, product_id)) AS pairs,
       CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT (user_id, product_id)) / (count(DISTINCT user_id) * count(DISTINCT product_id)) END AS sparsity
FROM prepared"""
TOP_ITEMS = PREPARED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, product_id) AS INTEGER) AS rank, product_id, events
FROM (SELECT product_id, count(*) AS events FROM prepared GROUP BY product_id)
ORDER BY events DESC, product_id LIMIT 20"""
FEATURE_CORRELATION = PREPARED_CTE + """,
vals AS (SELECT rating AS r, price_scaled AS p, popularity_scaled AS q, CAST(category_code AS DOUBLE) AS c FROM prepared),
longv AS (
  SELECT x.name AS x, y.name AS y, x.v AS xv, y.v AS yv
  FROM (SELECT row_number() OVER () AS id, * FROM vals) t,
       LATERAL (VALUES ('rating', t.r), ('price_scaled', t.p), ('popularity_scaled', t.q), ('category_code', t.c)) x(name, v),
       LATERAL (VALUES ('rating', t.r), ('price_scaled', t.p), ('popularity_scaled', t.q), ('category_code', t.c)) y(name, v)
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
)
SELECT x, y, CASE WHEN count(*) >= 2 AND stddev_pop(xv) > 0 AND stddev_pop(yv) > 0
                  THEN CASE WHEN x = y THEN 1.0 ELSE greatest(-1.0, least(1.0, covar_pop(xv, yv) / (stddev_pop(xv) * stddev_pop(yv)))) END END AS corr
FROM longv GROUP BY x, y"""

_I_COLS = ["user_id", "product_id", "rating", "event_timestamp", "purchase_flag", "session_id"]
_P_COLS = ["product_id", "name", "category", "price", "popularity_score"]


def _i_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {MISSING})"


def _norm(c: str) -> str:
    return f"CASE WHEN {c} IN {MISSING} THEN NULL ELSE {c} END"


INTERACTION_CHECKS = f"""
WITH t AS (SELECT * FROM interaction_log)
SELECT 'interactions' AS dataset, count(*) AS rows,
       sum({' + '.join(f'CASE WHEN {_i_missing(c)} THEN 1 ELSE 0 END' for c in _I_COLS)}) AS missing_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(_norm(c) + ' AS ' + c for c in _I_COLS)} FROM t)) AS duplicate_rows,
       sum(CASE WHEN coalesce({_num('rating')} BETWEEN 1 AND 5, false) THEN 0 ELSE 1 END) AS invalid_rating_values,
       sum(CASE WHEN ({_ts('event_timestamp')}) IS NULL THEN 1 ELSE 0 END) AS invalid_timestamps,
       sum(CASE WHEN {_i_missing('user_id')} THEN 1 ELSE 0 END) AS missing_user_id_rows,
       sum(CASE WHEN {_i_missing('product_id')} THEN 1 ELSE 0 END) AS missing_product_id_rows
FROM t"""

PRODUCT_CHECKS = f"""
WITH t AS (SELECT * FROM product_catalog)
SELECT 'products' AS dataset, count(*) AS rows,
       sum({' + '.join(f'CASE WHEN {c} IS NULL THEN 1 ELSE 0 END' for c in _P_COLS)}) AS missing_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS duplicate_rows,
       sum(CASE WHEN {_num('price')} IS NULL OR {_num('price')} <= 0 THEN 1 ELSE 0 END) AS invalid_price_values,
       sum(CASE WHEN coalesce({_num('popularity_score')} BETWEEN 0 AND 5, false) THEN 0 ELSE 1 END) AS invalid_popularity_values,
       sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS missing_product_id_rows,
       sum(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS missing_category_rows
FROM t"""

DQ_MISSING_VALUES = f"""
SELECT dataset, missing_values FROM ({INTERACTION_CHECKS})
UNION ALL SELECT dataset, missing_values FROM ({PRODUCT_CHECKS})"""
DQ_DUPLICATE_ROWS = f"""
SELECT dataset, duplicate_rows FROM ({INTERACTION_CHECKS})
UNION ALL SELECT dataset, duplicate_rows FROM ({PRODUCT_CHECKS})"""
DQ_RATING_RANGE = f"SELECT invalid_rating_values, invalid_rating_values = 0 AS rating_range_ok FROM ({INTERACTION_CHECKS})"
DQ_TIMESTAMPS = f"SELECT invalid_timestamps FROM ({INTERACTION_CHECKS})"
DQ_PRICE = f"SELECT invalid_price_values FROM ({PRODUCT_CHECKS})"
DQ_POPULARITY = f"SELECT invalid_popularity_values FROM ({PRODUCT_CHECKS})"
DQ_REQUIRED_VALUES = f"""
SELECT dataset, 'user_id' AS column_name, missing_user_id_rows > 0 AS any_missing, missing_user_id_rows AS missing_rows FROM ({INTERACTION_CHECKS})
UNION ALL SELECT dataset, 'product_id', missing_product_id_rows > 0, missing_product_id_rows FROM ({INTERACTION_CHECKS})
UNION ALL SELECT dataset, 'product_id', missing_product_id_rows > 0, missing_product_id_rows FROM ({PRODUCT_CHECKS})
UNION ALL SELECT dataset, 'category', missing_category_rows > 0, missing_category_rows FROM ({PRODUCT_CHECKS})"""

NORMALIZE_RATINGS = """
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(item_id AS VARCHAR) AS product_id, CAST(rating AS DOUBLE) AS rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp") AS event_timestamp, 1 AS purchase_flag,
       CAST(user_id AS VARCHAR) || '-session' AS session_id
FROM rating_events"""
_GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama",
    "Fantasy", "Film_Noir", "Horror", "Musical", "Mystery", "Romance", "Sci_Fi", "Thriller", "War", "Western",
]
_FLAGS = ", ".join(f'"{g}"' for g in _GENRES)
_NAMES = ", ".join(f"'{g}'" for g in _GENRES)
PRIMARY_CATEGORY = f"""
SELECT movie_id, CASE WHEN n = 'unknown' THEN 'Unknown' ELSE n END AS category
FROM (SELECT movie_id, [{_NAMES}][list_position([{_FLAGS}], list_max([{_FLAGS}]))] AS n FROM movie_items)"""
DERIVE_PRICE = f"""
SELECT movie_id, CAST({' + '.join(f'"{g}"' for g in _GENRES)} AS INTEGER) AS genre_count,
       round_even((4.99e0 + 0.75e0 * (movie_id % 20) + 0.25e0 * ({' + '.join(f'"{g}"' for g in _GENRES)})) * 100, 0) / 100 AS price
FROM movie_items"""
_STATS_CTE = """
WITH ev AS (SELECT CAST(item_id AS VARCHAR) AS product_id, CAST(rating AS DOUBLE) AS rating FROM rating_events),
stats AS (SELECT product_id, count(rating) AS rating_count, avg(rating) AS average_rating FROM ev GROUP BY product_id),
pop AS (
  SELECT product_id, round_even((0.7e0 * (rating_count / max(rating_count) OVER ()) * 5 + 0.3e0 * average_rating) * 100, 0) / 100 AS popularity_score
  FROM stats WHERE rating_count > 0
)"""
ITEM_RATING_STATS = _STATS_CTE + "\nSELECT * FROM stats"
POPULARITY_SCORE = _STATS_CTE + "\nSELECT * FROM pop"
BUILD_CATALOG = _STATS_CTE + f"""
SELECT CAST(movie_id AS VARCHAR) AS product_id, title AS name,
       CASE WHEN n = 'unknown' THEN 'Unknown' ELSE n END AS category, price, coalesce(p.popularity_score, 0.0) AS popularity_score
FROM (SELECT *, [{_NAMES}][list_position([{_FLAGS}], list_max([{_FLAGS}]))] AS n,
             round_even((4.99e0 + 0.75e0 * (movie_id % 20) + 0.25e0 * ({' + '.join(f'"{g}"' for g in _GENRES)})) * 100, 0) / 100 AS price
      FROM movie_items) m
LEFT JOIN pop p ON p.product_id = CAST(m.movie_id AS VARCHAR)"""

FEATURE_VERSIONS = """
SELECT version, CAST(row_number() OVER (ORDER BY first_saved_at, version) AS INTEGER) AS position, first_saved_at, saves
FROM (SELECT version, min(saved_at) AS first_saved_at, count(*) AS saves FROM (SELECT DISTINCT version, saved_at FROM feature_registry) GROUP BY version)"""
FEATURE_READ_VERSION = """
WITH wanted AS (SELECT DISTINCT version FROM feature_requests),
live AS (SELECT arg_max(latest_path, saved_at) AS p FROM feature_registry),
paths AS (SELECT version, any_value(versioned_path) AS vp FROM feature_registry GROUP BY version)
SELECT w.version,
       CASE WHEN w.version IS NULL OR w.version IN ('', 'latest') THEN 'live' WHEN vp IS NOT NULL THEN 'versioned' ELSE 'unknown' END AS kind,
       CASE WHEN w.version IS NULL OR w.version IN ('', 'latest') THEN (SELECT p FROM live) ELSE vp END AS path
FROM wanted w LEFT JOIN paths USING (version)"""
SCAN_LATEST_BATCH = """
SELECT source, arg_max(run_id, (ingested_at, run_id, path)) AS run_id, max(ingested_at) AS ingested_at,
       arg_max(path, (ingested_at, run_id, path)) AS path
FROM (SELECT DISTINCT * FROM landing_manifest) GROUP BY source"""

POINT_IN_TIME_FEATURES = f"""
WITH kept AS (
  SELECT row_seq, user_id, product_id, {_num('rating')} AS rating, CAST({_ts('event_timestamp')} AS TIMESTAMP) AS event_time
  FROM interaction_log
  WHERE {_present('user_id')} AND {_present('product_id')} AND {_present('rating')}
)
SELECT row_seq, user_id, product_id, rating,
       CASE WHEN event_time IS NOT NULL THEN count(*) OVER u END AS user_activity_frequency,
       CASE WHEN event_time IS NOT NULL THEN avg(rating) OVER u END AS user_avg_rating,
       CASE WHEN event_time IS NOT NULL THEN avg(rating) OVER i END AS item_avg_rating,
       CASE WHEN event_time IS NOT NULL THEN count(*) OVER i END AS item_popularity
FROM kept
WINDOW u AS (PARTITION BY user_id, event_time IS NULL ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       i AS (PARTITION BY product_id, event_time IS NULL ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
"""

FEATURE_DRIFT = """
WITH saved AS (
  SELECT version, row_number() OVER (ORDER BY max(saved_at) DESC, version DESC) AS age FROM feature_registry GROUP BY version
),
cells AS (
  UNPIVOT (
    SELECT version, CAST(COLUMNS(['rating', 'price_scaled', 'popularity_scaled', 'category_code', 'user_activity_frequency',
                                  'user_avg_rating', 'item_avg_rating', 'item_popularity']) AS DOUBLE)
    FROM feature_copies
  ) ON COLUMNS(* EXCLUDE version) INTO NAME feature VALUE x
),
summary AS (
  SELECT age, version, feature, avg(x) AS mean, stddev_pop(x) AS deviation
  FROM cells JOIN saved USING (version) WHERE age <= 2 AND NOT isnan(x) GROUP BY ALL
)
SELECT feature, (SELECT version FROM saved WHERE age = 2) AS base_version, (SELECT version FROM saved WHERE age = 1) AS current_version,
       b.mean AS base_mean, c.mean AS current_mean, c.mean - b.mean AS mean_difference,
       b.deviation AS base_deviation, c.deviation AS current_deviation, c.deviation - b.deviation AS deviation_difference
FROM (SELECT * FROM summary WHERE age = 2) b FULL JOIN (SELECT * FROM summary WHERE age = 1) c USING (feature)
"""

CATALOG_KEY_CHECK = f"""
WITH repeated AS (
  SELECT product_id, count(*) AS catalog_rows, count(DISTINCT p) AS distinct_rows
  FROM product_catalog p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
),
matched AS (
  SELECT product_id, count(*) AS interactions FROM interaction_log
  WHERE {_present('user_id')} AND {_present('product_id')} AND {_present('rating')} GROUP BY product_id
)
SELECT product_id, catalog_rows, distinct_rows, coalesce(interactions, 0) AS interactions,
       coalesce(interactions, 0) * (catalog_rows - 1) AS surplus_rows
FROM repeated LEFT JOIN matched USING (product_id)
"""

SIMILAR_ITEMS = """
WITH likes AS (SELECT DISTINCT user_id, item_id FROM rating_events WHERE rating >= 4),
sizes AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL
),
scored AS (
  SELECT p.*, common_users / (s.n + t.n - common_users) AS similarity
  FROM pairs p JOIN sizes s ON s.item_id = p.item_id JOIN sizes t ON t.item_id = p.similar_item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS rank,
       similar_item_id, similarity, common_users
FROM scored QUALIFY rank <= 5
"""

RECOMMEND_FROM_SIMILAR_ITEMS = f"""
WITH lists AS ({SIMILAR_ITEMS}),
scored AS (
  SELECT l.user_id, s.similar_item_id AS item_id, sum(s.similarity) AS score, count(*) AS because_of
  FROM (SELECT DISTINCT user_id, item_id FROM rating_events WHERE rating >= 4) l JOIN lists s USING (item_id)
  GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank, item_id, score, because_of
FROM scored s
WHERE NOT EXISTS (SELECT 1 FROM rating_events r WHERE r.user_id = s.user_id AND r.item_id = s.item_id AND r.rating IS NOT NULL)
QUALIFY rank <= 5
"""

MONTHLY_BACKTEST = f"""
WITH events AS (
  SELECT user_id, product_id, {_num('rating')} AS rating, date_trunc('month', {_ts('event_timestamp')}) AS month
  FROM interaction_log
  WHERE {_present('user_id')} AND {_present('product_id')} AND {_present('rating')}
),
usable AS (SELECT * FROM events WHERE rating BETWEEN 1 AND 5 AND month IS NOT NULL),
pairs AS (SELECT user_id, product_id, min(month) AS since FROM usable GROUP BY ALL),
relevant AS (
  SELECT DISTINCT u.user_id, u.month, u.product_id
  FROM usable u JOIN pairs p ON p.user_id = u.user_id AND p.product_id = u.product_id AND p.since = u.month
  WHERE u.rating >= 4 AND EXISTS (SELECT 1 FROM pairs q WHERE q.user_id = u.user_id AND q.since < u.month)
),
evaluated AS (SELECT user_id, month, count(*) AS n_relevant FROM relevant GROUP BY ALL),
scores AS (
  SELECT m.month, p.product_id, row_number() OVER (PARTITION BY m.month ORDER BY count(*) DESC, p.product_id) AS place
  FROM (SELECT DISTINCT month FROM evaluated) m JOIN pairs p ON p.since < m.month
  GROUP BY m.month, p.product_id
),
had AS (
  SELECT e.user_id, e.month, count(*) AS n FROM evaluated e JOIN pairs p ON p.user_id = e.user_id AND p.since < e.month GROUP BY ALL
),
lists AS (
  SELECT h.user_id, h.month, s.product_id, row_number() OVER (PARTITION BY h.user_id, h.month ORDER BY s.place) AS position
  FROM had h JOIN scores s ON s.month = h.month AND s.place <= h.n + 5
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.user_id = h.user_id AND p.product_id = s.product_id AND p.since < h.month)
  QUALIFY position <= 5
),
hits AS (
  SELECT user_id, month, count(*) AS hits, sum(1 / log2(position + 1)) AS gain
  FROM lists JOIN relevant USING (user_id, month, product_id) GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, count(*) AS users, avg(coalesce(hits, 0) / 5) AS precision_at_5, avg(coalesce(hits, 0) / n_relevant) AS recall_at_5,
       avg(coalesce(gain, 0) / list_sum(list_transform(range(1, least(n_relevant, 5) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg_at_5
FROM evaluated LEFT JOIN hits USING (user_id, month)
GROUP BY ALL
"""
