"""Data-quality checks of landed interactions and products.

All checks of one dataset run in a single aggregation pass. Landed text is
judged as the file format would read it: in CSV data a cell is missing when it
is NULL or one of the CSV missing tokens, in JSON data only when it is NULL.
``row_seq`` (our file-order column) is left out of every check.

A required column that is absent makes every row invalid for the checks that
need it, but raises only ``missing_columns`` -- except an absent rating, which
also raises ``rating_range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, DoubleType, StringType

from sparkrec.functions.values import event_time_from, is_missing_text, number_from, parse_event_time, valid_rating
from sparkrec.schemas import INTERACTION_COLUMNS, ORDER_COLUMN, PRODUCT_COLUMNS
from sparkrec.storage import write_and_reload

INTERACTION_ISSUES = [
    "missing_columns", "missing_values", "duplicate_rows", "rating_range",
    "missing_user_id", "missing_product_id", "invalid_timestamp",
]
PRODUCT_ISSUES = [
    "missing_columns", "missing_values", "duplicate_rows",
    "missing_product_id", "missing_category", "invalid_price", "invalid_popularity",
]


class DataQualityError(ValueError):
    """Raised by the quality gate when a dataset has an issue."""


def _checked_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDER_COLUMN]


def _missing(df: DataFrame, name: str, csv: bool) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if csv and isinstance(dtype, StringType):
        return is_missing_text(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _normalized(df: DataFrame, name: str, csv: bool) -> Column:
    """The cell as a duplicate check compares it: every missing form equals NULL."""
    return F.when(~_missing(df, name, csv), F.col(name))


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def _common_aggs(df: DataFrame, csv: bool, required: list[str]) -> tuple[list[Column], list[str]]:
    cols = _checked_columns(df)
    missing_cols = sorted(set(required) - set(cols))
    cell_missing = [F.when(_missing(df, c, csv), F.lit(1)).otherwise(F.lit(0)) for c in cols]
    per_row = sum(cell_missing[1:], cell_missing[0]) if cell_missing else F.lit(0)
    distinct_rows = F.count_distinct(F.struct(*[_normalized(df, c, csv).alias(c) for c in cols])) if cols else F.lit(0)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("missing_values"),
        (F.count(F.lit(1)) - distinct_rows).cast("bigint").alias("duplicate_rows"),
    ]
    return aggs, missing_cols


def _required_missing_rows(df: DataFrame, name: str, csv: bool) -> Column:
    if name in df.columns:
        return _count_if(_missing(df, name, csv)).alias(f"missing_{name}_rows")
    # Without the column, every row lacks it.
    return F.count(F.lit(1)).alias(f"missing_{name}_rows")


def _issue_array(flags: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in flags]))


def _metadata(df: DataFrame, dataset: str, missing_cols: list[str]) -> list[Column]:
    return [
        F.lit(dataset).alias("dataset"),
        F.array(*[F.lit(c) for c in _checked_columns(df)]).cast("array<string>").alias("columns"),
        F.array(*[F.lit(c) for c in missing_cols]).cast("array<string>").alias("missing_columns"),
    ]


def interaction_metrics(df: DataFrame, csv: bool = True, by: list[str] | None = None) -> DataFrame:
    """Every interaction check in one pass; one row (or one per ``by`` group) of counts."""
    aggs, missing_cols = _common_aggs(df.drop(*(by or [])), csv, INTERACTION_COLUMNS)
    if "rating" in df.columns:
        rating = number_from(df.schema["rating"].dataType, "rating")
        aggs.append(_count_if(~valid_rating(rating)).alias("invalid_rating_values"))
    else:
        aggs.append(F.count(F.lit(1)).alias("invalid_rating_values"))
    if "event_timestamp" in df.columns:
        dtype = df.schema["event_timestamp"].dataType
        ts = parse_event_time(F.col("event_timestamp")) if isinstance(dtype, StringType) else F.col("event_timestamp")
        aggs.append(_count_if(ts.isNull()).alias("invalid_timestamps"))
    else:
        aggs.append(F.count(F.lit(1)).alias("invalid_timestamps"))
    aggs += [_required_missing_rows(df, "user_id", csv), _required_missing_rows(df, "product_id", csv)]
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(*aggs)
    has = set(df.columns)
    rating_ok = (F.col("invalid_rating_values") == 0) & F.lit("rating" in has)
    issues = _issue_array([
        ("missing_columns", F.lit(bool(missing_cols))),
        ("missing_values", F.col("missing_values") > 0),
        ("duplicate_rows", F.col("duplicate_rows") > 0),
        ("rating_range", ~rating_ok),
        ("missing_user_id", F.coalesce(F.col("missing_user_id_rows") > 0, F.lit(False))),
        ("missing_product_id", F.coalesce(F.col("missing_product_id_rows") > 0, F.lit(False))),
        ("invalid_timestamp", F.lit("event_timestamp" in has) & (F.col("invalid_timestamps") > 0)),
    ])
    return out.select(
        *(by or []), *_metadata(df.drop(*(by or [])), "interactions", missing_cols),
        "rows", "missing_values", "duplicate_rows", "invalid_rating_values", "invalid_timestamps",
        rating_ok.alias("rating_range_ok"), "missing_user_id_rows", "missing_product_id_rows",
        issues.alias("issues"),
    )


def product_metrics(df: DataFrame, csv: bool = False, by: list[str] | None = None) -> DataFrame:
    """Every product check in one pass; one row (or one per ``by`` group) of counts."""
    aggs, missing_cols = _common_aggs(df.drop(*(by or [])), csv, PRODUCT_COLUMNS)
    if "price" in df.columns:
        price = number_from(df.schema["price"].dataType, "price")
        aggs.append(_count_if(price.isNull() | (price <= 0)).alias("invalid_price_values"))
    else:
        aggs.append(F.count(F.lit(1)).alias("invalid_price_values"))
    if "popularity_score" in df.columns:
        pop = number_from(df.schema["popularity_score"].dataType, "popularity_score")
        aggs.append(_count_if(~F.coalesce(pop.between(0, 5), F.lit(False))).alias("invalid_popularity_values"))
    else:
        aggs.append(F.count(F.lit(1)).alias("invalid_popularity_values"))
    aggs += [_required_missing_rows(df, "product_id", csv), _required_missing_rows(df, "category", csv)]
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(*aggs)
    has = set(df.columns)
    issues = _issue_array([
        ("missing_columns", F.lit(bool(missing_cols))),
        ("missing_values", F.col("missing_values") > 0),
        ("duplicate_rows", F.col("duplicate_rows") > 0),
        ("missing_product_id", F.coalesce(F.col("missing_product_id_rows") > 0, F.lit(False))),
        ("missing_category", F.coalesce(F.col("missing_category_rows") > 0, F.lit(False))),
        ("invalid_price", F.lit("price" in has) & (F.col("invalid_price_values") > 0)),
        ("invalid_popularity", F.lit("popularity_score" in has) & (F.col("invalid_popularity_values") > 0)),
    ])
    return out.select(
        *(by or []), *_metadata(df.drop(*(by or [])), "products", missing_cols),
        "rows", "missing_values", "duplicate_rows", "invalid_price_values", "invalid_popularity_values",
        "missing_product_id_rows", "missing_category_rows", issues.alias("issues"),
    )


def validate_interactions(df: DataFrame, csv: bool = True) -> DataFrame:
    return interaction_metrics(df, csv).select(
        "dataset", "rows", "columns", "missing_values", "duplicate_rows", "invalid_rating_values",
        "invalid_timestamps", "rating_range_ok", "issues",
    )


def validate_products(df: DataFrame, csv: bool = False) -> DataFrame:
    return product_metrics(df, csv).select(
        "dataset", "rows", "columns", "missing_values", "duplicate_rows", "invalid_price_values",
        "invalid_popularity_values", "issues",
    )


def _judge_rows(df: DataFrame, row_id: str, csv: bool, checks: list[tuple[str, Column]]) -> DataFrame:
    columns = [c for c in _checked_columns(df) if c != row_id]
    # The first of equal rows is found by counting, so very many copies don't meet in one task.
    firsts = df.groupBy(*[_normalized(df, c, csv).alias(c) for c in columns]).agg(F.min(row_id).alias(row_id))
    any_missing = F.exists(F.array(*[_missing(df, c, csv) for c in columns]), lambda missing: missing)
    issues = _issue_array([("missing_values", any_missing), ("duplicate_rows", F.col("_first").isNull()), *checks])
    return df.join(firsts.select(row_id, F.lit(True).alias("_first")), row_id, "left").withColumn("issues", issues).drop("_first")


def judge_interactions(df: DataFrame, row_id: str = ORDER_COLUMN, csv: bool = True) -> DataFrame:
    """Each interaction with ``issues``, the codes of the checks that it fails itself.

    Of equal rows, the one with the least ``row_id`` (unique) doesn't count as a duplicate.
    """
    return _judge_rows(df, row_id, csv, [
        ("rating_range", ~valid_rating(number_from(df.schema["rating"].dataType, "rating"))),
        ("missing_user_id", _missing(df, "user_id", csv)),
        ("missing_product_id", _missing(df, "product_id", csv)),
        ("invalid_timestamp", event_time_from(df.schema["event_timestamp"].dataType, "event_timestamp").isNull()),
    ])


def judge_products(df: DataFrame, row_id: str, csv: bool = False) -> DataFrame:
    """Each product with its ``issues``, like :func:`judge_interactions`."""
    price = number_from(df.schema["price"].dataType, "price")
    popularity = number_from(df.schema["popularity_score"].dataType, "popularity_score")
    return _judge_rows(df, row_id, csv, [
        ("missing_product_id", _missing(df, "product_id", csv)),
        ("missing_category", _missing(df, "category", csv)),
        ("invalid_price", price.isNull() | (price <= 0)),
        ("invalid_popularity", ~F.coalesce(popularity.between(0, 5), F.lit(False))),
    ])


def quality_report(*validations: DataFrame) -> DataFrame:
    """One row per dataset with the summary fields repeated on every row."""
    rows = None
    for v in validations:
        part = v.select("dataset", "rows", "missing_values", "duplicate_rows",
                        F.size("issues").alias("issue_count"), "issues")
        rows = part if rows is None else rows.unionByName(part)
    everything = Window.partitionBy()
    return rows.select(
        "*",
        F.lit(len(validations)).alias("datasets_checked"),
        F.bool_and(F.col("issue_count") == 0).over(everything).alias("passed"),
    )


def quality_gate(interactions: DataFrame, products: DataFrame, report_path: str, gate: bool = True) -> DataFrame:
    """Save the quality report, then fail if any dataset has an issue.

    The report is written before the decision, so a failed run still leaves
    it behind. With ``gate=False`` the issues are reported but do not fail.
    """
    report = quality_report(validate_interactions(interactions, csv=True), validate_products(products, csv=False))
    stored = write_and_reload(report.coalesce(1), report_path)
    summary = stored.select("dataset", "issues", "passed").collect()  # one row per dataset
    if gate and summary and not summary[0].passed:
        codes = [f"{r.dataset}: {', '.join(r.issues)}" for r in summary if r.issues]
        raise DataQualityError("data validation failed -- " + "; ".join(codes))
    return stored.select("dataset", "rows", "missing_values", "duplicate_rows", "issue_count", "issues", "passed")


def repeated_catalog_ids(products: DataFrame) -> DataFrame:
    """Product ids on more than one catalog row: how many rows, and how many different ones. Null ids match nothing."""
    rows = products.filter(F.col("product_id").isNotNull()).groupBy("product_id")
    counts = rows.agg(F.count(F.lit(1)).alias("catalog_rows"), F.count_distinct(F.struct(*products.columns)).alias("distinct_rows"))
    return counts.filter("catalog_rows > 1")


def catalog_key_check(products: DataFrame, interactions: DataFrame) -> DataFrame:
    """Repeated catalog ids with the complete interactions they match and the surplus rows that joining would add."""
    matched = interactions.groupBy("product_id").agg(F.count(F.lit(1)).alias("interactions"))
    found = repeated_catalog_ids(products).join(matched, "product_id", "left").fillna(0, ["interactions"])
    return found.withColumn("surplus_rows", F.col("interactions") * (F.col("catalog_rows") - 1))


def require_unique_catalog_key(products: DataFrame) -> None:
    """Fail if a catalog id repeats, since joining would multiply interactions."""
    repeated = repeated_catalog_ids(products).agg(F.count(F.lit(1)), F.min("product_id")).first()
    if repeated[0]:
        raise DataQualityError(f"the catalog repeats {repeated[0]} product ids, such as {repeated[1]}")
