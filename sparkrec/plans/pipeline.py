"""The daily batch pipeline: ingest, quality gate, prepare, features, snapshot, train.

Stages run in order inside one Spark application; a stage runs only when all
before it succeeded. Each stage reads what the previous one stored, so a
failed run can be inspected stage by stage.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import features as feat
from sparkrec.operators import prepare as prep
from sparkrec.operators import quality, versions
from sparkrec.sources import files, landing
from sparkrec.storage import literal_rows, read_in_file_order, read_table, write_and_reload

log = logging.getLogger(__name__)

STAGES = ["ingest", "validate", "prepare", "features", "snapshot", "train"]


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: int,
    ingested_at: datetime,
    gate: bool = True,
) -> DataFrame:
    """Run every stage and return one row per stage: status ``ok``, ``failed`` or ``skipped`` and its rows."""
    from sparkrec.plans import jobs, stages as stage_builders

    state: dict = {}
    report: list[tuple] = []

    def ingest() -> int:
        have_dump = all(
            _exists(spark, data_dir, t) for t in ("rating_events", "movie_items")
        )
        kwargs = (
            dict(rating_events=read_in_file_order(spark, data_dir, "rating_events"), movie_items=read_table(spark, data_dir, "movie_items"))
            if have_dump
            else dict(interactions=read_table(spark, data_dir, "interaction_log"), products=read_table(spark, data_dir, "product_catalog"))
        )
        snapshots = read_table(spark, data_dir, "api_snapshots") if _exists(spark, data_dir, "api_snapshots") else None
        landed = landing.ingest_batch(spark, f"{root}/landing", run_id, ingested_at, api_snapshots=snapshots, **kwargs)
        return int(landed.agg(F.sum("rows")).first()[0] or 0)

    def validate() -> int:
        manifest = spark.read.parquet(f"{root}/landing/_manifest")
        latest = {r.source: r.path for r in landing.latest_batch(manifest).collect()}  # one row per source
        state["interactions"] = files.read_interactions_csv(spark, latest[landing.INTERACTIONS_SOURCE])
        state["products"] = files.read_products_json(spark, latest[landing.PRODUCTS_SOURCE])
        report_rows = quality.quality_gate(state["interactions"], state["products"], f"{root}/quality_report", gate=gate)
        quality.require_unique_catalog_key(state["products"])
        return report_rows.count()

    def prepare() -> int:
        prepared = prep.prepare_interactions(state["interactions"], state["products"], f"{root}/stage")
        state["prepared"] = write_and_reload(prepared, f"{root}/prepared")
        return state["prepared"].count()

    def features() -> int:
        store = versions.FeatureStore(spark, f"{root}/store")
        state["store"] = store
        state["features"] = store.write_live(feat.feature_table(state["prepared"]))
        return state["features"].count()

    def snapshot() -> int:
        row = state["store"].save(state["features"], saved_at=ingested_at)
        return int(row.first().row_count)

    def train() -> int:
        data = stage_builders.train_data(state["features"], f"{root}/train")
        metrics, _, _ = jobs.train_model(spark, data, f"{root}/train", run_id=str(run_id))
        return int(metrics.first().train_rows)

    steps = dict(ingest=ingest, validate=validate, prepare=prepare, features=features, snapshot=snapshot, train=train)
    failed = False
    for position, name in enumerate(STAGES, start=1):
        if failed:
            report.append((name, position, "skipped", None))
            continue
        try:
            rows = steps[name]()
            report.append((name, position, "ok", rows))
        except Exception as exc:  # any stage failure stops the run; later stages are skipped
            report.append((name, position, "failed", None))
            log.exception("stage %s failed", name)
            error = literal_rows(spark, [(name, position, f"{type(exc).__name__}: {exc}")], "stage string, position int, error string")
            error.write.mode("append").parquet(f"{root}/stage_errors")
            failed = True
    return literal_rows(spark, report, "stage string, position int, status string, rows bigint")


def _exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    from sparkrec.storage import path_exists

    return path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
