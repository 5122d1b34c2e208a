"""The daily pipeline runs every stage in order and stops at the first failure."""

import datetime as dt

from sparkrec.plans.pipeline import STAGES, run_pipeline

from tests.compare import data_dir

WHEN = dt.datetime(2026, 7, 17, 9, tzinfo=dt.timezone.utc)


def test_pipeline_without_gate_runs_every_stage(spark, tmp_path):
    report = run_pipeline(spark, data_dir("odd"), str(tmp_path / "run"), 1, WHEN, gate=False).orderBy("position").collect()
    assert [r.stage for r in report] == STAGES
    assert all(r.status == "ok" and r.rows > 0 for r in report)
    runs = spark.read.parquet(str(tmp_path / "run" / "train" / "model_runs" / "runs")).collect()
    assert len(runs) == 1 and runs[0].model == "NMF" and 0 <= runs[0].recall_at_5 <= 1
    assert abs(runs[0].precision_at_5 - runs[0].recall_at_5 / 5) < 1e-12


def test_pipeline_gate_stops_on_repeated_lines(spark, tmp_path):
    report = run_pipeline(spark, data_dir("odd"), str(tmp_path / "run"), 1, WHEN).orderBy("position").collect()
    assert [(r.stage, r.status) for r in report] == [
        ("ingest", "ok"), ("validate", "failed"), ("prepare", "skipped"), ("features", "skipped"),
        ("snapshot", "skipped"), ("train", "skipped"),
    ]
    assert (tmp_path / "run" / "quality_report").exists()
