"""The whole model job on made-up users: every published table follows from the scored ones."""

import math

import pytest

from tests.fixtures import telemetry_frame
from usagelens.config import AnalysisConfig
from usagelens.plans import model

SIGNUP = "2025-01-01 00:00:00"


def _events():
    """Of 300 users, the even ones run a block in their first week; of these, four in five return."""
    events = []
    for i in range(300):
        events.append((f"u{i}", "2025-01-02 00:00:00", "sign_in" if i % 2 else "run_block"))
        if i % 2 == 0 and i % 10:
            events.append((f"u{i}", "2025-01-20 00:00:00", "sign_in"))
    return [(f"{i:05}", person, SIGNUP, at, event, None, None, None, None) for i, (person, at, event) in enumerate(events)]


def test_published_tables_agree(spark, tmp_path, monkeypatch):
    telemetry_frame(spark, _events()).write.parquet(str(tmp_path / "data" / "telemetry.parquet"))
    out = str(tmp_path / "training")
    monkeypatch.setattr(model, "run_dir", lambda spark, job: str(tmp_path / job))
    cfg = AnalysisConfig(folds=2, c_grid=(0.01, 0.1))
    result = {r["model"]: r for r in model.train_return_model(spark, str(tmp_path / "data"), cfg).collect()}
    assert set(result) == {"l1", "l2"}

    names = model.read_vocabulary(spark, out)["feature_order"]
    users = {r["person_id"]: r for r in spark.read.parquet(f"{out}/prepared").collect()}
    held_out = {p for p, r in users.items() if r["split"] == "test"}
    returned = {f"u{i}" for i in range(0, 300, 2) if i % 10}
    assert len(users) == 300 and len(held_out) == 60 and {p for p, r in users.items() if r["label"]} == returned
    search = spark.read.parquet(f"{out}/search").collect()
    assert len(search) == 4

    for name, row in result.items():
        tried = [r for r in search if r["penalty"] == name]
        assert row["c"] == min(tried, key=lambda r: (-r["mean_auc"], r["c"]))["c"]

        # The saved coefficients give the saved probabilities of exactly the held-out users.
        coefs = {r["feature"]: r["coef"] for r in spark.read.parquet(f"{out}/models/{name}").collect()}
        assert coefs["evt_run_block"] > 0
        scored = spark.read.parquet(f"{out}/scored/{name}").collect()
        assert {r["person_id"] for r in scored} == held_out
        for r in scored:
            margin = coefs["intercept"] + sum(coefs[n] * x for n, x in zip(names, users[r["person_id"]]["scaled"], strict=True))
            assert r["probability"] == pytest.approx(1 / (1 + math.exp(-margin)))
            # Running a block is all there is to learn.
            assert r["prediction"] == (int(r["person_id"][1:]) % 2 == 0)

        good, bad = ([r["probability"] for r in scored if r["label"] == y] for y in (1, 0))
        wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
        assert row["test_auc"] == pytest.approx(wins / len(good) / len(bad))
        assert row["meets_target"]

        cells = spark.read.json(f"{out}/confusion/{name}").first()
        false_alarms = sum(r["prediction"] == 1 and r["label"] == 0 for r in scored)
        assert (cells["tp"], cells["fn"], cells["fp"], cells["tn"]) == (len(good), 0, false_alarms, len(bad) - false_alarms)
        report = {r["class"]: r for r in spark.read.json(f"{out}/report/{name}").collect()}
        assert report["1"]["recall"] == 1 and report["1"]["precision"] == pytest.approx(len(good) / (len(good) + false_alarms))
        first = spark.read.parquet(f"{out}/coefficients/{name}").where("rank = 1").first()
        assert abs(first["coef"]) == max(abs(c) for f, c in coefs.items() if f != "intercept")

    assert [name for name, r in result.items() if r["is_best"]] == [max(("l1", "l2"), key=lambda n: (result[n]["test_auc"], n == "l1"))]
