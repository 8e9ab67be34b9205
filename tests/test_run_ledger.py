import datetime as dt

from halyard.plans import experiments as ex

DAY = dt.datetime(2024, 5, 1)


def test_guards_and_headline_runs(spark):
    # made-up runs: (id, experiment, day, users per arm, latencies, decision)
    rows = [("r1", "e1", 0, 3000, 3000, 100, 120, "SHIP"), ("r2", "e1", 1, 2524, 3000, 100, 300, "SHIP"),
            ("r3", "e2", 0, 2525, 2525, 100, 200, "SHIP"), ("r4", "e2", 1, 3000, 3000, 100, 150, "DO NOT SHIP"),
            ("r5", "e3", 0, 10, 10, 100, 100, "SHIP"), ("r6", "e4", 0, 3000, 3000, 1000, 1200, "SHIP"),
            ("r7", "e4", 0, 3000, 3000, 1000, 1200, "SHIP")]
    runs = spark.createDataFrame(
        [(i, DAY + dt.timedelta(days=d), e, {"users_control": float(uc), "users_treatment": float(ut),
                                             "latency_control": float(lc), "latency_treatment": float(lt)}, dec)
         for i, e, d, uc, ut, lc, lt, dec in rows],
        "run_id string, run_time timestamp_ntz, experiment_id string, metrics map<string,double>, decision string")
    guarded = ex.guard_runs(runs)
    assert {r.run_id: (r.final_decision, r.guard) for r in guarded.collect()} == {
        "r1": ("SHIP", None), "r2": ("PENDING (UNDERPOWERED)", "underpowered"),
        "r3": ("PENDING (LATENCY REGRESSION)", "latency"), "r4": ("DO NOT SHIP", None),
        "r5": ("PENDING (UNDERPOWERED)", "underpowered"), "r6": ("SHIP", None), "r7": ("SHIP", None)}
    # r6 was shipped and is not the headline of its experiment
    assert {r.run_id: r.headline for r in ex.alerts_of(guarded).collect()} == {
        "r1": True, "r2": False, "r3": False, "r4": True, "r5": True, "r7": True}


def test_ledger_only_grows(spark, tmp_path):
    arms = [("e1", "control", 4940, 4940, 391, 170067.0), ("e1", "treatment", 5060, 5060, 475, 225350.0)]
    m = spark.createDataFrame(arms, "experiment_id string, variant string, users long, impressions long, "
                                    "clicks long, latency_sum double")
    m = m.withColumns({"ctr": m.clicks / m.impressions, "avg_latency_ms": m.latency_sum / m.impressions})
    path = str(tmp_path / "ledger")
    ex.append_runs(ex.ledger_rows(m, run_time=DAY, run_token="a"), path)
    first = ex.search_runs(spark, path).collect()
    ex.append_runs(ex.ledger_rows(m, ratio=1.5, run_time=DAY + dt.timedelta(hours=1), run_token="b"), path)
    runs = ex.search_runs(spark, path, "e1").collect()
    assert [r.run_id for r in runs] == ["b-e1", "a-e1"] and runs[1:] == first
    assert [r.decision for r in runs] == ["SHIP", "DO NOT SHIP"] and runs[0].params["ratio"] == "1.5"
    assert runs[0].metrics["users_control"] == 4940 and round(runs[0].metrics["z"], 6) == 2.61738
    assert ex.search_runs(spark, path, "e2").count() == 0
