import pytest

from conftest import ODD, SMALL
from halyard.plans import experiments as ex


CASES = [
    (ex.experiment_metrics_build, ex.VARIANT_METRICS_SQL),
    (ex.assignment_conflicts, ex.ASSIGNMENT_CONFLICTS_SQL),
    (ex.experiment_significance, ex.EXPERIMENT_SIGNIFICANCE_SQL),
    (ex.required_sample_size, ex.REQUIRED_SAMPLE_SQL),
    (ex.experiment_run_status, ex.RUN_STATUS_SQL),
    (ex.ship_decision, ex.SHIP_DECISION_SQL),
    (ex.run_decision, ex.RUN_DECISION_SQL),
    (ex.latency_box_stats, ex.LATENCY_BOX_SQL),
    (ex.latency_density, ex.LATENCY_DENSITY_SQL),
    (ex.exp_events_ingest, ex.CLEAN_EVENTS_SQL),
]


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


def test_worked_example(spark):
    """Published control/treatment totals give the known lift, z and p."""
    rows = [("e1", "control", 4940, 4940, 391, 170067.0),
            ("e1", "treatment", 5060, 5060, 475, 225350.0)]
    m = spark.createDataFrame(rows, "experiment_id string, variant string, users long, "
                                    "impressions long, clicks long, latency_sum double")
    m = m.withColumns({"ctr": m.clicks / m.impressions,
                       "avg_latency_ms": m.latency_sum / m.impressions})
    s = ex.significance(m).first()
    assert s.abs_lift == pytest.approx(0.01472372, abs=1e-8)
    assert s.rel_lift == pytest.approx(0.18602347, abs=1e-7)
    assert s.z == pytest.approx(2.61738036, abs=1e-6)
    assert s.p_value == pytest.approx(0.00443038, abs=1e-7)
    assert s.ci_low == pytest.approx(0.00548254, abs=1e-7)
    assert s.ci_high == pytest.approx(0.02396490, abs=1e-7)
    r = ex.required_sample(m).first()
    assert r.n_fixed == 2525 and r.n_observed == 2503
    assert r.h_fixed == pytest.approx(0.06998800, abs=1e-7)
    d = ex.ship_decision_of(m).first()
    assert d.decision == "DO NOT SHIP" and d.reason == "latency"
    assert d.latency_ratio == pytest.approx(1.29364151, abs=1e-7)


def test_conflicts_case_insensitive(spark):
    # made-up events: one user in both variants, one with repeated assignments
    rows = [("1", "variant_assignment", "u1", "x", "Control "),
            ("2", "variant_assignment", "u1", "x", "treatment"),
            ("2", "variant_assignment", "u1", "x", "treatment"),
            ("3", "variant_assignment", "u2", "x", "control"),
            ("4", "variant_assignment", "u2", "x", "CONTROL")]
    df = spark.createDataFrame(rows, "event_id string, event_type string, user_id string, "
                                     "experiment_id string, variant string")
    out = ex.assignment_conflicts_of(df).collect()
    assert [(r.user_id, r.n_variants, r.assignments, r.variants) for r in out] == [
        ("u1", 2, 2, ["control", "treatment"])]


def test_repair_metrics(spark):
    # made-up hand-edited metrics rows, all text
    rows = [("e1", "control", " 100 ", "200", "20", "3000", "0", "0"),
            ("e1", "Treatment", "100", "200", "30", "n/a", "0.15", "12.5"),
            (None, "control", "5", "5", "1", "10", "0.2", "2")]
    df = spark.createDataFrame(rows, "experiment_id string, variant string, users string, "
                                     "impressions string, clicks string, latency_sum string, "
                                     "ctr string, avg_latency_ms string")
    out = {(r.experiment_id, r.variant): r for r in ex.repair_metrics_of(df).collect()}
    c = out[("e1", "control")]
    assert c.users == 100 and c.ctr == pytest.approx(0.1) and c.avg_latency_ms == 30.0
    t = out[("e1", "treatment")]
    assert t.latency_sum == 0.0 and t.ctr == 0.15 and t.run_id == 1 and c.run_id == 1
    assert c.status == "FINALIZED" and c.usable
    bad = out[(None, "control")]
    assert not bad.usable and bad.status is None
