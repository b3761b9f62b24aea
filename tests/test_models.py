from pyspark.sql import functions as F

from inspectlake.operators.extracts import latest_inspected
from inspectlake.plans import models as m
from inspectlake.sources.tables import read_citations


def test_closure_risk_model(spark, sf_dir):
    citations = read_citations(spark, sf_dir)
    scores, auc = m.closure_risk_model(citations)
    assert auc >= 0.6
    rows = scores.collect()
    camis = {r.camis for r in rows}
    assert len(camis) == len(rows)
    assert camis == {r.camis for r in latest_inspected(citations).select("camis").distinct().collect()}
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_score_forecast_beats_repeating_last_score(spark, sf_dir):
    forecast, rmse, baseline = m.score_forecast(read_citations(spark, sf_dir))
    assert rmse < baseline
    assert forecast.where(F.col("forecast_score") < 0).count() == 0
    assert forecast.select("camis").distinct().count() == forecast.count()
