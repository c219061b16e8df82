"""The delay model on feature vectors too wide for a dense covariance matrix."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tarmac.operators import model as mdl


@pytest.fixture(scope="module")
def flights(spark):
    """Made-up flights to 4,500 destinations, some far more common than others."""
    return spark.range(0, 20_000, 1, 4).select(
        F.when(F.col("id") < 4_500, F.col("id")).otherwise(F.col("id") * F.col("id") % 97).cast("string").alias("Dest"),
        F.concat(F.lit("O"), F.col("id") % 7 * (F.col("id") % 5)).alias("Origin"),
        (F.col("id") * 37 % 1440).cast("int").alias("DepTime"), (F.col("id") * 13 % 61).cast("int").alias("DepDelay"),
        (F.col("id") % 23).cast("int").alias("TaxiOut"), (F.col("id") * 13 % 61 + F.col("id") % 5).cast("int").alias("ArrDelay"))


def test_components_equal_the_dense_ones(flights):
    few = flights.where("cast(Dest as int) < 300")
    models = []
    for dense_width in (1024, 0):
        spec = mdl.DelayModelSpec(categoricals=("Dest", "Origin"), components=6, dense_width=dense_width)
        fit = mdl.fit_encoders(few, spec)
        models.append(Pipeline(stages=mdl.feature_stages(spec, fit, few)).fit(few).stages[-1])
    dense, wide = models
    assert np.allclose(dense.explainedVariance.toArray(), wide.explainedVariance.toArray(), rtol=1e-4, atol=1e-12)
    alike = np.abs((dense.pc.toArray() * wide.pc.toArray()).sum(axis=0))
    assert np.allclose(alike[:3], 1, atol=1e-6)


def test_thousands_of_destinations_fit_save_and_score(flights, tmp_path):
    model = mdl.fit_delay_model(flights, mdl.DelayModelSpec(categoricals=("Dest", "Origin")))
    assert model.stages[-2].pc.numRows > 4_096 and model.stages[-2].pc.numCols == 75
    reloaded = mdl.load_model(mdl.save_model(model, str(tmp_path / "model")))
    error = mdl.score(reloaded, flights).agg(F.avg(F.abs(F.col("ArrDelay") - F.col("prediction")))).first()[0]
    assert error < 3


def test_a_product_is_summed_without_an_exchange(spark, flights):
    few = flights.where("cast(Dest as int) < 300")
    dense, wide = (mdl.DelayModelSpec(categoricals=("Dest", "Origin"), dense_width=width) for width in (1024, 0))
    fit = mdl.fit_encoders(few, dense)
    expected, moments = mdl.fit_moments(dense, fit, few), mdl.fit_moments(wide, fit, few)
    vectors = np.random.default_rng(1).standard_normal((fit.width + 1, 3))
    moments.times(vectors)
    context = spark.sparkContext
    context.setJobGroup("product", "a product after the first one")
    try:
        assert np.allclose(moments.times(vectors), expected.times(vectors))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        moments.release()
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup("product") for stage in status.getJobInfo(job).stageIds}
    run = [info.numCompletedTasks for info in map(status.getStageInfo, stages) if info and info.numCompletedTasks]
    assert run == [context.defaultParallelism]
