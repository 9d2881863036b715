"""Tests that pipelines saved stage by stage are compatible with MLlib's persistence format."""

from pyspark.ml import PipelineModel

from offerloom.models.encoder import FEATURES_COL, fit_encoder
from offerloom.models.stages import read_stages, save_stages
from tests.test_boosting import users


def test_saved_pipelines_are_interoperable_with_mllib(spark, tmp_path):
    df = users(spark, 20)
    offerloom_path = str(tmp_path / "own")
    mllib_path = str(tmp_path / "theirs")
    model = fit_encoder(df)
    save_stages(spark, model, offerloom_path)
    model.save(mllib_path)
    expected = model.transform(df).select(FEATURES_COL).collect()
    for loaded in (PipelineModel.load(offerloom_path), read_stages(spark, mllib_path)):
        assert [stage.uid for stage in loaded.stages] == [
            stage.uid for stage in model.stages
        ]
        assert loaded.transform(df).select(FEATURES_COL).collect() == expected
