"""Test data sources, sinks and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from retrolens.sources.files import read_dataset, read_ranking, write_csv, write_dataset
from retrolens.workspace import in_parallel, make_temp_path, get_shared_folder
from tests.support import assert_rows, measurement_row


def test_csv_write_overwrites_and_read_requires_label_column(spark, tmp_path):
    path = str(tmp_path / "dataset.csv")
    write_csv(spark.range(9).selectExpr("id AS label"), path)
    write_csv(
        spark.range(2).selectExpr("id AS `a.b, c`", "1 AS lab_x", "0 AS label"), path
    )
    assert_rows(read_dataset(spark, path, drop_prefixes=["lab"]), [(0, 0), (1, 0)])
    with pytest.raises(ValueError, match="no column 'outcome'"):
        read_dataset(spark, path, label="outcome")


@pytest.mark.parametrize("name", ["dataset.csv", "dataset.parquet"])
def test_label_declared_in_schema_must_exist_in_files(spark, tmp_path, name):
    path = str(tmp_path / name)
    with pytest.raises(FileNotFoundError, match="no dataset at"):
        read_dataset(spark, path)
    write_dataset(spark.range(2), path)
    with pytest.raises(ValueError, match="no column 'label'"):
        read_dataset(spark, path, "id bigint, label int")


@pytest.mark.parametrize(
    "text",
    ["rank,feature\n1,b\n2,\n3,nan\n4,a\n5,b\n", "name,score\r\nb,1\r\n ,2\r\na,3\r\n"],
)
def test_read_ranking_preserves_file_order(spark, tmp_path, text):
    Path(tmp_path, "ranking.csv").write_bytes(text.encode())
    assert read_ranking(spark, str(tmp_path / "ranking.csv")) == ["b", "a"]


def test_temp_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in make_temp_path(spark, "scratch")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_parallel_jobs_preserve_order_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "studies")
    try:
        results = in_parallel(
            lambda item: (item, sc.getLocalProperty("spark.scheduler.pool")), range(3)
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(item, "studies") for item in range(3)]
