"""Writes that a stop left unfinished are neither read nor counted as done."""

from candlewick.sources.price_store import finished_folders, write_once
from tests.conftest import spark


def half_written(folder):
    folder.mkdir(parents=True)
    (folder / "part-00000.parquet").write_bytes(b"cut off")


def test_an_unfinished_attempt_is_written_again(spark, tmp_path):
    half_written(tmp_path / "plan" / "00")
    first = write_once(spark.range(5), str(tmp_path / "plan"))
    assert spark.read.parquet(first).count() == 5
    assert write_once(spark.range(9), str(tmp_path / "plan")) == first
    assert finished_folders(spark, f"{tmp_path}/plan/*") == [first]
