"""The command line runs a job over a folder of tables."""

from conftest import data_root
from tickboard.__main__ import jobs, main


def test_list_and_run(spark, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "latest_prices" in listed and "ingest_snapshots" in listed
    assert set(listed) == set(jobs())
    out = str(tmp_path / "latest")
    main(["run", "latest_prices", data_root("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == jobs()["latest_prices"](spark, data_root("sf0.001")).count()
