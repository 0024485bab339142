"""The command line: listing reports and running one over a data folder."""

from __future__ import annotations

from tierflow.__main__ import main, report_names


def test_list_and_report(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "gold_category_rating" in capsys.readouterr().out.split()
    assert "silver_reviews" in report_names()
    out = str(tmp_path / "rating")
    assert main(["report", "gold_category_rating", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
