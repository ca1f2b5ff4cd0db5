import runpy
import sys


def test_job_runs_from_command_line(spark, corpus, tmp_path, monkeypatch):
    options = [
        "--allow",
        "com/",
        "--block",
        "net/",
        "--save",
        str(tmp_path),
        "--show",
        "0",
    ]
    monkeypatch.setattr(
        sys, "argv", ["gradewell.llm", "url_verdicts", corpus.folder, *options]
    )
    runpy.run_module("gradewell.llm")
    verdicts_df = (
        spark.read.parquet(str(tmp_path / "url_verdicts.parquet"))
        .select("rule", "verdict")
        .distinct()
    )
    assert dict(verdicts_df.collect()) == {
        "com/": "allow",
        "net/": "block",
        None: "allow",
    }
