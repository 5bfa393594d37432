from __future__ import annotations

from pathlib import Path

from sparkrecon.__main__ import main


def test_cli_writes_a_job_result(spark, small_root, tmp_path: Path):
    out = tmp_path / "out"
    assert main(["history_latest_keys", small_root, "--out", str(out), "--format", "csv"]) == 0
    text = "".join(p.read_text() for p in out.glob("*.csv"))
    assert text.splitlines()[0] == "last_run_date,last_run_month"
    assert "14050631,140506" in text
