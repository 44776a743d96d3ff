"""The command line runs a job end to end in its own Spark application."""

from __future__ import annotations

import os
import subprocess
import sys


def test_revenue_report_command(data_root, tmp_root, spark):
    out = os.path.join(tmp_root, "cli_report")
    sf = os.path.join(data_root, "sf0.001")
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])}
    result = subprocess.run(
        [sys.executable, "-m", "triplake.cli", "revenue-report",
         "--input_yellow", f"{sf}/yellow_trips.parquet", "--input_green", f"{sf}/green_trips.parquet", "--output", out],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "'yellow'" in result.stdout and os.path.exists(os.path.join(out, "_SUCCESS"))
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(out).count() > 0
