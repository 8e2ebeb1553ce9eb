import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    return subprocess.run(
        [sys.executable, "-m", "meterwise", *args], cwd=REPO, capture_output=True, text=True, timeout=600
    )


def test_list_shows_jobs_with_descriptions():
    out = _run("list")
    assert out.returncode == 0
    lines = dict(line.split(None, 1) for line in out.stdout.strip().splitlines())
    assert "area_usage" in lines and "run_billing" in lines
    assert all(desc.strip() for desc in lines.values())


def test_run_writes_result_and_refuses_existing_folder(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "zones")
    tables = os.path.join(data_root, "sf0.001")
    first = _run("run", "top_zones", "--tables", tables, "--out", out, "--format", "csv")
    assert first.returncode == 0, first.stderr[-2000:]
    assert any(f.endswith(".csv") for f in os.listdir(out))
    again = _run("run", "top_zones", "--tables", tables, "--out", out)
    assert again.returncode != 0
