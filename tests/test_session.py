import os
import subprocess
import sys

SCRIPT = """
from meterwise.session import build_session, scratch_dir
spark = build_session(master="local[1]")
assert scratch_dir(spark, "a").rpartition("/")[0] == scratch_dir(spark, "b").rpartition("/")[0]
spark.range(3).write.parquet(scratch_dir(spark, "table"))
"""


def test_fresh_local_session_has_a_scratch_folder(tmp_path):
    env = {name: value for name, value in os.environ.items() if not name.startswith(("SPARK_", "PYSPARK_SUBMIT"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
