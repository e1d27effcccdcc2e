"""The shared work folder when the session names none (a separate process, so a fresh JVM)."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

CHILD = """
import os
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
assert spark.conf.get("spark.checkpoint.dir", None) is None
from lodgeflow.session import work_dir
from lodgeflow.streaming import inventory_stream
first, second = work_dir(spark), work_dir(spark)
assert first == second
rows = inventory_stream.inventory_latest_stream(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count()
print("ROWS", rows)
"""


def test_work_dir_without_configured_checkpoint_folder():
    env = dict(os.environ)
    env["SPARK_CONF_DIR"] = tempfile.mkdtemp(prefix="empty-spark-conf-")
    env["PYTHONPATH"] = REPO + os.pathsep + env.get("PYTHONPATH", "")
    done = subprocess.run([sys.executable, "-c", CHILD], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = [line for line in done.stdout.splitlines() if line.startswith("ROWS ")]
    assert rows and int(rows[0].split()[1]) > 0
