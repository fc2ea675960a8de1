"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from shopflow.session import fresh_dir, work_root


def test_work_root_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/")
    first, second = fresh_dir(spark, "t-x"), fresh_dir(spark, "t-x")
    assert first != second and first.startswith(configured.rstrip("/"))


def test_private_folder_when_nothing_is_configured(tmp_path):
    """A fresh local session with no checkpoint setting gets a private work folder.

    The session runs in its own process with an empty Spark configuration folder, so
    no defaults file supplies a checkpoint folder.
    """
    import os
    import subprocess
    import sys
    code = (
        "from pyspark.sql import SparkSession\n"
        "from shopflow.session import work_root\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".getOrCreate()\n"
        "assert not s.conf.get('spark.checkpoint.dir', None)\n"
        "root = work_root(s)\n"
        "assert root and s.sparkContext.getCheckpointDir().rstrip('/') == root, root\n"
        "print('ok')\n")
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True,
                          timeout=300, env=env, cwd=os.path.dirname(os.path.dirname(__file__)))
    assert done.stdout.strip().endswith("ok"), done.stderr[-2000:]
