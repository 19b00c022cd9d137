"""Where intermediate and published tables go when no folder is given."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from autovalue.sources.workspace import work_root


def session(master, **settings):
    """A stand-in for a session with only these settings and no checkpoint folder installed."""
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key.replace(".", "_"), default))
    context = SimpleNamespace(
        master=master, getConf=lambda: conf, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_a_local_session_may_use_the_warehouse():
    assert work_root(session("local[4]", spark_sql_warehouse_dir="/w/")) == "/w/autovalue"


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(session("spark://host:7077", spark_sql_warehouse_dir="/w"))
    assert work_root(session("spark://host:7077", spark_checkpoint_dir="/shared/")) == "/shared/autovalue"
    assert work_root(session("spark://host:7077", autovalue_work_dir="/own/")) == "/own"


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from autovalue.sources.workspace import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("autovalue.work.dir", sys.argv[1]).getOrCreate()
print(stored(spark.range(7)).count())
"""


def test_intermediate_tables_go_with_the_application(scratch):
    other = os.path.join(scratch, "kept", "other")
    os.makedirs(other)
    done = subprocess.run([sys.executable, "-c", APPLICATION, scratch], env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)},
                          capture_output=True, text=True, timeout=120)
    assert done.stdout.split()[-1:] == ["7"]
    assert os.listdir(os.path.join(scratch, "kept")) == ["other"]
