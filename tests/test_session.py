"""A local session without a configured shared folder makes one of its own."""

import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from retailscope.session import shared_dir, stable
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark._jsc.sc().conf().remove("spark.checkpoint.dir")
assert shared_dir(spark) == shared_dir(spark)
assert stable(spark.range(5)).count() == 5
"""


def test_local_session_without_a_shared_folder():
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, timeout=120)
