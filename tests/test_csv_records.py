"""CSV files read in many splits, against Python's csv module. All rows are made up for these tests."""

from __future__ import annotations

import csv
import io
import os
import random
from sandflow.sources.files import filesystem_for, qualified


def test_paths_without_a_scheme_are_in_the_default_file_system(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert qualified(spark, f"{tmp_path}/a b+%20c") == f"file:{tmp_path}/a b+%20c"
    assert filesystem_for(f"file:{tmp_path}/a b")[1] == f"{tmp_path}/a b"
    try:
        conf.set("fs.defaultFS", "viewfs://shared/")
        conf.set("fs.viewfs.mounttable.shared.link./data", f"file://{tmp_path}")
        assert qualified(spark, "/data/x") == "viewfs://shared/data/x"
    finally:
        conf.set("fs.defaultFS", before)
