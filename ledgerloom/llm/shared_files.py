"""Array files that every task can map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def share_files(spark: SparkSession, save: Callable[[str], None]) -> str:
    """Send the files that `save(prefix)` writes to all executors; tasks find them below SparkFiles.get(name).

    Their names begin with the prefix. Each executor fetches them once, new ones too.
    """
    folder, name = tempfile.mkdtemp(prefix="shared-"), uuid.uuid4().hex
    save(f"{folder}/{name}")
    for file in sorted(os.listdir(folder)):
        spark.sparkContext.addFile(f"{folder}/{file}")
    return name
