"""Output tables that readers see change all at once.

Jobs write each run's tables into a new folder. A release is a small file that
names the folder of every table; it appears under its final name in one step,
and the last one by name counts. A job that stops at any point leaves the
release before it in force, with all of its tables whole. Old folders stay for
readers that still use them, until the storage's retention policy takes them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from launchbay.session import run_id
from launchbay.sources.sinks import hadoop_path


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Releases in ``folder``, oldest first; unfinished ones start with ``_``."""
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(name for found in fs.listStatus(path) if not (name := found.getPath().getName()).startswith(("_", ".")))


def current(spark: SparkSession, out_dir: str, kind: str = "releases") -> dict:
    """What the last release holds; nothing before the first one."""
    folder = f"{out_dir.rstrip('/')}/{kind}"
    names = _names(spark, folder)
    if not names:
        return {}
    return json.loads(spark.read.text(f"{folder}/{names[-1]}", wholetext=True).first()[0])


def publish(spark: SparkSession, out_dir: str, entries: Mapping, kind: str = "releases") -> None:
    """Make a release of the current one's entries, with ``entries`` in place
    of those of the same names. One job at a time may publish to a folder."""
    folder = f"{out_dir.rstrip('/')}/{kind}"
    names = _names(spark, folder)
    number = max(time.time_ns(), int(names[-1]) + 1 if names else 0)
    fs, draft = hadoop_path(spark, f"{folder}/_{run_id()}")
    stream = fs.create(draft)
    stream.write(json.dumps(current(spark, out_dir, kind) | dict(entries)).encode())
    stream.close()
    if not fs.rename(draft, hadoop_path(spark, f"{folder}/{number:020d}")[1]):
        raise OSError(f"could not publish a release in {folder}")


def new_folder(label: str) -> str:
    """A folder for one run's tables, below the output folder."""
    return f"runs/{label}-{time.time_ns():020d}-{run_id()}"


def table_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Where the current release's table lies."""
    folder = current(spark, out_dir).get(name)
    if folder is None:
        raise FileNotFoundError(f"no finished {name} below {out_dir}")
    return f"{out_dir.rstrip('/')}/{folder}/{name}"


def read(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(spark, out_dir, name))
