"""Small completion markers and input fingerprints on any Hadoop filesystem.

A marker is a JSON file that appears whole, once what it stands for is complete.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` unless that exists; the folder takes its name only once it is complete."""
    spark = df.sparkSession
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        draft = hpath.getParent().suffix(f"/_{uuid.uuid4().hex}")  # readers skip names that start like this
        df.write.parquet(draft.toString())
        fs.rename(draft, hpath)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Create a marker file; it takes its name only once it is written."""
    fs, hpath = _fs(spark, path)
    draft = hpath.suffix(".draft")
    out = fs.create(draft, True)
    try:
        out.write(json.dumps(content).encode("utf-8"))
    finally:
        out.close()
    fs.rename(draft, hpath)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The marker's content, or None when there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text) if text else None


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of every file below ``path``: relative name, length and modification time."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return "missing"
    files = fs.listFiles(hpath, True)
    entries = []
    root = fs.makeQualified(hpath).toString()
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()[len(root):]
        entries.append(f"{name}|{st.getLen()}|{st.getModificationTime()}")
    return digest(*sorted(entries))


def digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()
