"""Tables that are replaced part by part, and always whole for their readers.

A table is a folder with data of many writes and a list of commits. A commit names, for each
value of the split column, the folder that holds its rows now, with their number and a digest.
It is written last, under a name that can be taken once. So a write that stops half-way leaves the
table as it was, a part that did not change is not written again, and of two writers at once one fails.
Readers follow the newest commit. Folders that no commit names any more stay, for readers of older ones.
"""

from __future__ import annotations

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _files(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _newest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the newest commit; 0 and an empty one where there is no table yet."""
    system, folder = _files(spark, f"{path}/commits")
    names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
    numbers = [int(n) for n in names if n.isdigit()]
    if not numbers:
        return 0, {"parts": []}
    return max(numbers), json.loads("".join(r[0] for r in spark.read.text(f"{path}/commits/{max(numbers):012d}", wholetext=True).collect()))


def _commit(spark: SparkSession, path: str, number: int, content: dict) -> None:
    system, draft = _files(spark, f"{path}/commits/_draft-{uuid.uuid4().hex}")
    out = system.create(draft, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    target = _files(spark, f"{path}/commits/{number:012d}")[1]
    if system.exists(target) or not system.rename(draft, target):
        raise RuntimeError(f"{path} was changed by another writer")


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """The table as its newest commit has it."""
    number, content = _newest(spark, path)
    if not number:
        raise FileNotFoundError(f"no table at {path}")
    schema = StructType.fromJson(content["schema"])
    folders = [f"{path}/{p['folder']}" for p in content["parts"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_versioned(df: DataFrame, path: str, split_by: str) -> DataFrame:
    """Make the table equal to ``df``, repeats included, and write only the parts whose rows differ.

    ``split_by`` is a column with few distinct values; NULL is a part of its own. Returns a row per part, old or
    new: its value, ``rows_before``, ``rows_after`` and ``is_rewritten``. Without differences nothing is written.
    """
    spark = df.sparkSession
    number, content = _newest(spark, path)
    schema = json.loads(df.schema.json())
    before = {p["value"]: p for p in content["parts"]} if content.get("schema") in (None, schema) else {}
    old_rows = {p["value"]: p["rows"] for p in content["parts"]}
    # A hash skips NULLs, so it takes in which columns are NULL as well. Sums don't depend on the order of rows.
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = [*columns, *(c.isNull() for c in columns)]
    digests = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    value = F.col(f"`{split_by}`").cast("string")
    after = {v: {"value": v, "rows": n, "digest": f"{a} {b}"}
             for v, n, a, b in df.groupBy(value).agg(F.count(F.lit(1)), *digests).collect()}
    changed = {v for v, part in after.items() if v not in before or before[v]["digest"] != part["digest"] or before[v]["rows"] != part["rows"]}
    if changed:
        run = f"parts/{uuid.uuid4().hex}"
        places = {v: "null" if v is None else f"v{place}" for place, v in enumerate(sorted(changed, key=str))}
        named = spark.createDataFrame([(v, place) for v, place in places.items()], "split__value string, split__part string")
        df.join(F.broadcast(named), value.eqNullSafe(named["split__value"])).drop("split__value").write.partitionBy("split__part").parquet(f"{path}/{run}")
    for v, part in after.items():
        part["folder"] = f"{run}/split__part={places[v]}" if v in changed else before[v]["folder"]
    if changed or set(after) != set(old_rows) or not number:
        _commit(spark, path, number + 1, {"schema": schema, "parts": list(after.values())})
    report = [(v, old_rows.get(v, 0), after[v]["rows"] if v in after else 0, int(v in changed or v not in after)) for v in {**old_rows, **after}]
    return spark.createDataFrame(report, f"`{split_by}` string, rows_before long, rows_after long, is_rewritten int")
