"""Tables that are replaced part by part, on plain Parquet folders.

Parquet files cannot be changed in place, so every write goes to a folder of
its own, and a small numbered file then names the write that each part is
read from.  Readers open only these writes; a failed or unfinished write is
never seen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class VersionedTables:
    """One or more tables cut into the same parts by a column ``by``, which are replaced together.

    ``by`` is a date, string or whole number that is never null.
    """

    def __init__(self, spark: SparkSession, root: str, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def current(self) -> tuple[int, dict[str, str], dict[str, str]]:
        """Number of the last version, the write that each part is in, and the schema of each table."""
        folder = self._path(f"{self.root}/versions")
        files = folder.getFileSystem(self._settings)
        if not files.exists(folder):
            return 0, {}, {}
        last = max((f.getPath().getName() for f in files.listStatus(folder) if f.getPath().getName().endswith(".json")), default=None)
        if last is None:
            return 0, {}, {}
        return int(last.removesuffix(".json")), *json.loads(self.spark.read.text(f"{folder}/{last}", wholetext=True).first()[0])

    def _publish(self, number: int, *content: dict[str, str]) -> bool:
        """Make this the version of that number, unless another writer has taken the number."""
        folder = self._path(f"{self.root}/versions")
        files = folder.getFileSystem(self._settings)
        folder = files.makeQualified(folder)
        target, draft = self._path(folder, f"{number:012d}.json"), self._path(folder, f"{uuid.uuid4().hex}.draft")
        out = files.create(draft)
        out.write(json.dumps(content).encode())
        out.close()
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(folder.toUri(), self._settings).rename(draft, target, options)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            files.delete(draft, False)
            return False
        return True

    def replace(self, tables: dict[str, DataFrame], parts: Iterable) -> int:
        """Make these rows the whole content of the given parts; rows of other parts have no effect.

        Whoever commits last wins, part by part.  Returns the new version's number.
        """
        write = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.partitionBy(self.by).parquet(f"{self.root}/{name}/write={write}")
        changed, schemas = {str(part): write for part in parts}, {name: rows.schema.json() for name, rows in tables.items()}
        while True:
            number, writes, known = self.current()
            if self._publish(number + 1, writes | changed, known | schemas):
                return number + 1

    def read(self, name: str, schema: T.StructType | str | None = None, parts: Iterable | None = None) -> DataFrame:
        """Current rows of a table, of some parts or of all.

        Without a schema the table must have been written, if only without rows.
        """
        _, writes, schemas = self.current()
        schema = schema or T.StructType.fromJson(json.loads(schemas[name]))
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if parts is not None:
            writes = {part: writes[part] for part in map(str, parts) if part in writes}
        held: dict[str, list[str]] = {}
        for part, write in writes.items():
            held.setdefault(write, []).append(part)
        if not held:
            return self.spark.createDataFrame([], schema)
        of_part = {f.name: f.dataType for f in schema.fields}[self.by]
        stored = T.StructType([*[f for f in schema.fields if f.name != self.by], T.StructField(self.by, of_part), T.StructField("write", T.StringType())])
        rows = (self.spark.read.schema(stored).option("basePath", f"{self.root}/{name}")
                .parquet(*[f"{self.root}/{name}/write={write}" for write in held]))
        wanted = reduce(or_, [(F.col("write") == write) & F.col(self.by).isin([F.lit(p).cast(of_part) for p in ps]) for write, ps in held.items()])
        return rows.where(wanted).select(*schema.fieldNames())


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Replace whole tables that are small enough not to be cut into parts, all in one commit."""
    VersionedTables(spark, root, "part").replace({name: rows.withColumn("part", F.lit("all")) for name, rows in tables.items()}, ["all"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table written by :func:`replace_tables`."""
    return VersionedTables(spark, root, "part").read(name).drop("part")
