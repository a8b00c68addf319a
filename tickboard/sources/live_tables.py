"""Tables of one folder that change together.

Data files are written once and never changed. A change writes new files, then a
manifest that names the files of every table. The manifest appears under the next
number by one rename, so that readers and later runs find the old tables or all of
the new ones, wherever a writer stops. Files of a change that was never committed
are never read.

A table is a set of parts by name: one part for a table that is replaced whole, one
per UTC day for the price history. A log only grows: each change adds a part, and
parts are merged as they become many, so that neither their number nor the rows
written again grow with the log.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.sources.tables import DEALT_BY, write_dealt, write_price_table

WHOLE = "whole"


class ChangedMeanwhile(Exception):
    """Another run has committed a change since these tables were opened; none of this one counts."""


class LiveTables:
    """The tables under `root` as of the newest manifest, and changes to them until `commit`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        names = [p.getPath().getName() for p in self._list("manifest")]
        self.number = max((int(n[:-5]) for n in names if n[:-5].isdigit() and n.endswith(".json")), default=0)
        self.parts: dict[str, dict[str, str]] = {}
        self.logs: dict[str, list[list]] = {}
        if self.number:
            where, fs = self._at(self._manifest(self.number))
            stream = fs.open(where)
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            stream.close()
            self.parts, self.logs = (json.loads(text)[k] for k in ("parts", "logs"))

    def _at(self, name: str):
        sc = self.spark.sparkContext
        where = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return where, where.getFileSystem(sc._jsc.hadoopConfiguration())

    def _list(self, name: str) -> list:
        where, fs = self._at(name)
        return list(fs.listStatus(where)) if fs.exists(where) else []

    def _manifest(self, number: int) -> str:
        return f"manifest/{number:012d}.json"

    def _new(self, name: str) -> str:
        return f"data/{name}-{uuid.uuid4().hex}"

    def _read(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{p}" for p in paths))

    def read(self, name: str, schema, parts=None) -> DataFrame:
        """A table, or the given parts of it."""
        held = self.parts.get(name, {})
        return self._read([held[p] for p in (held if parts is None else parts) if p in held], schema)

    def read_log(self, name: str, schema) -> DataFrame:
        return self._read([path for path, _ in self.logs.get(name, [])], schema)

    def replace(self, name: str, rows: DataFrame) -> None:
        path = self._new(name)
        rows.write.parquet(f"{self.root}/{path}")
        self.parts[name] = {WHOLE: path}

    def replace_days(self, name: str, ticks: DataFrame, days: list[str] | None = None) -> None:
        """Put `ticks` in the place of the given days, or of all; a day without ticks goes.

        Ticks that are dealt out by day already are written as they lie."""
        path = self._new(name)
        write = write_dealt if set(DEALT_BY) <= set(ticks.columns) else write_price_table
        write(ticks, f"{self.root}/{path}")
        held = self.parts.get(name, {})
        kept = {} if days is None else {d: p for d, p in held.items() if d not in days}
        written = [p.getPath().getName() for p in self._list(path)]
        self.parts[name] = dict(sorted((kept | {w[4:]: f"{path}/{w}" for w in written if w.startswith("day=")}).items()))

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a log. Two parts made of equally many changes become one."""
        path = self._new(name)
        rows.write.parquet(f"{self.root}/{path}")
        log = self.logs.setdefault(name, [])
        log.append([path, 1])
        first = len(log) - 1
        while first and log[first - 1][1] == sum(n for _, n in log[first:]):
            first -= 1
        if first < len(log) - 1:
            merged = self._new(name)
            self._read([p for p, _ in log[first:]], rows.schema).hint("rebalance").write.parquet(f"{self.root}/{merged}")
            log[first:] = [[merged, sum(n for _, n in log[first:])]]

    def commit(self) -> None:
        """Make all changes since the tables were opened the current state, or none of them."""
        sc = self.spark.sparkContext
        draft, fs = self._at(f"manifest/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({"parts": self.parts, "logs": self.logs}).encode()))
        out.close()
        final, _ = self._at(self._manifest(self.number + 1))
        option = sc._jvm.org.apache.hadoop.fs.Options.Rename
        options = sc._gateway.new_array(option, 1)
        options[0] = option.NONE
        files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), sc._jsc.hadoopConfiguration())
        if fs.exists(final):
            raise ChangedMeanwhile(f"{final} exists")
        files.rename(draft, final, options)
        self.number += 1


def days_of(rows: DataFrame, time: str = "last_update") -> list[str]:
    """The UTC days that rows fall on, as names of parts."""
    return sorted(str(r[0]) for r in rows.select(F.to_date(time)).distinct().collect())
