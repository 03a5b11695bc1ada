"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no UPDATE, DELETE or MERGE, and overwriting a folder that the
same plan reads destroys it.  The jobs therefore never rewrite data in place:

* a table *version* is a list of Parquet folders;
* ``append`` writes one new folder and commits a version that adds it;
* ``replace`` writes new folders and commits a version made of them only;
* a commit is one small JSON file ``_commits/<seq>.json`` that names the
  folders of every table.  It is written under a temporary name and renamed,
  so it appears whole or not at all, and several tables switch together.

Data folders are written by Spark's output committer before the commit that
names them, so a job that dies half way (lost executors, a killed driver)
leaves the previous version intact and a rerun starts from it.  Commit numbers
are claimed by the rename, which fails if another writer took the number.
Readers see the latest commit.  The commit records also carry the job name
and its metrics (rows read, written, matched ...), which is the run log.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Appends fold the newest folders of a table into one when it has more than this many.
MOST_FOLDERS = 100
# Names the folder of each month where a table is written by months.
MONTH = "month_folder"


class CommitConflict(RuntimeError):
    """Another writer committed the same version number first."""


class SnapshotStore:
    """Tables under ``root``, each a list of Parquet folders per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        commits = self._Path(f"{self.root}/_commits")
        self._fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._commits = commits
        self._seq_hint: int | None = None

    # ------------------------------------------------------------------ commits
    def _list_seqs(self) -> list[int]:
        if not self._fs.exists(self._commits):
            return []
        seqs = []
        for status in self._fs.listStatus(self._commits):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                seqs.append(int(name[:-5]))
        return sorted(seqs)

    def _read_commit(self, seq: int) -> dict:
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{seq:08d}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _exists(self, seq: int) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.root}/_commits/{seq:08d}.json")))

    def _latest_seq(self) -> int:
        """Number of the latest commit (0 if none).

        Commit numbers are contiguous, so after one listing the store only
        probes the numbers after the last one it saw: a long-running stream
        with many commits does not list them all on every micro-batch.
        """
        if self._seq_hint is None:
            seqs = self._list_seqs()
            seq = seqs[-1] if seqs else 0
        else:
            seq = self._seq_hint
        while self._exists(seq + 1):
            seq += 1
        self._seq_hint = seq
        return seq

    def latest(self) -> dict:
        """The latest commit record (empty state when nothing is committed)."""
        seq = self._latest_seq()
        if seq == 0:
            return {"seq": 0, "tables": {}, "job": None, "metrics": {}}
        return self._read_commit(seq)

    def history(self) -> list[dict]:
        """All commit records, oldest first: the job and metrics of every run."""
        return [self._read_commit(s) for s in self._list_seqs()]

    def _change(self, change: Callable[[dict], dict], job: str | None, metrics: Mapping | None) -> int:
        """Commit ``change`` of the newest tables; after another writer's commit, apply it to that one.

        ``change`` returns all tables' entries, or raises :class:`CommitConflict` if it no longer holds.
        """
        while True:
            state = self.latest()
            tables = change(dict(state["tables"]))
            try:
                return self._commit(tables, job, metrics, state["seq"])
            except CommitConflict:
                if self.latest()["seq"] == state["seq"]:
                    raise

    def record(self, job: str, metrics: Mapping) -> int:
        """Add a run to the history that changed no table, such as a failed one."""
        return self._change(lambda tables: tables, job, metrics)

    def _commit(self, tables: dict, job: str | None, metrics: Mapping | None,
                base_seq: int) -> int:
        seq = base_seq + 1
        record = {"seq": seq, "tables": tables, "job": job, "metrics": dict(metrics or {})}
        data = json.dumps(record, ensure_ascii=False, sort_keys=True).encode("utf-8")
        self._fs.mkdirs(self._commits)
        tmp = self._Path(f"{self.root}/_commits/.{seq:08d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        final = self._Path(f"{self.root}/_commits/{seq:08d}.json")
        if not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise CommitConflict(f"version {seq} of {self.root} was committed by another writer")
        self._seq_hint = seq
        return seq

    # ------------------------------------------------------------------ tables
    def has(self, name: str) -> bool:
        return name in self.latest()["tables"]

    def folders(self, name: str) -> list[str]:
        """Parquet folders that make up the current version of ``name``."""
        return list(self.latest()["tables"][name]["paths"])

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self.latest()["tables"][name]["schema"]))

    def read(self, name: str) -> DataFrame:
        """The current version of ``name`` as one DataFrame."""
        entry = self.latest()["tables"].get(name)
        if entry is None:
            raise KeyError(f"table {name!r} is not in {self.root}")
        schema = StructType.fromJson(json.loads(entry["schema"]))
        if not entry["paths"]:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*entry["paths"])

    def read_folder(self, name: str, *folders: str) -> DataFrame:
        """Written folders of ``name``, e.g. the one that a single append added."""
        schema = self.schema(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def adopt(self, sources: Mapping[str, tuple[str | None, StructType]],
              job: str = "adopt") -> int:
        """Register existing Parquet datasets (or empty tables) without copying.

        ``sources`` maps a table name to ``(path or None, schema)``.  The
        datasets are only read from then on; later versions add or replace
        folders under ``root``.
        """
        state = self.latest()
        tables = dict(state["tables"])
        for name, (path, schema) in sources.items():
            tables[name] = {"paths": [path] if path else [], "schema": schema.json()}
        return self._commit(tables, job, {}, state["seq"])

    def _write(self, name: str, df: DataFrame, schema: StructType | None, by_month: str | None = None) -> str:
        """A new folder with the rows; with ``by_month`` one folder in it for each month of that column."""
        folder = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if by_month is None:
            df.write.mode("errorifexists").parquet(folder)
        else:
            month = F.substring(F.col(by_month).cast("string"), 1, 7)
            df.withColumn(MONTH, month).hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(folder)
        return folder

    def append(self, name: str, df: DataFrame, job: str | None = None,
               observe: Mapping[str, Column] | None = None,
               metrics: Mapping | None = None,
               progress: tuple[str, int] | None = None) -> tuple[str, dict]:
        """Add the rows of ``df`` to ``name``; earlier folders stay as they are.

        ``observe`` names aggregate columns computed while the rows are written
        (no second pass); their values are stored with the commit and returned.
        ``progress`` = (stream name, batch id) is recorded in the same commit,
        so a stream can tell a replayed micro-batch from a new one.  However
        many appends there are, a table has at most ``MOST_FOLDERS`` folders.
        """
        state = self.latest()
        entry = state["tables"].get(name)
        schema = StructType.fromJson(json.loads(entry["schema"])) if entry else df.schema
        observed, df = _observed(df, observe)
        folder = self._write(name, df, schema)
        values = {**(metrics or {}), **_values(observed)}
        self.append_folder(name, folder, schema, job, values, progress)
        return folder, values

    def append_folder(self, name: str, folder: str, schema: StructType, job: str | None = None,
                      metrics: Mapping | None = None, progress: tuple[str, int] | None = None) -> None:
        """Add a written folder to ``name``, as :meth:`append` does."""
        def add(tables: dict) -> dict:
            now = tables.get(name) or {}
            tables[name] = {**now, "paths": [*now.get("paths", []), folder], "schema": schema.json()}
            if progress is not None:
                tables[name]["streams"] = {**now.get("streams", {}), progress[0]: progress[1]}
            return tables

        self._change(add, job, metrics)
        self._fold(name)

    def _fold(self, name: str) -> None:
        """Write the newer half of a table's folders as one folder if there are too many."""
        paths = self.folders(name)
        if len(paths) <= MOST_FOLDERS:
            return
        older, newer = paths[:len(paths) // 2], paths[len(paths) // 2:]
        schema = self.schema(name)
        folder = self._write(name, self.spark.read.schema(schema).parquet(*newer), schema)
        try:
            self.publish({name: [*older, folder]}, "fold", tags={name: {"based_on": paths}})
        except CommitConflict:
            pass  # another writer came first, and the next append tries again

    def progress(self, name: str, stream: str) -> int:
        """Last micro-batch of ``stream`` committed to ``name`` (-1 if none)."""
        entry = self.latest()["tables"].get(name, {})
        return int(entry.get("streams", {}).get(stream, -1))

    def write_version(self, name: str, df: DataFrame,
                      observe: Mapping[str, Column] | None = None) -> tuple[str, dict]:
        """Write a candidate new version of ``name`` without publishing it.

        The folder can be read back (for a later step of the same run) and is
        published with :meth:`publish`; if the run stops first, it is never
        seen by readers.
        """
        entry = self.latest()["tables"].get(name)
        schema = StructType.fromJson(json.loads(entry["schema"])) if entry else df.schema
        observed, df = _observed(df, observe)
        folder = self._write(name, df, schema)
        return folder, _values(observed)

    def entry(self, name: str) -> dict:
        """The commit entry of ``name``: its folders, schema, stream progress and tags."""
        return dict(self.latest()["tables"][name])

    def publish(self, folders: Mapping[str, str | Sequence[str]], job: str | None = None,
                metrics: Mapping | None = None,
                schemas: Mapping[str, StructType] | None = None,
                progress: tuple[str, int] | None = None,
                tags: Mapping[str, Mapping] | None = None) -> int:
        """Make written folders the new versions of their tables, in one commit.

        A table's new version is one folder or a list of folders (for example
        untouched older folders plus one rewritten folder).  ``tags`` stores
        extra fields in a table's entry, such as which folder holds what.  A
        table's tag ``based_on`` lists the folders that its new version was made
        from.  If another writer changed the table since, nothing is published
        and :class:`CommitConflict` is raised, so that no rows are lost.
        """
        def switch(tables: dict) -> dict:
            for name, folder in folders.items():
                entry = tables.get(name) or {}
                extra = dict((tags or {}).get(name, {}))
                based_on = extra.pop("based_on", None)
                if based_on is not None and list(based_on) != entry.get("paths", []):
                    raise CommitConflict(f"table {name} of {self.root} changed while its new version was made")
                schema = (schemas or {}).get(name)
                paths = [folder] if isinstance(folder, str) else list(folder)
                tables[name] = {**entry, "paths": paths,
                                "schema": schema.json() if schema is not None else entry["schema"], **extra}
                if progress is not None:
                    tables[name]["streams"] = {**entry.get("streams", {}), progress[0]: progress[1]}
            return tables

        return self._change(switch, job, metrics)

    def write_months(self, name: str, df: DataFrame, column: str) -> list[str]:
        """Write rows of ``name`` without publishing them, one folder for each month of ``column``; returns the folders."""
        folder = self._write(name, df, self.schema(name), column)
        return sorted(f"{folder}/{f.getPath().getName()}" for f in self._fs.listStatus(self._Path(folder)) if f.isDirectory())

    def write_parts(self, name: str, df: DataFrame, part: str) -> tuple[str, dict[str, str]]:
        """Write rows of ``name`` without publishing them, one folder for each value of ``part``, which ``name`` has not.

        Returns the folder of all rows, which can be read with ``part``, and that of each value.
        """
        folder = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        rows = df.select(part, *[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema(name).fields])
        rows.repartition(part).write.partitionBy(part).parquet(folder)
        names = [f.getPath().getName() for f in self._fs.listStatus(self._Path(folder)) if f.isDirectory()]
        return folder, {n.split("=", 1)[1]: f"{folder}/{n}" for n in names}

    def write_range_version(self, name: str, fresh: DataFrame, column: str,
                            start) -> tuple[list[str], list[str], dict]:
        """Write a new version of ``name`` whose rows at or after ``start`` are ``fresh``.

        Rows before ``start`` or with a null ``column`` stay; every period at or
        after ``start`` is replaced, including periods ``fresh`` lacks.  Returns the
        version's folders, those among them that hold ``fresh``, and the tags for
        :meth:`publish`, so that several tables can switch together.

        Rows are written by months of ``column``, a date, a timestamp or a text that starts like one.
        Folders of months before the start's stay as they are, those of later ones go, and all
        others are filtered.  A run thus costs the recent months, not the history.
        """
        first = str(start)[:7]
        return self._write_over(name, fresh, column, F.col(column) < F.lit(start), lambda month: month < first,
                                lambda month: month > first)

    def write_months_version(self, name: str, fresh: DataFrame, column: str,
                             months: Sequence[str]) -> tuple[list[str], list[str], dict]:
        """As :meth:`write_range_version`, but the rows of the given ``months`` ('yyyy-MM') are ``fresh``."""
        stays = ~F.substring(F.col(column).cast("string"), 1, 7).isin(*months)
        return self._write_over(name, fresh, column, stays, lambda month: month not in months, lambda month: month in months)

    def _write_over(self, name: str, fresh: DataFrame, column: str, stays: Column, kept: Callable[[str], bool],
                    gone: Callable[[str], bool]) -> tuple[list[str], list[str], dict]:
        """A version of rows that ``stays`` and of ``fresh``: folders of months are ``kept``, ``gone`` or else filtered."""
        entry = self.latest()["tables"][name]
        months = {path: path.rsplit(f"{MONTH}=", 1)[1] if f"{MONTH}=" in path else None for path in entry["paths"]}
        undated = {path for path, month in months.items() if month and not month[:1].isdigit()}
        keep = [p for p in entry["paths"] if p in undated or (months[p] and kept(months[p]))]
        mixed = [p for p in entry["paths"] if p not in keep and not (months[p] and gone(months[p]))]
        written = self.write_months(name, fresh, column)
        rest = []
        if mixed:
            older = self.spark.read.schema(self.schema(name)).parquet(*mixed)
            rest = self.write_months(name, older.where(stays | F.col(column).isNull()), column)
        return keep + rest + written, written, {"based_on": entry["paths"]}

    def keep_rows(self, name: str, wanted: Column, job: str | None = None) -> int:
        """Publish ``name`` with only its ``wanted`` rows; returns how many went, which the commit records as ``removed``."""
        before = self.folders(name)
        removed = F.count_if(~F.coalesce(wanted, F.lit(False)))
        seen, rows = _observed(self.read(name), {"removed": removed})
        folder, _ = self.write_version(name, rows.where(wanted))
        values = _values(seen)
        self.publish({name: folder}, job, values, tags={name: {"based_on": before}})
        return values["removed"]

    def compact(self, name: str, files: int | None = None, job: str = "compact") -> str:
        """Rewrite the folders of ``name`` as one folder, as a new version.

        Appending jobs add one folder per run (streams one per micro-batch);
        compacting keeps the file listing of later reads short.  ``files``
        sets the number of output files (default: Spark's choice).
        """
        folders = self.folders(name)
        df = self.spark.read.schema(self.schema(name)).parquet(*folders) if folders else self.read(name)
        if files:
            df = df.repartition(files)
        return self.replace({name: df}, job=job, based_on={name: folders})["folders"][name]

    def replace(self, frames: Mapping[str, DataFrame], job: str | None = None,
                observe: Mapping[str, Mapping[str, Column]] | None = None,
                metrics: Mapping | None = None,
                based_on: Mapping[str, Sequence[str]] | None = None) -> dict:
        """Publish new versions of all tables in ``frames`` in one commit.

        ``based_on`` gives the folders that a table's frame was read from, see :meth:`publish`.

        Every table is written to a new folder first; the single commit then
        switches them together, so readers see all old or all new versions.
        """
        values = dict(metrics or {})
        written, schemas = {}, {}
        for name, df in frames.items():
            entry = self.latest()["tables"].get(name)
            schemas[name] = (StructType.fromJson(json.loads(entry["schema"])) if entry
                             else df.schema)
            written[name], observed = self.write_version(name, df, (observe or {}).get(name))
            values.update({f"{name}.{k}": v for k, v in observed.items()})
        self.publish(written, job, values, schemas,
                     tags={name: {"based_on": paths} for name, paths in (based_on or {}).items()})
        return {"folders": written, "metrics": values}


def _observed(df: DataFrame, observe: Mapping[str, Column] | None):
    if not observe:
        return None, df
    obs = Observation()
    return obs, df.observe(obs, *[col.alias(key) for key, col in observe.items()])


def _values(obs: Observation | None) -> dict:
    if obs is None:
        return {}
    return {k: (v if v is None or isinstance(v, (str, float)) else int(v))
            for k, v in obs.get.items()}
