"""End-to-end jobs and reports.

Every public function named after a job or report takes ``(spark, tables_dir)``
(plus optional parameters), reads the source tables from ``tables_dir`` with
their declared schemas and returns a DataFrame.  Jobs that write publish to a
:class:`~tallyhall.sources.store.SnapshotStore` in a fresh folder under the
session's shared checkpoint folder, seeded with the source tables they
update (registered in place, not copied), and return what they wrote, read
back from storage.

Expected-result SQL for a report sits beside its module, in ``<domain>_sql.py``, as a
constant named ``<REPORT>_SQL`` (DuckDB dialect, over views named like the
tables); :func:`expected_sql` looks it up.
"""

from __future__ import annotations

from collections.abc import Iterable
import importlib

from pyspark.sql import DataFrame, SparkSession

from tallyhall.session import new_run_folder
from tallyhall.sources.schemas import schema_of
from tallyhall.sources.store import SnapshotStore
from tallyhall.sources.tables import read_table, table_path


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables with their declared schemas."""
    return [read_table(spark, tables_dir, n) for n in names]


def open_store(spark: SparkSession, job: str, tables_dir: str | None,
               seeded: Iterable[str] = (), empty: Iterable[str] = (),
               root: str | None = None) -> SnapshotStore:
    """A store for one run: ``seeded`` tables registered from ``tables_dir``
    as their first version, ``empty`` tables created without rows."""
    store = SnapshotStore(spark, root or new_run_folder(spark, job))
    sources = {n: (table_path(tables_dir, n), schema_of(n)) for n in seeded}
    sources.update({n: (None, schema_of(n)) for n in empty})
    if sources:
        store.adopt(sources, job=f"{job}:seed")
    return store


_SQL_MODULES = ("tallyhall.plans.address_sql", "tallyhall.plans.benefits_sql",
                "tallyhall.plans.ledger_sql")


def _sql_constants() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod_name in _SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out


def expected_sql(name: str) -> str:
    """The expected-result SQL text of report ``name`` (DuckDB dialect)."""
    try:
        return _sql_constants()[name]
    except KeyError:
        raise KeyError(f"no expected-result SQL for {name!r}") from None


def available_expected_sql() -> list[str]:
    """Names of all reports that ship expected-result SQL."""
    return sorted(_sql_constants())
