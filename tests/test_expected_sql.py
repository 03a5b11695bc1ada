"""Every report with expected-result SQL returns the same rows as DuckDB on the shared tables."""

import pytest

from tallyhall.operators.ledger import DuplicateMemberError
from tallyhall.plans import address, available_expected_sql, benefits, ledger, expected_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir

MODULES = (address, benefits, ledger)


def report(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available_expected_sql())
def test_matches_expected_sql(spark, name, folder):
    tables = data_dir(folder)
    fn = report(name)
    try:
        df = fn(spark, tables)
        got = rows_of_spark(df)
    except DuplicateMemberError:
        # The odd tables hold employees with two member records; the ledger
        # jobs must refuse to stamp segments then.
        assert folder == "odd"
        return
    cols, want = rows_of_duck(duck(tables), expected_sql(name))
    assert list(df.columns) == cols
    assert not diff(got, want), diff(got, want)
