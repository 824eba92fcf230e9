"""Every job with reference SQL returns exactly what the SQL returns.

The SQL (DuckDB dialect) lives beside each job's code and states the result
independently of the Spark plan. Both run over the same Parquet tables: the
smallest scale folder and the copy with nulls, repeated rows and repeated
keys.
"""

import pytest

from legwise import jobs
from legwise.oracles import ORACLE_SQL

from .compare import diff, duckdb_result

FOLDERS = ["sf0.001", "odd"]
# Identifier columns are 64-bit wherever a job returns them.
ID_COLUMNS = {"book_id", "scenario_id", "run_id", "trade_id", "file_id", "leg_seq", "ingest_seq"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    narrow = [f"{f.name}: {f.dataType.simpleString()}" for f in df.schema.fields
              if f.name in ID_COLUMNS and f.dataType.simpleString() != "bigint"]
    assert not narrow, narrow
    got = df.toPandas()
    want = duckdb_result(data_dir, ORACLE_SQL[name])
    problems = diff(got, want, rel=1e-6, abs_=1e-6)
    assert not problems, "\n".join(problems)


def test_every_reference_sql_names_a_job():
    assert all(callable(getattr(jobs, name, None)) for name in ORACLE_SQL)
