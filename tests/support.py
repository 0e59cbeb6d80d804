"""Helpers for building small test inputs and comparing results as multisets of rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelift.schema import SCHEMAS

# Synthetic strings that are often corrupted in a serialization round trip.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded  ",
    "NULL",
    "\\N",
    "\\\\n",
    "\\u001F",
    "ends with a backslash\\",
    'it\'s "quoted"',
    "tab\tline\nreturn\rboth\r\n",
    "".join(map(chr, range(1, 32))) + "\x7f/",
    "\u00e9 e\u0301 \u2028 \u0085 \U0001f600",
    "long " * 50_000,
]


def make_arrow_table(schema, rows):
    schema = to_arrow_schema(schema)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema, rows):
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows),
        path,
    )


def write_test_export(directory, tables):
    for table, rows in tables.items():
        write_rows(Path(directory) / f"{table}.parquet", table, rows)
    return str(directory)


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, ignoring order but keeping duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_file_contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(df):
    """Return all nodes of the optimized logical plan."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes


def get_scanned_files(df):
    """Return the input file paths of each scan in the optimized plan."""
    scans = [
        node for node in get_plan_nodes(df) if node.nodeName() == "LogicalRelation"
    ]
    return [
        [urlparse(file).path for file in scan.relation().inputFiles()] for scan in scans
    ]


def get_join_input_schemas(df, join_type):
    """Return the schemas, including nested fields, of both sides of each `join_type` join."""
    joins = [node for node in get_plan_nodes(df) if node.nodeName() == "Join"]
    matching_joins = [join for join in joins if join.joinType().toString() == join_type]
    sides = [side for join in matching_joins for side in (join.left(), join.right())]
    return [side.schema().catalogString() for side in sides]


def connect_duckdb(directory):
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_equals_sql(result: pa.Table, query, directory):
    """Assert that column names, types and rows match `query` run in DuckDB over `directory`."""
    with connect_duckdb(directory) as connection:
        actual = connection.from_arrow(result)
        expected = connection.sql(query)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


def run_cases(request, run_case):
    """Call `run_case` concurrently for a test module's selected cases and return a future per case.

    Jobs on small tables mostly wait for Spark's scheduler, so they parallelize well.
    """
    cases = {
        tuple(item.callspec.params[name] for name in ("job", "dataset"))
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, *case) for case in cases}
