import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelift import DataError, SchemaError, load_tables
from tablelift.operators.ids import assign_ids
from tablelift.operators.mutations import (
    delete,
    insert,
    update,
    update_from,
    update_matching,
)
from tablelift.operators.screening import map_values
from tests.support import to_multiset, make_df

SCHEMA = "k bigint, a string, b string"
keys = st.none() | st.integers(0, 3)
text_strategy = st.sampled_from([None, "", "x", "X", "x "])
tables = st.lists(st.tuples(keys, text_strategy, text_strategy), max_size=12)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(target=tables, other=tables, values=st.dictionaries(keys, text_strategy))
def test_chained_mutations_match_duckdb_dml(spark, target, other, values):
    df = make_df(spark, SCHEMA, target)
    other_df = make_df(spark, SCHEMA, other)
    df = update(df, {"a": F.col("b"), "b": F.col("a")}, F.col("a") != "x")
    df = update_matching(df, other_df, ["k", "a"], {"b": "matched"})
    df = update_from(df, make_df(spark, "k bigint, a string", values.items()), ["k"])
    df = insert(delete(df, F.col("b").isin("", "X")), other_df.select("b", "k"))

    with duckdb.connect() as conn:
        for name, rows in {"t": target, "o": other, "v": values.items()}.items():
            conn.execute(f"CREATE TABLE {name} ({SCHEMA})")
            for row in rows:
                conn.execute(f"INSERT INTO {name} VALUES (?, ?, ?)", (*row, None)[:3])
        conn.execute("""
            UPDATE t SET a = b, b = a WHERE a <> 'x';
            UPDATE t SET b = 'matched' WHERE EXISTS (FROM o WHERE o.k = t.k AND o.a = t.a);
            UPDATE t SET a = v.a FROM v WHERE v.k = t.k;
            DELETE FROM t WHERE b IN ('', 'X');
            INSERT INTO t (b, k) SELECT b, k FROM o;
            """)
        assert to_multiset(df) == to_multiset(conn.table("t").fetchall())


def test_mutations_preserve_column_order_and_types(spark):
    target_df = make_df(
        spark, "amount decimal(5,2), k int, note string", [(None, 1, "a")]
    )
    wider_types_df = make_df(spark, "k bigint, amount double", [(1, 2.5)])
    for result_df in (
        update(target_df, {"amount": 2.5, "note": 7}),
        update_from(target_df, wider_types_df, ["k"]),
        insert(target_df, wider_types_df),
    ):
        assert result_df.dtypes == target_df.dtypes
        assert result_df.filter("amount = 2.5").count() == 1


def test_mutations_reject_unknown_columns(spark):
    target_df = make_df(spark, SCHEMA, [])
    source_df = make_df(spark, "k bigint, colour string", [])
    for mutation in (
        lambda: update(target_df, {"colour": "red"}),
        lambda: update_from(target_df, source_df, ["k"]),
        lambda: insert(target_df, source_df),
    ):
        with pytest.raises(SchemaError, match="colour"):
            mutation()


def test_update_from_rejects_duplicate_source_keys(spark):
    source_df = make_df(
        spark, "k bigint, a string", [(7, "x"), (7, "x"), (None, "y"), (None, "z")]
    )
    with pytest.raises(DataError, match=r"more than one row for \(k\): 7$"):
        update_from(make_df(spark, SCHEMA, []), source_df, ["k"])


def test_insert_into_empty_table_assigns_ids_from_one(spark):
    source_df = make_df(spark, "a string", [("y",), (None,), ("y",)])
    result_df = insert(make_df(spark, SCHEMA, []), source_df, id_column="k")
    assert to_multiset(result_df) == to_multiset(
        [(1, None, None), (2, "y", None), (3, "y", None)]
    )


def test_assign_ids_follows_sort_order_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        f"{prefix}{n}"
        for prefix in ("a", "B", "\uffee", "\U0001f600")
        for n in range(200)
    ]
    expected = to_multiset(
        (name, 2**40 + rank) for rank, name in enumerate(sorted(names), 1)
    )
    for num_partitions in (1, 7):
        df = make_df(spark, "name string", zip(names)).repartition(num_partitions)
        assert to_multiset(assign_ids(df, F.lit(2**40), ["name"])) == expected


def test_strict_mapping_reports_unknown_values(spark):
    df = make_df(spark, "a string", [("x",), ("X",), (None,)])
    with pytest.raises(DataError, match="unknown values of a: 'X', None"):
        map_values(df, "a", {"x": 1}, "number")
    assert to_multiset(
        map_values(df.filter("a = 'x'"), "a", {"x": 1}, "number")
    ) == to_multiset([("x", 1, True)])


def test_update_matching_with_keys_from_two_table_join(spark, data_dir):
    tables = load_tables(
        spark, str(data_dir / "sf0.01"), "orders", "customer", "nation"
    )
    customers_df = tables["customer"].join(
        tables["nation"], F.expr("c_nationkey = n_nationkey")
    )
    filtered_customers_df = customers_df.filter(
        "c_mktsegment = 'BUILDING' AND n_regionkey <> 0"
    )
    updated_orders_df = update_matching(
        tables["orders"],
        filtered_customers_df.selectExpr("c_custkey AS o_custkey"),
        ["o_custkey"],
        {"o_orderpriority": "0-HOLD"},
    )
    counts_df = updated_orders_df.selectExpr(
        "count(*)", "count_if(o_orderpriority = '0-HOLD')"
    )
    assert counts_df.first() == (15_000, 2_331)
