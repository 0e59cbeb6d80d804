from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tablelift import SchemaError, load_tables
from tablelift.jobs.transfers import load_text_export
from tablelift.schema import UNITS_OF_MEASURE
from tablelift.sources.text import read_text, write_text
from tests.support import EDGE_CASE_STRINGS, to_multiset, make_df


def test_round_trip_preserves_all_values(spark, output, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    schema = StructType.fromDDL(
        "text string, id bigint, flag boolean, at timestamp_ntz, day date, factor decimal(18,6)"
    )
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30, 0, 1)
    values = (
        -(2**63),
        False,
        dst_gap_timestamp,
        date(1500, 1, 1),
        Decimal("999999999999.000001"),
    )
    rows = [(text, *values) for text in [*EDGE_CASE_STRINGS, "\x00"]] + [
        (None,) * 6
    ] * 2
    write_text(make_df(spark, schema, rows), output)
    loaded_df, rejected_df = read_text(spark, output, schema)
    assert to_multiset(loaded_df) == to_multiset(rows)
    assert rejected_df.isEmpty()


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path, output):
    # Synthetic, deliberately malformed lines.
    reasons = {
        b"2\tkg\t1\tunknown": "active is not a valid boolean",
        b"2.5\tkg\t1\tt": "id is not a valid bigint",
        b"3\tkg\t\tt": "factor is not a valid decimal(18,6)",
        b"4\tk\\g\t1\tt": "name is not a valid string",
        b"5\tkg\t1": "expected 4 fields",
        b"6\tkg\t1\tt\t": "expected 4 fields",
        b"7\t\xff\t1\tt": "not UTF-8",
    }
    (tmp_path / "units.txt").write_bytes(b"\n".join([b"1\t\\N\t0.5\tf", *reasons]))
    loaded_df = load_text_export(
        spark, str(tmp_path / "units.txt"), output, UNITS_OF_MEASURE
    )
    assert to_multiset(loaded_df) == to_multiset([(1, None, Decimal("0.5"), False)])
    quarantine_df = load_tables(spark, output)[f"{UNITS_OF_MEASURE}_quarantine"].select(
        "line", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        (k.decode(errors="replace"), v) for k, v in reasons.items()
    )


@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        ("date", "2020-01-01", ["2020-01-01 garbage", "2020", "2020-02-30"]),
        ("timestamp_ntz", "2020-01-01 10:00:00", ["2020", "2020-01-01 10:00:00+05"]),
        ("timestamp_ntz", "2020-01-01 10:00:00.1", ["2020-01-01 10:00:00.1234567"]),
        ("decimal(18,6)", "1.23456700", ["1.23456789", "1e-7", "."]),
        ("double", "-1.5E10", ["1.5d", "0x1p3"]),
    ],
)
def test_invalid_values_are_rejected_instead_of_coerced(
    spark, tmp_path, data_type, fit, unfit
):
    (tmp_path / "values.txt").write_text("\n".join([fit, *unfit]))
    schema = StructType.fromDDL(f"value {data_type}")
    loaded_df, rejected_df = read_text(spark, str(tmp_path / "values.txt"), schema)
    assert loaded_df.count() == 1
    reason = f"value is not a valid {data_type}"
    assert to_multiset(rejected_df.select("line", "reason")) == to_multiset(
        (line, reason) for line in unfit
    )


def test_write_text_rejects_nested_columns(spark, output):
    with pytest.raises(SchemaError, match="tags"):
        write_text(make_df(spark, "tags array<string>", []), output)
