import json

from pyspark.sql import functions as F

from tablelift.functions.json_text import to_json_scalar, json_scalar_kind
from tests.support import EDGE_CASE_STRINGS, to_multiset, make_df

SAMPLES_BY_JSON_TYPE = {
    "null": ["null", " null\n"],
    "boolean": ["true", "\tfalse\r"],
    "number": ["0", "-0", "12", "-1.50", "1e9", "2E-3", "9" * 5000],
    "string": [
        '""',
        '"true"',
        r'"\u00e9\/\n"',
        '"\x7f\u2028"',
        '"' + "a\\n" * 200_000 + '"',
    ],
    # Synthetic inputs that are not strict JSON scalars but that lenient parsers accept.
    None: [
        *(
            None,
            "",
            " ",
            "True",
            "NaN",
            "[]",
            "{}",
            "nullnull",
            "true false",
            "\u00a0true",
        ),
        *("007", "+1", "1.", ".5", "1e", "1,5", "\u0663", "1\x0b", "1\u2028"),
        *("'a'", '"a', '"a" "b"', r'"\q"', r'"\u12"', '"tab\there"', '"\\"'),
    ],
}


def test_encoding_matches_json_dumps(spark):
    rows = [(text, True, 2**60) for text in [*EDGE_CASE_STRINGS, "\x00", "12", "true"]]
    rows += [(None, None, None), ("NaN", False, -1)]
    df = make_df(spark, "text string, flag boolean, number bigint", rows)
    encoded_df = df.select(*[to_json_scalar(F.col(name)) for name in df.columns])
    assert to_multiset(encoded_df) == to_multiset(
        [json.dumps(v, ensure_ascii=False) for v in row] for row in rows
    )


def test_recognizes_only_strict_json_scalars(spark):
    expected = [
        (text, json_type)
        for json_type, samples in SAMPLES_BY_JSON_TYPE.items()
        for text in samples
    ]
    df = make_df(spark, "text string", expected)
    assert to_multiset(
        df.select("text", json_scalar_kind(F.col("text")))
    ) == to_multiset(expected)
