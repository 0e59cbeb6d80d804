"""Small test corpora. All texts, languages and insults here are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "sk øy kv ald hj en ett ur".split(),
    "south": "ma ño ci ra llo za de ia".split(),
    "east": "ви да ко ще ну ра ли ст".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "12 345 !?",
    "ÉCOLE École İ ΟΔΟΣ e\u0301 中文 \U0001f600 a\u00a0b\u2028c \x00\x1c",
    "x" * 3000,
    "again and " * 20_000,
]

# Names that collide with the operators' internal columns, some differing only in case.
CONFLICTING_COLUMNS = "id ids row word count fields cell Score kept tokens weight labels draw document".split()


def generate_prose(rng: random.Random, length: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )
    return " ".join(words) + "."


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, list(rows))


def make_edge_case_rows(first_id=1000):
    """Return one row per edge-case text, plus a duplicate row and an all-null row."""
    rows = [(first_id + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, rows[3], (None, None)]


def add_conflicting_columns(df):
    extra_columns = {
        name: F.create_map(F.lit("mine"), F.lit(name)) for name in CONFLICTING_COLUMNS
    }
    return df.withColumns(extra_columns)


def split_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
