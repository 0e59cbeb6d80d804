"""String expression helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal substring replacements sequentially, in the order given."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
