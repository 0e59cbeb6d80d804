"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Throughout the
package, null text is treated as an empty string, texts are never truncated, and empty input
produces empty output. Operators that add columns overwrite existing columns of the same name and
pass all others through.

Nothing else in the library depends on this package.
"""
