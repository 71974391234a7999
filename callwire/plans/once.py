"""Evaluate costly per-row expressions exactly once, whatever filters follow.

Catalyst pushes a deterministic filter down through projections by
substituting each column with its defining expression. When a filter on a
check result (say `error IS NULL`) reaches a projection whose columns all
read one parsed JSON document, the parse is copied into every reference and
runs once per reference, before the shuffle, with no common-subexpression
elimination in the filter. Producing the derived columns from a Generate
(`inline` over a one-element array of structs) stops that: filters on
generated columns stay above it, while filters on passed-through columns
(such as `topic`) still reach the scan.
"""

from pyspark.sql import DataFrame, functions as F


def evaluate_once(df: DataFrame, keep, fields: dict) -> DataFrame:
    """Select `keep` columns plus `fields` (name -> expression), each computed once per row."""
    row = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select(*keep, F.inline(F.array(row)))
