"""Stacking report sections of different grains under one declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType | str, constants: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, fill absent ones
    with typed NULLs (or the given constant columns), in the schema's order."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    constants = constants or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in constants:
            expr = constants[field.name]
        elif field.name in present:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stack_reports(sections: list[DataFrame], schema: T.StructType | str,
                  constants: dict[str, Column] | None = None) -> DataFrame:
    """``UNION ALL`` of report sections, each first conformed to ``schema``.

    Casting every branch (NULL padding included) to one declared type keeps
    counts and means from being silently widened by the union.
    """
    parts = [conform(df, schema, constants) for df in sections]
    return reduce(lambda a, b: a.unionByName(b), parts)
