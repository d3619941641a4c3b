"""Decoding of stored JSON responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_object(c, schema: T.StructType) -> Column:
    """The text decoded with ``schema`` if it is exactly one JSON object,
    else null.

    Spark's parser stops after the first value, so ``{...} trailing`` would
    pass; wrapping the text in brackets and parsing it as an array rejects
    trailing content, a second object, scalars and truncated text alike.
    """
    c = F.col(c) if isinstance(c, str) else c
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(schema))
    one = c.rlike(r"^\s*\{") & (F.size(wrapped) == 1)
    return F.when(one, F.element_at(wrapped, 1))
