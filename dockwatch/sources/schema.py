"""Schemas of the station feed."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dockwatch.functions.columns import COUNT_COLUMNS, FEED_COLUMNS


def feed_schema(counts_as_text: bool = False) -> StructType:
    """The 14 feed columns in feed order.

    The live landing files are read with this fixed schema, bound by position,
    with the five counts typed as int. The historical export keeps every value
    as text (``counts_as_text=True``).
    """
    fields = []
    for name in FEED_COLUMNS:
        typ = IntegerType() if (name in COUNT_COLUMNS and not counts_as_text) else StringType()
        fields.append(StructField(name, typ, True))
    return StructType(fields)
