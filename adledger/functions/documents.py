"""Decoding of response bodies that must hold exactly one JSON document.

``from_json`` alone accepts text after a document and single-quoted text. A body is therefore decoded as
the first element of an array that ends with a marker: anything else in the body breaks the array, hides
the marker or gives the array another length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "_end"  # member of the marker element


def nested(path: list[str], leaf: T.DataType) -> T.DataType:
    """The type of a document that holds ``leaf`` at ``path``."""
    for name in reversed(path):
        leaf = T.StructType([T.StructField(name, leaf, True)])
    return leaf


def _enclosed(body: str) -> Column:
    return F.concat(F.lit("["), F.col(body), F.lit(f',{{"{END}":"1"}}]'))


def _array(body: str, schema: T.StructType) -> Column:
    """The enclosed body as an array: one document and the marker, if the body is one document."""
    marked = T.StructType([*schema.fields, T.StructField(END, T.StringType())])
    return F.from_json(_enclosed(body), T.ArrayType(marked), STRICT)


def _only_document(array: Column) -> Column:
    whole = (F.size(array) == 2) & (F.get(array, F.lit(1))[END] == "1")
    return F.when(whole, F.get(array, F.lit(0)))


def is_json(body: str) -> Column:
    """Whether the text is one JSON document; false for NULL."""
    parsed = F.try_parse_json(_enclosed(body))
    at_end = F.try_variant_get(parsed, f"$[1].{END}", "string") == "1"
    return F.coalesce(at_end & F.try_variant_get(parsed, "$[2]", "variant").isNull(), F.lit(False))


def with_document(df: DataFrame, body: str, schema: T.StructType) -> DataFrame:
    """``df`` with ``doc``, the decoded body; NULL when the body is not one document."""
    docs = df.withColumn("doc", _array(body, schema))
    return docs.withColumn("doc", _only_document(F.col("doc")))


def with_elements(df: DataFrame, body: str, path: str, schema: T.StructType) -> DataFrame:
    """``df`` with ``doc``, the decoded body, and ``edges``, the array at ``path`` in it.

    ``schema`` is the document's. An element that is not of the declared type makes the whole array NULL;
    only then is the body decoded again, with each element by itself, so that the others survive. An element
    that is no object, such as a text that holds JSON, becomes NULL.
    """
    steps = path.split(".")
    element: T.DataType = schema
    for name in steps:
        element = element[name].dataType
    element = element.elementType
    texts = _only_document(_array(body, nested(steps, T.ArrayType(T.StringType()))))
    for name in steps:
        texts = texts.getField(name)
    kinds = F.try_variant_get(F.try_parse_json(body), f"$.{path}", "array<variant>")
    apart = F.zip_with(
        texts, kinds, lambda x, kind: F.when(F.schema_of_variant(kind).startswith("OBJECT"), F.from_json(x, element, STRICT))
    )
    docs = with_document(df, body, schema)
    found = F.col(f"doc.{path}")
    return docs.withColumn("edges", F.when(found.isNotNull(), found).when(F.col("doc").isNotNull(), apart))
