"""Nested records: flattening, column-name normalisation and schema discovery.

* ``flatten`` walks a DataFrame schema and selects every leaf under a dotted path; arrays stay
  whole. ``normalize_names`` turns dots into underscores and refuses names that collide.
* ``merged_schema`` merges the schemas of all JSON objects of a column inside one aggregation
  (integers as BIGINT, any fraction or exponent as DOUBLE, unknown fields kept).
* ``field_types`` counts every field path and JSON type. Objects with the same fields and types have
  the same shape, so each text is parsed once and only distinct shapes are walked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import json as J


class ColumnNameCollision(ValueError):
    """Two field paths would produce the same column name."""


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Every non-struct field of ``schema`` as a tuple of names (arrays are leaves)."""
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append(path)
    return out


def _getter(path: tuple[str, ...]) -> Column:
    c = F.col(f"`{path[0]}`")
    for name in path[1:]:
        c = c.getField(name)
    return c


def normalize_name(path: tuple[str, ...] | str) -> str:
    """Dotted path → column name: every dot becomes an underscore, case kept."""
    text = ".".join(path) if isinstance(path, tuple) else path
    return text.replace(".", "_")


def check_collisions(names: list[str], paths: list[str]) -> None:
    """Raise when two different paths give names equal up to case."""
    seen: dict[str, str] = {}
    for name, path in zip(names, paths):
        key = name.lower()
        if key in seen and seen[key] != path:
            raise ColumnNameCollision(f"{seen[key]!r} and {path!r} both become {name!r}")
        seen[key] = path


def flatten(df: DataFrame, keep: list[str] = (), order: list[str] = ()) -> DataFrame:
    """Select ``keep`` columns, then every leaf of the other columns under its underscore name.

    Columns named in ``order`` come first in that order; the rest follow in schema order.
    """
    paths = [p for p in leaf_paths(df.schema) if p[0] not in keep]
    names = [normalize_name(p) for p in paths]
    check_collisions(list(keep) + names, list(keep) + [".".join(p) for p in paths])
    by_name = dict(zip(names, paths))
    ranked = [n for n in order if n in by_name] + [n for n in names if n not in set(order)]
    return df.select(*[F.col(f"`{k}`") for k in keep],
                     *[_getter(by_name[n]).alias(n) for n in ranked])


SHAPE_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
               "BOOLEAN": T.BooleanType(), "VOID": T.NullType(), "VARIANT": T.VariantType()}
JSON_TYPES = {T.StringType(): "string", T.LongType(): "integer", T.DoubleType(): "number",
              T.BooleanType(): "boolean", T.NullType(): "null"}


def shape(doc: Column) -> Column:
    """Fields and types of a value from ``J.parse(J.types_only(body))``, as text; see ``read_shape``."""
    return F.schema_of_variant(doc)


def read_shape(text: str) -> T.DataType:
    """The type that a shape such as ``OBJECT<id: BIGINT, `a.b`: ARRAY<VOID>>`` describes."""
    words = re.finditer(r"`((?:[^`]|``)*)`|([<>:,])|[A-Za-z0-9_]+", text)
    return _read_type(words)


def _read_type(words: Iterator[re.Match]) -> T.DataType:
    kind = next(words)[0]
    if kind in SHAPE_TYPES:
        return SHAPE_TYPES[kind]
    next(words)  # <
    if kind == "ARRAY":
        element = _read_type(words)
        next(words)
        return T.ArrayType(element)
    fields = []
    while (name := next(words))[0] != ">":
        if name[0] == ",":
            name = next(words)
        next(words)  # :
        own_name = name[0] if name[1] is None else name[1].replace("``", "`")
        fields.append(T.StructField(own_name, _read_type(words)))
    return T.StructType(fields)


def merged_schema(df: DataFrame, column: str) -> T.StructType:
    """One schema for all JSON objects of a text column, whatever fields each of them has.

    Fields whose values have types that don't fit together, or are all null, are STRING.
    """
    body = J.parse(J.types_only(F.col(column)))
    merged = read_shape(df.where(J.is_object(body)).agg(F.schema_of_variant_agg(body)).first()[0])
    return _known_types(merged) if isinstance(merged, T.StructType) else T.StructType()


def _known_types(kind: T.DataType) -> T.DataType:
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _known_types(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_known_types(kind.elementType))
    return T.StringType() if isinstance(kind, (T.NullType, T.VariantType)) else kind


def shape_fields(text: str) -> list[tuple[str, str]]:
    """Every field path of an object's shape with its JSON type. Objects are walked and listed too;
    arrays are not walked."""
    def walk(kind: T.StructType, prefix: str) -> Iterator[tuple[str, str]]:
        for field in kind.fields:
            inner = field.dataType
            if isinstance(inner, T.StructType):
                yield prefix + field.name, "object"
                yield from walk(inner, f"{prefix}{field.name}.")
            else:
                yield prefix + field.name, JSON_TYPES.get(inner, "array")
    return list(walk(read_shape(text), ""))


def field_types(objects: DataFrame, doc: str = "doc") -> DataFrame:
    """(field_path, json_type, n_records) over the JSON objects ``doc``, which are parsed from
    ``J.types_only`` texts. A path counts once for each record that has it with that type."""
    fields = F.udf(shape_fields, "array<struct<field_path: string, json_type: string>>")
    shapes = objects.groupBy(shape(F.col(doc)).alias("shape")).agg(F.count(F.lit(1)).alias("n"))
    # Two different paths of one object may read the same: {"a.b": 1, "a": {"b": 1}}.
    return (shapes.select("n", F.explode(F.array_distinct(fields("shape"))).alias("field")).select("n", "field.*")
            .groupBy("field_path", "json_type").agg(F.sum("n").alias("n_records")))
