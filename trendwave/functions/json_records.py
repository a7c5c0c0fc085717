"""Typed records from JSON text, with the strictness of a schema-driven decoder.

Text is parsed once into a ``VARIANT`` (``try_parse_json``: invalid JSON,
single-quoted strings and repeated keys give null).  Every object level of
the target ``StructType`` is then cast once to a struct of variants (a
non-object gives null), and every leaf is read with its JSON type checked,
all as built-in expressions:

* a long accepts a JSON integer, a number with no fractional part
  (``12.0``), or a string holding such a number (``"12"``);
* a double accepts any JSON number or a string holding one;
* a string accepts only a JSON string;
* a record accepts only an object, an array only an array, and array items
  (records) must be objects, never null;
* ``null`` or a missing key gives null; unknown keys are ignored and key
  names are case-sensitive.

One field that breaks its rule rejects the whole record; ``reason`` names
the first such top-level field.

The object levels are computed in successive projections, one column per
level, so each is evaluated once per row and the leaf checks read plain
struct fields instead of walking the document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON number syntax, for numbers sent as strings.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_null(x: Column) -> Column:
    # A missing key gives SQL NULL, an explicit JSON null a variant null.
    return x.isNull() | F.is_variant_null(x)


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _whole_long(d: Column) -> Column:
    # d is a decimal; a whole value inside the long range, else null.
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def _variant_struct(dt: T.StructType) -> str:
    return "struct<" + ", ".join(f"`{f.name}`: variant" for f in dt.fields) + ">"


def _as_struct(x: Column, dt: T.StructType) -> Column:
    """The object ``x`` as a struct of its children's variants; null if not an object."""
    return F.try_variant_get(x, "$", _variant_struct(dt))


def _leaf(x: Column, dt, kind: Column | None = None) -> tuple[Column, Column]:
    """(typed value, ok) of scalar variant ``x`` for Spark type ``dt``;
    ``kind`` is its ``schema_of_variant`` when already computed."""
    kind = F.schema_of_variant(x) if kind is None else kind
    null = _is_null(x)
    if isinstance(dt, T.LongType):
        text = F.try_variant_get(x, "$", "string")
        from_text = F.when(text.rlike(_NUMBER), _whole_long(text.try_cast("decimal(38,18)")))
        value = (F.when(kind.isin(*_INTEGRAL), F.try_variant_get(x, "$", "bigint"))
                  .when(_is_numeric(kind), _whole_long(F.try_variant_get(x, "$", "decimal(38,18)")))
                  .when(kind == "STRING", from_text))
        return F.when(~null, value), null | value.isNotNull()
    if isinstance(dt, T.DoubleType):
        text = F.try_variant_get(x, "$", "string")
        value = (F.when(_is_numeric(kind), F.try_variant_get(x, "$", "double"))
                  .when((kind == "STRING") & text.rlike(_NUMBER), text.try_cast("double")))
        return F.when(~null, value), null | value.isNotNull()
    if isinstance(dt, T.StringType):
        is_text = kind == "STRING"
        return F.when(is_text, F.try_variant_get(x, "$", "string")), null | is_text
    raise TypeError(f"unsupported leaf type {dt}")


def _all(oks: list[Column]) -> Column:
    out = F.lit(True)
    for ok in oks:
        out = out & F.coalesce(ok, F.lit(False))
    return out


def _flat_struct(s: Column, dt: T.StructType) -> tuple[Column, Column]:
    """(value, ok) of a struct of leaf variants ``s`` (null when not an object)."""
    parts = [_leaf(s.getField(f.name), f.dataType) for f in dt.fields]
    value = F.when(s.isNotNull(), F.struct(*[v.alias(f.name) for (v, _), f in zip(parts, dt.fields)]))
    return value, s.isNotNull() & _all([ok for _, ok in parts])


class _Plan:
    """Staged columns of one parse: a struct column per object level, an
    element column per array of records and a JSON-kind column per leaf."""

    def __init__(self, schema: T.StructType, prefix: str):
        self.schema = schema
        self.prefix = prefix
        self.levels: dict[tuple, str] = {}
        self.arrays: dict[tuple, str] = {}
        self.kinds: dict[tuple, str] = {}

    def name(self) -> str:
        return f"{self.prefix}{len(self.levels) + len(self.arrays) + len(self.kinds)}"

    def stage(self, df: DataFrame, variant: str) -> DataFrame:
        root = self.name()
        self.levels[()] = root
        df = df.withColumn(root, _as_struct(F.col(variant), self.schema))
        frontier = [((), self.schema)]
        while frontier:
            new_cols, nxt = [], []
            for path, dt in frontier:
                parent = F.col(self.levels[path])
                for f in dt.fields:
                    child = path + (f.name,)
                    if isinstance(f.dataType, T.StructType):
                        name = self.name()
                        self.levels[child] = name
                        new_cols.append(_as_struct(parent.getField(f.name), f.dataType).alias(name))
                        nxt.append((child, f.dataType))
                    elif isinstance(f.dataType, T.ArrayType):
                        name = self.name()
                        self.arrays[child] = name
                        new_cols.append(self._elements(parent.getField(f.name), f.dataType).alias(name))
                    else:
                        name = self.name()
                        self.kinds[child] = name
                        new_cols.append(F.schema_of_variant(parent.getField(f.name)).alias(name))
            if new_cols:
                df = df.select("*", *new_cols)
            frontier = nxt
        return df

    @staticmethod
    def _elements(raw: Column, dt: T.ArrayType) -> Column:
        items = F.try_variant_get(raw, "$", "array<variant>")
        elem = dt.elementType
        if isinstance(elem, T.StructType):
            if any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in elem.fields):
                raise TypeError("arrays of records may hold only scalar fields")
            return F.transform(items, lambda e: F.struct(e.alias("raw"), _as_struct(e, elem).alias("s")))
        return F.transform(items, lambda e: F.struct(e.alias("raw")))

    def node(self, raw: Column | None, dt, path: tuple) -> tuple[Column, Column]:
        """(value, ok) of the field at ``path`` whose own variant is ``raw``."""
        if isinstance(dt, T.StructType):
            s = F.col(self.levels[path])
            parts = [self.node(s.getField(f.name), f.dataType, path + (f.name,)) for f in dt.fields]
            value = F.when(s.isNotNull(), F.struct(*[v.alias(f.name)
                                                     for (v, _), f in zip(parts, dt.fields)]))
            ok = s.isNotNull() & _all([ok for _, ok in parts])
            return value, (ok if raw is None else _is_null(raw) | ok)
        if isinstance(dt, T.ArrayType):
            elems = F.col(self.arrays[path])
            elem = dt.elementType
            if isinstance(elem, T.StructType):
                value = F.transform(elems, lambda x: _flat_struct(x.getField("s"), elem)[0])
                # Items are records, never null.
                item_ok = lambda x: ~_is_null(x.getField("raw")) & _flat_struct(x.getField("s"), elem)[1]
            else:
                value = F.transform(elems, lambda x: _leaf(x.getField("raw"), elem)[0])
                item_ok = lambda x: _leaf(x.getField("raw"), elem)[1]
            return value, _is_null(raw) | (elems.isNotNull() & F.forall(elems, item_ok))
        return _leaf(raw, dt, F.col(self.kinds[path]))


def parse_records(df: DataFrame, text: str, schema: T.StructType, record: str = "record",
                  ok: str = "ok", reason: str = "reason") -> DataFrame:
    """Add ``record`` (null unless ``ok``), ``ok`` and ``reason`` (null when
    ``ok``) for the JSON text in column ``text`` read as ``schema``."""
    prefix = "_json_"
    variant = f"{prefix}v"
    plan = _Plan(schema, prefix)
    staged = plan.stage(df.withColumn(variant, F.try_parse_json(F.col(text))), variant)
    root = F.col(plan.levels[()])
    # One stage computes every top-level field's value and verdict once; the
    # record, the overall verdict and the reason then only read columns.
    fields = [(f, *plan.node(root.getField(f.name), f.dataType, (f.name,))) for f in schema.fields]
    names = [(f"{prefix}val{i}", f"{prefix}ok{i}") for i in range(len(fields))]
    staged = staged.select(
        *[F.col(f"`{c}`") for c in df.columns], variant, plan.levels[()],
        *[c for (_, v, ok), (vn, on) in zip(fields, names)
          for c in (v.alias(vn), F.coalesce(ok, F.lit(False)).alias(on))])
    root = F.col(plan.levels[()])
    all_ok = F.col(variant).isNotNull() & root.isNotNull() & _all([F.col(on) for _, on in names])
    value = F.when(all_ok, F.struct(*[F.col(vn).alias(f.name) for (f, _, _), (vn, _) in zip(fields, names)]))
    why = F.when(F.col(variant).isNull(), F.lit("not valid JSON (syntax, quoting or a repeated key)"))
    why = why.when(root.isNull(), F.lit("not a JSON object"))
    for (f, _, _), (_, on) in zip(fields, names):
        why = why.when(~F.col(on), F.lit(f"wrong type in field {f.name}"))
    return staged.select(*[F.col(f"`{c}`") for c in df.columns], value.alias(record),
                         all_ok.alias(ok), F.when(~all_ok, why).alias(reason))
