"""WKT polygons to nested arrays, and back.

A geometry is ``array<array<array<struct<x:double, y:double>>>>``: parts ->
rings -> vertices, rings closed, ring 0 of each part its shell.  POLYGON
text becomes one part.  Parsing is pure Spark SQL: the text is checked
with linear, non-recursive regular expressions (coordinate pairs are
replaced by a placeholder and nesting levels are folded one at a time), then
rewritten as JSON and read with ``from_json``.  No per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.geometry import let

NUMBER = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = rf"({NUMBER})\s+({NUMBER})"
_KEYWORD = r"(?is)^\s*(MULTIPOLYGON|POLYGON)\s*"
_EMPTY = r"(?is)^\s*(MULTI)?POLYGON\s+EMPTY\s*$"

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _fold(skeleton: Column) -> tuple[Column, Column]:
    """Fold a coordinate skeleton: P = pair, rings '(P,..)' -> R, polygons
    '(R,..)' -> G, multipolygon '(G,..)' -> M.  Returns (polygon form,
    multipolygon form)."""
    s = F.regexp_replace(skeleton, r"P,(?=P)", "")
    s = F.regexp_replace(s, r"\(P\)", "R")
    s = F.regexp_replace(s, r"R,(?=R)", "")
    polygon = F.regexp_replace(s, r"\(R\)", "G")
    s = F.regexp_replace(polygon, r"G,(?=G)", "")
    multi = F.regexp_replace(s, r"\(G\)", "M")
    return polygon, multi


def parse_wkt(wkt: Column) -> Column:
    """Parse POLYGON / MULTIPOLYGON text.

    Returns ``struct<status, geometry_type, geom>``: status is 'null', 'empty',
    'invalid' or 'ok'; geometry_type and geom are set only for 'ok'.  Valid
    means complete WKT (keywords in any case, blanks free) whose rings are
    closed and hold at least four points.
    """
    keyword = F.upper(F.regexp_extract(wkt, _KEYWORD, 1))
    body = F.regexp_replace(wkt, _KEYWORD, "")
    chars_ok = body.rlike(r"^[\s0-9eE.+\-,()]*$")
    skeleton = F.regexp_replace(F.regexp_replace(body, _PAIR, "P"), r"\s+", "")
    polygon_form, multi_form = _fold(skeleton)
    shaped = (((keyword == "POLYGON") & (polygon_form == "G"))
              | ((keyword == "MULTIPOLYGON") & (multi_form == "M")))
    js = F.translate(F.regexp_replace(body, _PAIR, '["$1","$2"]'), "()", "[]")
    js = F.when(keyword == "POLYGON", F.concat(F.lit("["), js, F.lit("]"))).otherwise(js)
    raw = F.from_json(F.when(chars_ok & shaped, js), "array<array<array<array<string>>>>")

    def finish(z):
        geom = F.transform(z["raw"], lambda part: F.transform(part, lambda ring: F.transform(
            ring, lambda v: F.struct(v[0].cast("double").alias("x"), v[1].cast("double").alias("y")))))
        return let(geom, lambda g: _result(z["wkt"], z["keyword"], g))

    return let(F.struct(wkt.alias("wkt"), keyword.alias("keyword"), raw.alias("raw")), finish)


def _result(wkt: Column, keyword: Column, geom: Column) -> Column:
    rings_ok = F.forall(F.flatten(geom), lambda r: (F.size(r) >= 4)
                        & (r[0]["x"] == F.element_at(r, -1)["x"])
                        & (r[0]["y"] == F.element_at(r, -1)["y"]))
    status = (F.when(wkt.isNull(), "null")
              .when(wkt.rlike(_EMPTY), "empty")
              .when(geom.isNotNull() & F.coalesce(rings_ok, F.lit(False)), "ok")
              .otherwise("invalid"))
    return let(status, lambda st: F.struct(
        st.alias("status"), F.when(st == "ok", keyword).alias("geometry_type"),
        F.when(st == "ok", geom).alias("geom")))


def with_parsed_geometry(df, wkt_col: str = "geom_wkt", prefix: str = ""):
    """Add ``<prefix>status``, ``<prefix>geometry_type`` and ``<prefix>geom``."""
    parsed = parse_wkt(F.col(wkt_col))
    return (df.withColumn("_parsed", parsed)
            .withColumn(prefix + "status", F.col("_parsed.status"))
            .withColumn(prefix + "geometry_type", F.col("_parsed.geometry_type"))
            .withColumn(prefix + "geom", F.col("_parsed.geom"))
            .drop("_parsed"))


def _number_text(c: Column) -> Column:
    return c.cast("string")


def to_wkt(geom: Column, geometry_type: Column) -> Column:
    """Write a geometry as WKT of the given type, x (longitude) first."""
    def ring_text(r):
        return F.concat(F.lit("("), F.array_join(F.transform(
            r, lambda v: F.concat(_number_text(v["x"]), F.lit(" "), _number_text(v["y"]))), ", "), F.lit(")"))

    def part_text(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    parts = F.transform(geom, part_text)
    return (F.when(geom.isNull(), F.lit(None).cast("string"))
            .when(geometry_type == "POLYGON", F.concat(F.lit("POLYGON "), parts[0]))
            .otherwise(F.concat(F.lit("MULTIPOLYGON ("), F.array_join(parts, ", "), F.lit(")"))))


def load_geometry(df, wkt_col: str = "geom_wkt", srid: int | None = None):
    """Make a WKT column queryable: adds status, geometry_type, geom and, if
    given, the SRID the coordinates are in."""
    out = with_parsed_geometry(df, wkt_col)
    return out if srid is None else out.withColumn("geom_srid", F.lit(srid))
