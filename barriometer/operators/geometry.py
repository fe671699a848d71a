"""DataFrame-level geometry transforms. The ``geometry`` column can be WKB or already decoded."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barriometer.functions import crs, point_wkb
from barriometer.functions import geometry as geo
from barriometer.functions.sql import let, quoted
from barriometer.kernels import wkb
from barriometer.kernels.batches import slices


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str, **kernel_kwargs
) -> Callable[..., Column]:
    """Wrap a kernel as an Arrow UDF. Batches are sliced because its working set is much larger than its input."""

    def run(*arrays):
        batch = pa.record_batch(list(arrays), names=list(map(str, range(len(arrays)))))
        return pa.concat_arrays(
            [kernel(*chunk.columns, **kernel_kwargs) for chunk in slices(batch)]
        )

    return F.arrow_udf(run, return_type)


def is_wkb_encoded(df: DataFrame) -> bool:
    """Return whether the geometry column is WKB-encoded."""
    return isinstance(df.schema["geometry"].dataType, BinaryType)


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines a projected column's expression into every filter and join key that references it, which
    multiplies the cost of an expensive expression. Generator output is never inlined this way.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def decode_geometry(df: DataFrame, kinds: Collection[str] = wkb.KINDS) -> DataFrame:
    """Decode WKB, returning null for malformed values and geometry types not in ``kinds``.

    Already decoded geometry is unchanged. If ``kinds`` is exactly the point types, decoding stays in the JVM.
    """
    if not is_wkb_encoded(df):
        return df
    if set(kinds) == set(geo.POINT_TYPES):
        return _decode_points(df)
    decoded = make_arrow_udf(wkb.decode, geo.GEOMETRY_TYPE, kinds=tuple(kinds))(
        "geometry"
    )
    return df.withColumn("geometry", crs.alias_with_crs(decoded, crs.get_crs(df)))


def encode_geometry(df: DataFrame) -> DataFrame:
    """Encode decoded geometry as WKB. Existing WKB is preserved byte for byte."""
    if is_wkb_encoded(df):
        return df
    # Spark cannot always plan a Python UDF whose argument contains lambdas, so pass it a plain column.
    encoded = crs.alias_with_crs(
        make_arrow_udf(wkb.encode, "binary")("_decoded"), crs.get_crs(df)
    )
    return (
        with_columns_evaluated_once(df, _decoded="geometry")
        .withColumn("geometry", encoded)
        .drop("_decoded")
    )


def reproject(df: DataFrame, epsg: int = crs.WGS84) -> DataFrame:
    """Reproject every vertex to ``epsg``. A layer already in that CRS is returned unchanged."""
    if crs.get_crs(df) == crs.require_supported(epsg):
        return df
    vertex_sql = _transform_vertex_sql(
        crs.conversion("v.x", "v.y", crs.get_crs(df), epsg)
    )
    return decode_geometry(df).withColumn(
        "geometry", crs.alias_with_crs(geo.map_vertices("geometry", vertex_sql), epsg)
    )


def align_crs(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Reproject ``df`` to the CRS of ``reference_df``."""
    return reproject(df, crs.get_crs(reference_df))


def unproject_rows(df: DataFrame, epsg_col: str) -> DataFrame:
    """Reproject decoded geometry to longitude and latitude from the per-row CRS in ``epsg_col``."""
    branches = []
    for epsg_codes in (
        [crs.WEB_MERCATOR],
        crs.ETRS89_UTM,
        crs.WGS84_UTM_NORTH,
        crs.WGS84_UTM_SOUTH,
    ):
        vertex_sql = _transform_vertex_sql(
            crs.to_degrees("v.x", "v.y", epsg_codes[0], zone=f"{epsg_col} % 100")
        )
        geometry = geo.map_vertices("geometry", vertex_sql)
        branches.append(
            f"WHEN {epsg_col} BETWEEN {epsg_codes[0]} AND {epsg_codes[-1]} THEN {geometry}"
        )
    case_sql = f"CASE WHEN {epsg_col} IN {crs.GEOGRAPHIC_EPSG_CODES} THEN geometry {' '.join(branches)} END"
    return df.withColumn("geometry", crs.alias_with_crs(case_sql, crs.WGS84))


def transform_coordinates(
    df: DataFrame,
    x: str,
    y: str,
    source_epsg: int,
    target_epsg: int,
    into: tuple[str, str],
) -> DataFrame:
    """Transform ``x``, ``y`` to the target CRS and add the results as the two columns named by ``into``."""
    steps, *ordinates = crs.conversion(x, y, source_epsg, target_epsg)
    return with_columns_evaluated_once(
        _add_columns_in_order(df, [{name: sql} for name, sql in steps.items()]),
        **dict(zip(into, ordinates)),
    ).drop(*steps)


def extract_lat_lon(df: DataFrame) -> DataFrame:
    """Replace the geometry with ``lat`` and ``lon``, which are null unless it contains exactly one point."""
    if is_wkb_encoded(df):
        single_record = (
            f"if(length(_records) = {point_wkb.RECORD_BYTES}, _records, NULL)"
        )
        steps = [
            {"_records": point_wkb.records("geometry")},
            {"_record": single_record},
            *point_wkb.ordinate_steps("_record"),
        ]
    else:
        steps = [
            {
                f"_{axis}": f"{geo.single_point_vertex('geometry')}.{axis}"
                for axis in "xy"
            }
        ]
    xy_exprs = ("if(_y IS NULL, NULL, _x)", "if(_x IS NULL, NULL, _y)")
    with_coords = transform_coordinates(
        _add_columns_in_order(df, steps),
        *xy_exprs,
        crs.get_crs(df),
        crs.WGS84,
        into=("lon", "lat"),
    )
    return with_coords.selectExpr(
        *(quoted(name) for name in df.columns if name != "geometry"), "lat", "lon"
    )


def explode_points(df: DataFrame, epsg: int) -> DataFrame:
    """Explode each Point or MultiPoint into one row per point, with coordinates in ``epsg``.

    Adds ``_px``, ``_py``, the zero-based index ``_member`` and the point count ``_members``. Any other geometry,
    including null or empty values, produces a single row with a null coordinate.
    """
    if is_wkb_encoded(df):
        record_size = point_wkb.RECORD_BYTES
        records = point_wkb.records("geometry")
        count = f"int(length(_records) DIV {record_size})"
        steps = [
            {
                "_record": f"substring(_records, _member * {record_size} + 1, {record_size})"
            },
            *point_wkb.ordinate_steps("_record"),
        ]
    else:
        records = (
            f"if(geometry.kind IN {geo.POINT_TYPES}, {geo.vertices('geometry')}, NULL)"
        )
        count = "array_size(_records)"
        steps = [{f"_{axis}": f"_records[_member].{axis}" for axis in "xy"}]
    exploded = _add_columns_in_order(
        df, [{"_records": records}, {"_members": count}]
    ).selectExpr(
        "*", "posexplode_outer(array_repeat(true, _members)) AS (_member, _present)"
    )
    with_coords = transform_coordinates(
        _add_columns_in_order(exploded, steps),
        "_x",
        "_y",
        crs.get_crs(df),
        epsg,
        into=("_px", "_py"),
    )
    return with_coords.selectExpr(
        *map(quoted, df.columns), "_members", "_member", "_px", "_py"
    )


def _decode_points(df: DataFrame) -> DataFrame:
    """Decode point WKB. The first point uses Spark codegen; only a MultiPoint with several points needs a loop."""
    record_size = point_wkb.RECORD_BYTES
    steps = point_wkb.ordinate_steps("_record")
    bindings = reduce(
        or_, steps, {"_record": f"substring(_records, _at, {record_size})"}
    )
    part = "array(array(struct(_x AS x, _y AS y)))"
    parts = f"""CASE
        WHEN length(_records) > {record_size} THEN transform(sequence(1, length(_records), {record_size}), _at -> {let(bindings, part)})
        WHEN _first.x IS NULL OR _first.y IS NULL THEN array()
        ELSE array(array(array(_first)))
    END"""
    first_record_steps = [
        {"_records": point_wkb.records("geometry")},
        {"_record": f"substring(nullif(_records, X''), 1, {record_size})"},
    ]
    with_first_point = with_columns_evaluated_once(
        _add_columns_in_order(df, [*first_record_steps, *steps]),
        _first="struct(_x AS x, _y AS y)",
    )
    kind = f"if(length(geometry) = {record_size}, 'Point', 'MultiPoint')"
    decoded = f"CAST(if(_records IS NULL, NULL, struct({kind}, {parts})) AS {geo.GEOMETRY_TYPE})"
    pruned = with_first_point.selectExpr(*map(quoted, df.columns), "_records", "_first")
    return pruned.withColumn(
        "geometry", crs.alias_with_crs(decoded, crs.get_crs(df))
    ).drop("_records", "_first")


def _add_columns_in_order(df: DataFrame, steps: list[dict[str, str]]) -> DataFrame:
    """Add columns in successive projections, so each step can reference columns from earlier steps."""
    for step in steps:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return df


def _transform_vertex_sql(formula: crs.Formula) -> str:
    steps, x, y = formula
    return let(steps, f"struct({x} AS x, {y} AS y)")
