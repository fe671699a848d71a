"""WKB, GeoJSON and XLSX test data builders, so that the readers are not tested against the library's own writers."""

from __future__ import annotations

import io
import json
import struct
import zipfile
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_DOCUMENT_RELS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _pack_wkb_header(type_code, order):
    return struct.pack(order + "BI", order == "<", type_code)


def point(x, y, order="<"):
    return _pack_wkb_header(1, order) + struct.pack(order + "2d", x, y)


def polygon(*rings, order="<"):
    """Encode a WKB polygon from open rings, closing each one by repeating its first vertex."""
    body = b""
    for ring in rings:
        ordinates = [ordinate for position in [*ring, ring[0]] for ordinate in position]
        body += struct.pack(f"{order}I{len(ordinates)}d", len(ring) + 1, *ordinates)
    return _pack_wkb_header(3, order) + struct.pack(order + "I", len(rings)) + body


def multipoint(*points, order="<"):
    return (
        _pack_wkb_header(4, order)
        + struct.pack(order + "I", len(points))
        + b"".join(points)
    )


def multipolygon(*polygons, order="<"):
    return (
        _pack_wkb_header(6, order)
        + struct.pack(order + "I", len(polygons))
        + b"".join(polygons)
    )


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def feature(kind=None, coordinates=None, /, **properties):
    geometry = kind and {"type": kind, "coordinates": coordinates}
    return {"type": "Feature", "geometry": geometry, "properties": properties}


def build_feature_collection(*features, crs=None, **json_kwargs):
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"type": "FeatureCollection", "features": features, **crs_member}, **json_kwargs
    )


def build_workbook(sheets):
    """Build XLSX bytes from a mapping of sheet names to ``{row number: cells}``.

    Each cell is None, a number, a string (stored as a shared string), or a (type, inner XML) tuple.
    """
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><r><t xml:space="preserve">{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r></si>'
            )
            value = ("s", f"<v>{len(shared_strings) - 1}</v>")
        cell_type, inner_xml = (
            value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
        )
        return (
            ""
            if value is None
            else f'<c r="{cell_ref}" t="{cell_type}">{inner_xml}</c>'
        )

    def render_relationships(*targets):
        relationships = (
            f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_URI}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships {_PACKAGE_RELS_XMLNS}>{''.join(relationships)}</Relationships>"

    def render_row(row_number, values):
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    parts = {}
    for n, rows in enumerate(sheets.values()):
        xml_rows = (
            render_row(row_number, values) for row_number, values in rows.items()
        )
        parts[f"xl/worksheets/s{n}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{''.join(xml_rows)}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 7}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"/{part}") for part in parts]
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(
        *targets, ("sharedStrings", "sharedStrings.xml")
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_DOCUMENT_RELS_URI}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    parts["_rels/.rels"] = render_relationships(("officeDocument", "xl/workbook.xml"))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()
