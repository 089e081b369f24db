"""XLSX workbooks written by the executors that hold their rows.

Every task turns its own rows into the XML of their cells.  The rows are then
hash-partitioned by output file and sorted inside each partition (file, sheet,
then the requested order), and a ``mapInArrow`` task only numbers them and streams
them into a ZIP archive, one Arrow batch at a time: a workbook never has to
fit in memory, and nothing passes through the driver.  Each task returns one manifest row per sheet written.

Strings are always written as text cells (never formulas); NULL and empty
text become blank cells.  A sheet holds 1,048,576 rows; further rows go
to a next file.  A cell over 32,767 characters fails the job instead of being
truncated.  Files are written under a temporary name and renamed, so a rerun
replaces the same files and a failure leaves no partial ones.
"""

from __future__ import annotations

import datetime
import decimal
import re
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelspark.operators.search import with_global_position
from parcelspark.session import ship_package, spread_for_cpu
from parcelspark.sinks.files import _filesystem, replacing

MAX_ROWS = 1_048_576
MAX_CELL_CHARS = 32_767
# Built-in number format 5: whole-dollar currency.
CURRENCY_FORMAT_ID = 5
# Stands for a row's number until the row has its place; cell text never holds it.
_ROW = "\0"

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


@dataclass(frozen=True)
class SheetSpec:
    """One sheet: name, (column, header) pairs, currency columns and widths."""
    name: str
    columns: Sequence[str]
    headers: Sequence[str]
    currency: Sequence[str] = ()
    widths: dict = field(default_factory=dict)


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(value: str) -> str:
    if len(value) > MAX_CELL_CHARS:
        raise ValueError(f"cell text of {len(value)} characters exceeds {MAX_CELL_CHARS}")
    value = _ILLEGAL_XML.sub(lambda m: "_x%04X_" % ord(m.group()), value)
    return escape(value)


def cell_xml(ref: str, value, style: int = 0) -> str:
    """One cell; empty text and NULL give no cell at all (blank)."""
    if value is None or value == "":
        return ""
    s = f' s="{style}"' if style else ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"{s}><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)):
        if isinstance(value, float) and (value != value or value in (float("inf"), float("-inf"))):
            return f'<c r="{ref}" t="inlineStr"{s}><is><t>{value}</t></is></c>'
        return f'<c r="{ref}"{s}><v>{value}</v></c>'
    if isinstance(value, (datetime.date, datetime.datetime)):
        value = value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        value = value.hex()
    return f'<c r="{ref}" t="inlineStr"{s}><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


def _rows_xml(columns: Sequence[pa.Array], currency: Sequence[int] = ()) -> pa.Array:
    """Cells of each row, given the values of every column, with ``_ROW`` for the row's number."""
    cells = []
    for i, values in enumerate(columns):
        ref, style = _col_letter(i) + _ROW, 1 if i in currency else 0
        if pa.types.is_string(values.type):  # each different text is written once
            found = values.dictionary_encode()
            written = pa.array([cell_xml(ref, v, style) for v in found.dictionary.to_pylist()], pa.string())
            cells.append(written.take(found.indices).fill_null(""))
        else:
            cells.append(pa.array([cell_xml(ref, v, style) for v in values.to_pylist()], pa.string()))
    return pc.binary_join_element_wise(*cells, "")


def _styles_xml() -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
            '<fills count="2"><fill><patternFill patternType="none"/></fill>'
            '<fill><patternFill patternType="gray125"/></fill></fills>'
            '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
            '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
            '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
            f'<xf numFmtId="{CURRENCY_FORMAT_ID}" fontId="0" fillId="0" borderId="0" xfId="0" applyNumberFormat="1"/>'
            '</cellXfs></styleSheet>')


def _package_xml(sheet_names: Sequence[str]) -> dict[str, str]:
    n = len(sheet_names)
    sheets = "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                     for i, name in enumerate(sheet_names))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(n))
    overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="application/'
                        'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i in range(n))
    return {
        "[Content_Types].xml": '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" ContentType="application/'
        'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/styles.xml" ContentType="application/'
        'vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>' + overrides + '</Types>',
        "_rels/.rels": '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
        'officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + rels + f'<Relationship Id="rId{n + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
        'relationships/styles" Target="styles.xml"/></Relationships>',
        "xl/styles.xml": _styles_xml(),
    }


class WorkbookWriter:
    """Streams the sheets of one workbook, in order, into an open binary stream."""

    def __init__(self, stream, sheets: Sequence[SheetSpec]):
        self.zip = zipfile.ZipFile(stream, "w", compression=zipfile.ZIP_DEFLATED, allowZip64=True)
        self.sheets = list(sheets)
        self.index = -1
        self.out = None
        self.rows = 0
        self.counts = [0] * len(self.sheets)

    def _w(self, text: str) -> None:
        self.out.write(text.encode("utf-8"))

    def start_sheet(self, index: int) -> None:
        while self.index < index:
            self._end_sheet()
            self.index += 1
            spec = self.sheets[self.index]
            self.out = self.zip.open(f"xl/worksheets/sheet{self.index + 1}.xml", "w", force_zip64=True)
            self._w('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">')
            if spec.widths:
                cols = "".join(f'<col min="{i + 1}" max="{i + 1}" width="{spec.widths[h]}" customWidth="1"/>'
                               for i, h in enumerate(spec.headers) if h in spec.widths)
                self._w(f"<cols>{cols}</cols>")
            self._w("<sheetData>")
            self.rows = 0
            self._row(_rows_xml([pa.array([h], pa.string()) for h in spec.headers])[0].as_py())

    def _row(self, cells: str) -> None:
        self.rows += 1
        if self.rows > MAX_ROWS:
            raise ValueError(f"sheet {self.sheets[self.index].name!r} exceeds {MAX_ROWS} rows")
        self._w(f'<row r="{self.rows}">{cells.replace(_ROW, str(self.rows))}</row>')

    def add_row(self, cells: str) -> None:
        """Add a row given as its cells from ``_rows_xml``."""
        self._row(cells)
        self.counts[self.index] += 1

    def _end_sheet(self) -> None:
        if self.out is not None:
            self._w("</sheetData></worksheet>")
            self.out.close()
            self.out = None

    def close(self) -> None:
        self.start_sheet(len(self.sheets) - 1)
        self._end_sheet()
        for name, text in _package_xml([s.name for s in self.sheets]).items():
            self.zip.writestr(name, text)
        self.zip.close()


MANIFEST_SCHEMA = StructType([StructField("file_name", StringType()), StructField("sheet", StringType()),
                              StructField("rows", LongType())])


def export_workbooks(df: DataFrame, target: str, sheets: Sequence[SheetSpec], file_col: str | None = None,
                     file_name: str | None = None, sheet_col: str | None = None,
                     order_by: Sequence = (), max_rows: int = MAX_ROWS) -> DataFrame:
    """Write workbooks under ``target`` and return a manifest (file, sheet, rows).

    ``file_col`` names each row's file (one workbook per value); otherwise
    every row goes to ``file_name``.  ``sheet_col`` holds each row's sheet
    name for multi-sheet workbooks.  Rows are written in ``order_by`` order.
    ``file_name`` is written with its header rows even when there are no rows.
    A sheet of more than ``max_rows`` rows goes on in ``<name>.part2.xlsx``, which
    another task writes, so no task gets more rows than a workbook holds.
    """
    ship_package(df.sparkSession)
    names = [s.name for s in sheets]
    fcol = F.col(file_col) if file_col else F.lit(file_name)
    scol = (F.array_position(F.array(*[F.lit(n) for n in names]), F.col(sheet_col)) - 1) if sheet_col else F.lit(0)
    columns = []
    for s in sheets:
        for c in s.columns:
            if c not in columns:
                columns.append(c)
    rows = spread_for_cpu(df).select(fcol.alias("_file"), scol.cast("int").alias("_sheet"), *order_by_cols(order_by),
                     *[F.col(f"`{c}`") for c in columns])
    order = [F.col("_file"), F.col("_sheet")] + [F.col(f"_o{i}").asc_nulls_last() for i in range(len(order_by))]
    sizes = rows.groupBy("_file", "_sheet").agg(F.count(F.lit(1)).alias("n"))
    if not sizes.filter(F.col("n") >= max_rows).isEmpty():
        rows = _with_cells(_parts(rows, order, max_rows), sheets, len(order_by), target).repartition("_file")
    elif file_col:
        rows = _with_cells(rows, sheets, len(order_by), target).repartition("_file")
    else:
        # A row of no sheet, so that the task has a file to write when there are no rows.
        opener = df.sparkSession.range(1).select(F.lit(file_name).alias("_file"), F.lit(-1).alias("_sheet"))
        rows = _with_cells(rows, sheets, len(order_by), target).unionByName(opener, allowMissingColumns=True).repartition(1)
    rows = rows.sortWithinPartitions(*order).drop(*[f"_o{i}" for i in range(len(order_by))])

    def write(batches):
        filesystem, root = _filesystem(target)
        records = (record for batch in batches for record in batch.to_pylist())
        for name, group in groupby(records, key=itemgetter("_file")):
            if name is None or "/" in name or name.startswith("."):
                raise ValueError(f"unsafe workbook name: {name!r}")
            with replacing(filesystem, f"{root}/{name}") as stream:
                writer = WorkbookWriter(stream, sheets)
                for row in group:
                    if row["_sheet"] >= 0:
                        writer.start_sheet(row["_sheet"])
                        writer.add_row(row["_cells"])
                writer.close()
            yield _manifest_batch([(name, s.name, n) for s, n in zip(sheets, writer.counts)])

    return rows.mapInArrow(write, MANIFEST_SCHEMA)


def _with_cells(rows: DataFrame, sheets: Sequence[SheetSpec], orders: int, target: str) -> DataFrame:
    """File, sheet and order of every row, and its cells as XML in ``_cells``."""
    kept = ["_file", "_sheet", *(f"_o{i}" for i in range(orders))]

    def render(batches):
        filesystem, root = _filesystem(target)
        filesystem.create_dir(root, recursive=True)  # there even when a cell is refused
        for batch in batches:
            for number in batch["_sheet"].unique():
                own = batch.filter(pc.equal(batch["_sheet"], number)) if number.is_valid else batch.filter(pc.is_null(batch["_sheet"]))
                cells = pa.array([""] * own.num_rows, pa.string())
                if number.is_valid and number.as_py() >= 0:
                    spec = sheets[number.as_py()]
                    cells = _rows_xml([own[c] for c in spec.columns],
                                      [i for i, c in enumerate(spec.columns) if c in spec.currency])
                yield pa.RecordBatch.from_arrays([*(own[c] for c in kept), cells], [*kept, "_cells"])

    return rows.mapInArrow(render, StructType([*rows.select(*kept).schema, StructField("_cells", StringType())]))


def _parts(rows: DataFrame, order: list, max_rows: int) -> DataFrame:
    """Rows with the names of their part files: every sheet is cut where a workbook is full."""
    placed = with_global_position(rows, order, "_place")
    first = placed.groupBy(F.col("_file").alias("_whole"), F.col("_sheet").alias("_of")).agg(F.min("_place").alias("_first"))
    # A sheet's header takes one of its rows.
    part = F.floor((F.col("_place") - F.col("_first")) / (max_rows - 1)) + 1
    name = F.when(part == 1, F.col("_file")).otherwise(F.concat(
        F.regexp_replace("_file", r"\.xlsx$", ""), F.lit(".part"), part.cast("string"), F.lit(".xlsx")))
    return (placed.join(first, (F.col("_file") == F.col("_whole")) & (F.col("_sheet") == F.col("_of")))
            .withColumn("_file", name).drop("_whole", "_of", "_first", "_place"))


def order_by_cols(order_by: Sequence):
    return [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order_by)]


def _manifest_batch(rows):
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
         pa.array([r[2] for r in rows], pa.int64())], names=["file_name", "sheet", "rows"])


def read_sheet(path: str, sheet_index: int = 1) -> list[list]:
    """Read a sheet written by this module back as rows of text/number cells
    (for checks; reads one file on the caller)."""
    import xml.etree.ElementTree as ET
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(path) as z:
        root = ET.fromstring(z.read(f"xl/worksheets/sheet{sheet_index}.xml"))
    out = []
    for row in root.find("m:sheetData", ns):
        cells = {}
        for c in row:
            ref = c.get("r")
            col = 0
            for ch in ref:
                if ch.isalpha():
                    col = col * 26 + ord(ch) - 64
            t = c.find("m:is/m:t", ns)
            v = c.find("m:v", ns)
            cells[col - 1] = t.text if t is not None else (v.text if v is not None else None)
        width = max(cells) + 1 if cells else 0
        out.append([cells.get(i) for i in range(width)])
    return out


def export_sheet(df: DataFrame, target: str, sheet: SheetSpec, file_name: str | None = None,
                 shard_by: str | None = None, order_by: Sequence = ()) -> DataFrame:
    """One sheet per workbook: a single file, or one file per ``shard_by`` value."""
    return export_workbooks(df, target, [sheet], file_col=shard_by, file_name=file_name, order_by=order_by)


def export_workbook(df: DataFrame, target: str, sheets: Sequence[SheetSpec], sheet_col: str, file_name: str,
                    order_by: Sequence = ()) -> DataFrame:
    """Several sheets (rows tagged by ``sheet_col``) in one workbook, in sheet order."""
    return export_workbooks(df, target, sheets, file_name=file_name, sheet_col=sheet_col, order_by=order_by)


def export_formatted_sheet(df: DataFrame, target: str, name: str, columns: Sequence[str], headers: Sequence[str],
                           currency: Sequence[str] = (), widths: dict | None = None, file_name: str | None = None,
                           shard_by: str | None = None, order_by: Sequence = ()) -> DataFrame:
    """A sheet with currency-formatted columns and fixed column widths (by header)."""
    spec = SheetSpec(name, tuple(columns), tuple(headers), tuple(currency), dict(widths or {}))
    return export_sheet(df, target, spec, file_name, shard_by, order_by)
