"""Uploaded feature files: validation and parsing of CSV text held in a table.

Each upload is one row holding a whole CSV file.  All work on a file happens
inside its own row: the text is split into lines, the header is parsed once,
and data lines are exploded and parsed with Spark's CSV parser.  Files are
bounded in size, so no shuffle and no join is needed, and the number of
files only changes how many rows the executors process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import INTEGER_INPUTS, MODEL_INPUTS, UPLOAD_ID_COLUMNS

CSV_PARSE_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}


def max_header_width(uploads: DataFrame) -> int:
    """Upper bound on the fields of any header line (its commas plus one); at least one."""
    header = F.split(F.col("content"), "\r?\n").getItem(0)
    width = uploads.agg(F.max(F.size(F.split(header, ",", -1)))).first()[0]
    return max(int(width or 1), 1)


def _fields(line: Column, width: int, fill: str | None = None) -> Column:
    """A CSV line as an array of ``width`` text fields (extra fields dropped).

    Missing and empty fields are null, or ``fill`` when given.  Header arrays
    are filled with '' so that membership tests never meet a null, which
    would make ``array_contains`` answer null instead of false.
    """
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_PARSE_OPTIONS)
    fields = [parsed.getField(f"f{i}") for i in range(width)]
    if fill is not None:
        fields = [F.coalesce(f, F.lit(fill)) for f in fields]
    return F.array(*fields)


def _lines(uploads: DataFrame, width: int) -> DataFrame:
    lines = F.split(F.col("content"), "\r?\n")
    return uploads.select(
        "upload_id",
        lines.getItem(0).alias("header_line"),
        _fields(lines.getItem(0), width, fill="").alias("header"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: x != "").alias("data"),
    )


def missing_inputs(header: Column, required: Sequence[str] = MODEL_INPUTS) -> Column:
    """Required names absent from the header, in the required order; exact, case- and space-sensitive."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda name: ~F.array_contains(header, name))


def validate_uploads(
    uploads: DataFrame, required: Sequence[str] = MODEL_INPUTS, width: int | None = None, keep_header: bool = False
) -> DataFrame:
    """Per upload: accepted, the missing required names, the number of non-empty data lines and, if asked, the header."""
    width = width or max_header_width(uploads)
    parsed = _lines(uploads, width)
    missing = missing_inputs(F.col("header"), required)
    return parsed.select(
        "upload_id",
        (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing"),
        F.size("data").cast("long").alias("data_rows"),
        *(["header_line"] if keep_header else []),
    )


def _whole_number(text: Column) -> Column:
    """Integer from text such as '12' or '12.0'; anything else, or empty, is null."""
    dec = text.try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec.cast("decimal(38,0)").try_cast("bigint"))


def typed_input(text: Column, name: str) -> Column:
    """An uploaded cell as a whole number or double, as its column asks; null if it is neither."""
    return _whole_number(text) if name in INTEGER_INPUTS else text.try_cast("double")


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, name).cast("int")
    return F.when(idx > 0, F.element_at(fields, F.greatest(idx, F.lit(1))))


def parse_uploads(
    uploads: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, width: int | None = None, keep_line: bool = False
) -> DataFrame:
    """One typed row per non-empty data line of every accepted upload.

    Columns are matched to the header by exact name; the id comes from
    ``customer_id`` or else ``CustomerID``.  Whole-number inputs become
    bigint, the others double; an empty cell gives null.
    """
    width = width or max_header_width(uploads)
    parsed = _lines(uploads, width).where(F.size(missing_inputs(F.col("header"), inputs)) == 0)
    schema = ", ".join(f"f{i} string" for i in range(width))
    # Lines are parsed inside the array, before the explode: the generator
    # then emits parsed rows, so later column lookups cannot re-run the parser.
    items = F.transform(
        "data", lambda x: F.struct(x.alias("line"), F.from_csv(x, schema, CSV_PARSE_OPTIONS).alias("cells"))
    )
    rows = parsed.select("upload_id", "header", F.posexplode(items).alias("pos", "item"))
    fields = F.array(*[F.col("item.cells").getField(f"f{i}") for i in range(width)])
    rows = rows.select(
        "upload_id",
        "header",
        F.col("item.line").alias("line"),
        (F.col("pos") + 1).cast("int").alias("row_no"),
        fields.alias("fields"),
    )
    ident = F.coalesce(*[_field(F.col("fields"), F.col("header"), c) for c in UPLOAD_ID_COLUMNS])
    typed = [typed_input(_field(F.col("fields"), F.col("header"), c), c).alias(c) for c in inputs]
    extra = ["line"] if keep_line else []
    return rows.select("upload_id", "row_no", _whole_number(ident).alias("customer_id"), *typed, *extra)
