"""Raw ';'-separated Latin-1 export files: lines, classification, parsing, typing.

The files are read with Spark's text source, which keeps each line's raw bytes;
``decode(cast(value as binary), 'ISO-8859-1')`` turns them into exact Latin-1
text, and only '\\n' breaks lines (a carriage return before it is dropped).
Lines are numbered per file without a global sort (see
``operators.ordering.with_line_numbers``), so a file of any size is split
across tasks. Fields are parsed with Spark's own CSV parser (``from_csv``) on
lines already known to have the header's field count.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import presets
from lakeforge.functions import columns as C
from lakeforge.operators.ordering import ordinal_within, with_line_numbers
from lakeforge.sources.paths import decoded
from lakeforge.sources.scratch import materialize

HEAD_RANGE = 10_000


def read_export_lines(spark: SparkSession, path: str | Sequence[str], encoding: str = presets.CSV_ENCODING,
                      objects: str = "file", stage: bool = True) -> DataFrame:
    """Physical lines of export files as (file_name, line_no, line).

    ``path`` may be a file, a folder of files or a glob (or a list of them).
    With ``objects="file"`` every file is one export; with ``objects="folder"``
    every folder of part files (as Spark writes them) is one export named after
    the folder, its parts taken in name order. With ``stage`` the numbered lines
    are written once to the shared scratch folder and read back, so classifying
    and parsing them does not repeat the text scan.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths)
    file_path = F.col("_metadata.file_path")
    if objects == "folder":
        name = F.element_at(F.split(file_path, "/"), -2)
        obj = F.regexp_extract(file_path, r"^(.*)/[^/]*$", 1)
        order = F.concat(file_path, F.lit("\u0000"), F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"))
    else:
        name = F.col("_metadata.file_name")
        obj = file_path
        order = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    scanned = raw.select(
        F.regexp_replace(F.decode(F.col("value").cast("binary"), encoding), r"\r\z", "").alias("line"),
        decoded(name).alias("file_name"),
        obj.alias("_object"),
        order.alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = with_line_numbers(scanned, "_object", "_split", "_seq", "line_no")
    out = numbered.select("file_name", "line_no", "line")
    if stage:
        out = materialize(spark, out, "export_lines")
    return out


def field_count(line: F.Column, sep: str = presets.CSV_SEPARATOR) -> F.Column:
    """Number of fields: separators outside double-quoted sections, plus one.

    Quoted sections (a doubled quote inside one simply splits it in two adjacent
    sections) are removed before counting separators.
    """
    outside = F.when(F.contains(line, F.lit('"')), F.regexp_replace(line, r'"[^"]*"', "")).otherwise(line)
    return (F.length(outside) - F.length(F.replace(outside, F.lit(sep), F.lit(""))) + 1).cast("bigint")


def classify_lines(lines: DataFrame, sep: str = presets.CSV_SEPARATOR) -> DataFrame:
    """Add ``kind`` (header, data, blank, repeated_header, too_few_fields,
    too_many_fields) and ``field_count`` to every line, against its file's header."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header"), field_count(F.col("line"), sep).alias("_width"))
    j = lines.join(materialize(lines.sparkSession, headers, "headers"), "file_name", "left")
    n = field_count(F.col("line"), sep)
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(F.col("line") == "", "blank")
            .when(F.col("line") == F.col("_header"), "repeated_header")
            .when(n < F.col("_width"), "too_few_fields")
            .when(n > F.col("_width"), "too_many_fields")
            .otherwise("data"))
    return j.select("file_name", "line_no", "line", F.col("_header").alias("header"), kind.alias("kind"),
                    F.when(F.col("line") == "", F.lit(0).cast("bigint")).otherwise(n).alias("field_count"))


def malformed_lines(lines: DataFrame, sep: str = presets.CSV_SEPARATOR) -> DataFrame:
    """Lines other than the header that give no data row, with the reason."""
    c = classify_lines(lines, sep)
    return c.filter(~F.col("kind").isin("header", "data")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason"), "field_count")


def header_names(lines: DataFrame, sep: str = presets.CSV_SEPARATOR) -> list[str]:
    """Column names from the header line; every file must share one header."""
    heads = [r["line"] for r in lines.filter(F.col("line_no") == 1).select("line").distinct().limit(2).collect()]
    if not heads:
        return []
    if len(heads) > 1:
        raise ValueError("export files have different headers; convert them separately")
    return heads[0].split(sep)


def header_fields(header: str, sep: str = presets.CSV_SEPARATOR) -> list[str]:
    """Column names of one header line, which may be quoted like any field."""
    return next(csv.reader([header], delimiter=sep), [])


def split_fields(data_lines: DataFrame, names: Sequence[str], sep: str = presets.CSV_SEPARATOR,
                 missing: Sequence[str] = presets.MISSING_TOKENS, wanted: Sequence[str] | None = None) -> DataFrame:
    """Parse data lines into one text column per header name; missing tokens -> null.

    Quotes enclose fields holding the separator or quotes, and a doubled quote
    inside them stands for one quote. With ``wanted``, only those columns that the
    header has are returned, in that order; a name that it repeats means its first field.
    """
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(names))])
    opts = {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE", "nullValue": "\u0000",
            "emptyValue": ""}
    parsed = data_lines.withColumn("_f", F.from_csv(F.col("line"), schema.toDDL(), opts))
    keep = [c for c in data_lines.columns if c != "line"]
    places = list(enumerate(names)) if wanted is None else [(names.index(n), n) for n in wanted if n in names]
    return parsed.select(*keep, *[
        F.when(~F.col(f"_f.f{i}").isin(list(missing)), F.col(f"_f.f{i}")).alias(n) for i, n in places])


def type_fields(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text fields to the types of ``schema`` (fields absent from it stay text).

    Integers must be digits with an optional sign, numbers follow the decimal /
    exponent / infinity rule, booleans are true/false in any case; other text
    gives null for a non-text target type.
    """
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        t = types.get(c)
        if t is None or isinstance(t, T.StringType):
            out.append(col.alias(c))
        elif isinstance(t, T.IntegralType):
            out.append(F.when(F.trim(col).rlike(C.INTEGER_PATTERN), F.trim(col)).try_cast(t).alias(c))
        elif isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            out.append(F.when(F.trim(col).rlike(C.NUMBER_PATTERN), F.trim(col)).try_cast(t).alias(c))
        elif isinstance(t, T.BooleanType):
            out.append(F.when(F.lower(col) == "true", True).when(F.lower(col) == "false", False).alias(c))
        else:
            out.append(col.try_cast(t).alias(c))
    return text.select(*out)


def infer_types(text: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer one type per column over all rows, in one aggregation pass.

    bigint if every non-null value is an optional sign and digits, else double
    if every one is a number, else boolean if every one is True/False (as True,
    TRUE or true), else string; a column with no value is double.
    """
    bool_forms = ["True", "TRUE", "true", "False", "FALSE", "false"]
    aggs = []
    for n in names:
        col = F.col(f"`{n}`")
        aggs += [F.count(col).alias(f"{n}__nn"),
                 F.count(F.when(col.rlike(C.INTEGER_PATTERN), 1)).alias(f"{n}__int"),
                 F.count(F.when(col.rlike(C.NUMBER_PATTERN), 1)).alias(f"{n}__num"),
                 F.count(F.when(col.isin(bool_forms), 1)).alias(f"{n}__bool"),
                 F.count(F.lit(1)).alias(f"{n}__rows")]
    wide = text.agg(*aggs)
    structs = []
    for i, n in enumerate(names, start=1):
        nn, rows = F.col(f"{n}__nn"), F.col(f"{n}__rows")
        t = (F.when(nn == 0, "double").when(F.col(f"{n}__int") == nn, "bigint")
             .when(F.col(f"{n}__num") == nn, "double").when(F.col(f"{n}__bool") == nn, "boolean")
             .otherwise("string"))
        structs.append(F.struct(F.lit(n).alias("column_name"), F.lit(i).cast("bigint").alias("position"),
                                t.alias("inferred_type"), (rows - nn).alias("null_count")))
    return wide.select(F.explode(F.array(*structs)).alias("a")).select("a.*")


INFERRED_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(),
                  "boolean": T.BooleanType(), "string": T.StringType()}


def schema_from_inference(inferred: DataFrame) -> T.StructType:
    """A StructType from ``infer_types`` output (one small row per column)."""
    rows = sorted(inferred.collect(), key=lambda r: r["position"])
    return T.StructType([T.StructField(r["column_name"], INFERRED_TYPES[r["inferred_type"]]) for r in rows])


def data_lines(lines: DataFrame, sep: str = presets.CSV_SEPARATOR) -> DataFrame:
    """The lines that hold a data row, as they are."""
    return classify_lines(lines, sep).filter(F.col("kind") == "data").select("file_name", "line_no", "line")


def row_parser(lines: DataFrame, schema: T.StructType | None = None,
               sep: str = presets.CSV_SEPARATOR) -> Callable[[DataFrame], DataFrame]:
    """A function that replaces the ``line`` of data lines by its typed fields and keeps all other columns.

    Without ``schema`` the types are inferred once over all data rows of ``lines``.
    """
    names = header_names(lines, sep)
    if schema is None:
        text = split_fields(data_lines(lines, sep), names, sep)
        schema = schema_from_inference(infer_types(text.select(*[F.col(f"`{n}`") for n in names]), names))
    return lambda data: type_fields(split_fields(data, names, sep), schema)


def scan_exports(lines: DataFrame, schema: T.StructType | None = None,
                 sep: str = presets.CSV_SEPARATOR) -> DataFrame:
    """Typed data rows of export lines, with file_name and line_no.

    Without ``schema`` the types are inferred once over all data rows.
    """
    return row_parser(lines, schema, sep)(data_lines(lines, sep))


def number_rows(rows: DataFrame, name: str = "row_in_file") -> DataFrame:
    """Number data rows 1, 2, ... per file in line order (exact, no global sort)."""
    return ordinal_within(rows, ["file_name"], "line_no", name)


def head_rows(rows: DataFrame, n: int = presets.HEAD_ROWS) -> DataFrame:
    """The first ``n`` data rows of every file, in file order.

    Data lines are first counted per range of lines. Only the ranges that hold one of the first
    ``n`` are parsed and numbered; all others are merely counted.
    """
    line_range = F.floor(F.col("line_no") / HEAD_RANGE)
    earlier = Window.partitionBy("_file").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col("file_name").alias("_file"), line_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    first = materialize(rows.sparkSession, counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
                        .filter(F.col("_before") < n).select("_file", "_range"), "head-ranges")
    near = rows.join(first, (F.col("file_name") == F.col("_file")) & (line_range == F.col("_range")), "left_semi")
    return number_rows(near).filter(F.col("row_in_file") <= n)


def assign_chunks(rows: DataFrame, rows_per_chunk: int = presets.ROWS_PER_CHUNK) -> DataFrame:
    """Number each file's data rows and cut them into chunks of consecutive rows."""
    numbered = number_rows(rows, "_r")
    return numbered.withColumns({
        "chunk": (F.floor((F.col("_r") - 1) / rows_per_chunk) + 1).cast("bigint"),
        "row_in_chunk": (((F.col("_r") - 1) % rows_per_chunk) + 1).cast("bigint"),
    }).drop("_r")
