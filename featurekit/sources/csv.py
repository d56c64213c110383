"""Headed CSV: a sink, a by-name scan with a declared schema, and a parser for
CSV files delivered as text records.

Missing values are written as the empty field; quotes are doubled inside
quoted fields; white space is never trimmed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekit.functions import col
from featurekit.session import materialize

# Field texts read as missing: the empty field and the usual spreadsheet and
# dataframe spellings of "not available".
NA_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One field: a quoted run (quotes doubled inside) or anything up to the next comma.
# Written as an unrolled loop so long fields never recurse in the regex engine.
# A comma is put before the record, so that every field, also an empty first one, starts with one.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"(?i)^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?$|^[+-]?(?:inf|infinity)$"

# The reader's null marker: an unquoted empty field is read as this text and
# then as missing, while a quoted empty field stays the empty string.
READ_NULL_MARKER = "\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing earlier output.

    ``single_file`` is for small previews only: it funnels the rows through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False, infer: bool = True, exact_text: bool = False) -> DataFrame:
    """Read a headed CSV folder; columns are matched to ``schema`` by name.

    Fields are read as text first (Spark would apply a declared schema by
    position), then cast by name. An unquoted empty field is missing, and so are
    the missing-value tokens; with ``exact_text``, text columns keep these and
    a quoted empty field is the empty string. Without a schema, the missing-value tokens
    become missing and each column's type is inferred in one aggregate
    (integers, else numbers, else text; all-missing is double), unless
    ``infer`` is off.
    """
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if schema is None:
        if not infer:
            return raw
        text = raw.select(*[null_tokens(col(c)).alias(c) for c in raw.columns])
        types = infer_types(text.select(F.array(*map(col, text.columns))), text.columns)
        return text.select(
            *[(col(c) if isinstance(types[c], T.StringType) else col(c).try_cast(types[c])).alias(c) for c in text.columns]
        )
    have = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(
        *[
            (col(f.name) if exact_text and isinstance(f.dataType, T.StringType) else null_tokens(col(f.name)))
            .cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# --------------------------------------------------------------------------- text records


def split_fields(text: Column) -> Column:
    """The fields of one CSV record as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def null_tokens(f: Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """Missing where the field text is one of the missing-value tokens."""
    return F.when(f.isin(list(tokens)), F.lit(None).cast("string")).otherwise(f)


def computed_once(value: Column) -> Column:
    """``value`` as a column that is computed once for each row.

    Spark puts the expression of a plain column into every later expression that
    names it, also into functions that run for each element of an array.
    """
    return F.explode(F.array(value))


def split_records(records: DataFrame, lower_names: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split delivered CSV records into fields: (data records, headers).

    ``records`` has file_name, record_no and record_text; record 0 of each file
    is its header. The data records, with their ``fields``, are spread over all
    tasks, however large a file is; headers has file_name and header.
    """

    def split(some: DataFrame) -> DataFrame:
        return some.select("file_name", "record_no", "record_text", computed_once(split_fields(F.col("record_text"))).alias("fields"))

    headers = split(records.where(F.col("record_no") == 0)).select(
        "file_name",
        (F.transform("fields", lambda f: F.lower(f)) if lower_names else F.col("fields")).alias("header"),
    )
    return split(records.where(F.col("record_no") != 0).repartition("file_name", "record_no")), headers


def parse_records(records: DataFrame, names: Sequence[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Split delivered CSV records into fields and find the columns of each.

    Returns (data, names). ``names`` are the columns looked for, by default all of
    the delivery. data has file_name, record_no, record_text and fields; the
    ``expected_count`` of fields, which is null when the file's header is absent;
    and ``places``, where the field of each column stands, 0 if the file has none.
    """
    data, headers = split_records(records)
    names = header_names(headers) if names is None else list(names)
    places = F.transform(F.array(*map(F.lit, names)).cast("array<string>"), lambda name: F.array_position("header", name).cast("int"))
    layouts = headers.select("file_name", "header").select("file_name", F.size("header").cast("long").alias("expected_count"), computed_once(places).alias("places"))
    return data.join(layouts, "file_name", "left"), names


def header_names(headers: DataFrame) -> list[str]:
    """Every column name of a delivery once, by its first place in a header, however many layouts there are."""
    places = headers.select(F.posexplode("header").alias("place", "name")).groupBy("name").agg(F.min("place").alias("place"))
    return [r["name"] for r in places.orderBy("place", "name").collect()]


def named_fields() -> Column:
    """The fields of a record as texts in the order of its ``places``."""
    return F.transform(F.transform("places", lambda place: F.get("fields", place - 1)), lambda field: null_tokens(field))


def infer_types(texts: DataFrame, names: Sequence[str]) -> dict[str, T.DataType]:
    """bigint if every present value is an integer in its range, else double if all are numbers, else string.

    ``texts`` has one column, an array of the values of all ``names``. A column
    without present values is double. Values are counted by their place, so the
    work of a row is the same short code for every column.
    """
    counts = texts.select(F.posexplode(texts.columns[0]).alias("place", "x")).groupBy("place").agg(
        F.count("x").alias("present"),
        F.count_if(F.col("x").rlike(INTEGER_PATTERN) & F.col("x").try_cast("long").isNotNull()).alias("integers"),
        F.count_if(F.col("x").rlike(NUMBER_PATTERN)).alias("numbers"),
    )
    found = {r.place: r for r in counts.collect()}

    def kind(r) -> T.DataType:
        if r is None or r.numbers == r.present:
            return T.LongType() if r and r.present and r.integers == r.present else T.DoubleType()
        return T.StringType()

    return {name: kind(found.get(i)) for i, name in enumerate(names)}


def typed_records(records: DataFrame, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse delivered CSV records into a typed table keyed by file_name and record_no.

    With ``schema`` the named columns are cast to its types (by header name);
    otherwise types are inferred. Records of files without a header are not in
    the table. Returns (typed, data) where ``data`` still holds the raw fields
    for quarantine reports, and in ``unparsable`` whether some present field does
    not fit its declared type.
    """
    data, names = parse_records(records, None if schema is None else schema.names)
    data = data.select("*", computed_once(named_fields()).alias("texts")).drop("places")
    if schema is None:
        data = materialize(data)
        types = infer_types(data.select("texts"), names)
    else:
        types = {f.name: f.dataType for f in schema.fields}
    places: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        if not isinstance(types[name], T.StringType):
            places.setdefault(types[name].simpleString(), []).append(i)
    lost = F.lit(False)
    for kind, own in places.items():
        lost = lost | F.exists(F.array(*map(F.lit, own)), lambda i: F.get("texts", i).isNotNull() & F.get("texts", i).try_cast(kind).isNull())
    values = [F.get("texts", F.lit(i)).try_cast(types[name]).alias(name) for i, name in enumerate(names)]
    typed = data.where(F.col("expected_count").isNotNull()).select("file_name", "record_no", *values)
    return typed, data.withColumn("unparsable", lost)


def field_count_mismatches(data: DataFrame) -> DataFrame:
    """Data records to set aside: their field count differs from their file's header, the
    header is absent (``expected_count`` is null), or a field does not fit its declared type.
    """
    unparsable = F.col("unparsable") if "unparsable" in data.columns else F.lit(False)
    return data.select(
        "file_name",
        "record_no",
        "record_text",
        F.size("fields").cast("long").alias("field_count"),
        "expected_count",
        unparsable.alias("unparsable"),
    ).where(F.col("expected_count").isNull() | (F.col("field_count") != F.col("expected_count")) | F.col("unparsable"))


def wrong_field_counts(data: DataFrame) -> DataFrame:
    """The mismatches that can't be loaded: records without a header, or with another number of fields than it has."""
    found = field_count_mismatches(data)
    return found.where(F.col("expected_count").isNull() | (F.col("field_count") != F.col("expected_count")))
