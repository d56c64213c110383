"""CSV intake: parse delivered CSV files into typed tables, quarantine records
whose field count is wrong, and round-trip tables through headed CSV.

A delivery arrives as text records (file_name, record_no, record_text), record
0 of each file being its header. Parsing is a per-record projection (regex
field split, unquoting, missing-value tokens) plus one pairing of each record
with its file's header, so files of any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.operators.cleaning import pack_list
from featurekit.plans.common import HOLDOUT, INTAKE, applications
from featurekit.plans.selection import selection_job
from featurekit.presets import DOCUMENT_FLAG_COLS
from featurekit.session import materialize
from featurekit.sources.csv import (
    csv_scan,
    csv_sink,
    field_count_mismatches,
    null_tokens,
    parse_records,
    split_fields,
    typed_records,
)
from featurekit.sources.scratch import scratch_dir
from featurekit.sources.tables import read_table

#: Rows of a preview.
PREVIEW_ROWS = 1000


def intake_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, INTAKE)


def parse_intake(records: DataFrame, schema=None) -> tuple[DataFrame, DataFrame]:
    """(typed table, quarantine) for a delivery; the quarantine keeps the raw text."""
    typed, data = typed_records(records, schema)
    quarantine = field_count_mismatches(data)
    return typed, quarantine


def ingest_intake_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record of the delivered files as a typed row, types inferred from the text."""
    typed, _ = parse_intake(intake_records(spark, base_dir))
    flags = [c for c in DOCUMENT_FLAG_COLS if c in typed.columns]
    return pack_list(typed, flags, "flag_documents") if flags else typed


def quarantine_truncated_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered records whose field count differs from their file's header."""
    data, _ = parse_records(intake_records(spark, base_dir), names=[])
    quarantine = field_count_mismatches(data)
    return quarantine.select("file_name", "record_no", "field_count", "expected_count")


def run_ingest_intake(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Parse the delivery, write the typed table and the quarantined records with their raw text."""
    typed, quarantine = parse_intake(intake_records(spark, base_dir))
    typed.write.mode("overwrite").parquet(out_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return typed


def declared_intake(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivery parsed with the holdout table's declared schema, and its quarantine."""
    schema = applications(spark, base_dir, HOLDOUT).schema
    return parse_intake(intake_records(spark, base_dir), schema)


def select_intake_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature selection over the parsed delivery (truncated records padded with missing)."""
    typed, _ = declared_intake(spark, base_dir)
    return selection_job(typed.drop("file_name", "record_no"))


def holdout_csv_round_trip(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the holdout as headed CSV and read it back by name with its own schema."""
    hold = applications(spark, base_dir, HOLDOUT)
    path = work_dir or scratch_dir(spark, "csv-round-trip")
    csv_sink(hold, path)
    back = csv_scan(spark, path, hold.schema, multiline=True, exact_text=True)
    return pack_list(back, DOCUMENT_FLAG_COLS, "flag_documents")


HOLDOUT_CSV_ROUND_TRIP_SQL = (
    "SELECT * EXCLUDE (" + ", ".join(DOCUMENT_FLAG_COLS) + "), [" + ", ".join(DOCUMENT_FLAG_COLS)
    + "] AS flag_documents FROM holdout_applications"
)


# Field counts from the commas left after removing every quoted run.
QUARANTINE_TRUNCATED_CSV_RECORDS_SQL = """
WITH r AS (SELECT file_name, record_no,
                  regexp_replace(record_text, '"[^"]*"', '', 'g') AS bare FROM intake_csv_records),
n AS (SELECT file_name, record_no, CAST(length(bare) - length(replace(bare, ',', '')) + 1 AS BIGINT) AS fields FROM r),
h AS (SELECT file_name, fields AS expected_count FROM n WHERE record_no = 0)
SELECT n.file_name, n.record_no, n.fields AS field_count, h.expected_count
FROM n JOIN h USING (file_name) WHERE n.record_no <> 0 AND n.fields <> h.expected_count
"""


def run_select_intake(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Select the features of the parsed delivery, write them, and set field-count mismatches aside."""
    typed, quarantine = declared_intake(spark, base_dir)
    selected = selection_job(typed.drop("file_name", "record_no"))
    csv_sink(selected, out_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return selected


def first_records(spark: SparkSession, path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` records of a CSV delivery in the order in which they stand in its files.

    ``path`` has a folder ``file_name=NAME`` for each headed file; files come in
    binary order of their names. A record's place is that of its file block and
    its turn within it, so the order holds however files are split for reading.
    Each task keeps its own first ``n``. Returns row_no, file_name, record_no
    (within the file, from 1) and fields, as texts; missing-value tokens are
    null. Blank lines are no records.
    """
    whole_line = {"header": True, "sep": "\u0001", "quote": "", "nullValue": "\u0000", "encoding": "UTF-8"}
    lines = spark.read.schema("record_text string, file_name string").options(**whole_line).csv(path)
    place = ["file_name", "file_path", "block", "turn"]
    placed = lines.select(
        "record_text", "file_name", "_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("turn")
    )
    first = placed.orderBy(*place).limit(n)
    record_no = F.row_number().over(Window.partitionBy("file_name").orderBy(*place))
    numbered = first.select(F.row_number().over(Window.orderBy(*place)).cast("long").alias("row_no"), "file_name", record_no.cast("long").alias("record_no"), "record_text")
    return numbered.select("row_no", "file_name", "record_no", F.transform(split_fields(F.col("record_text")), lambda field: null_tokens(field)).alias("fields"))


def write_preview(spark: SparkSession, path: str, out_path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Write the `first_records` of a delivery as one headed CSV in ``out_path``_``n``; returns them.

    Columns are named by the header of the first file.
    """
    found = materialize(first_records(spark, path, n))
    names = [c for c in csv_scan(spark, path, infer=False).columns if c != "file_name"]
    columns = [F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)]
    csv_sink(found.orderBy("row_no").select("file_name", "record_no", *columns), f"{out_path}_{n}", single_file=True)
    return found
