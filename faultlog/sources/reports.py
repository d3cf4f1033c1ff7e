"""Read and write the CSV report shown on the status page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.runtime.jvm import HadoopPath
from faultlog.sources.folders import scan_file_catalog
from faultlog.sources.named_files import land_files
from faultlog.sources.store import CSV_OPTIONS

# The header is "cause, downtime"; the space is part of the second column name.
REPORT_HEADER = ("cause", " downtime")

MACHINE_REPORT_NAME = "report.csv"


def write_report(report: DataFrame, dest: str) -> str:
    """Overwrite ``<dest>/report`` with the columns ``cause`` and ``downtime``; return that path."""
    path = f"{dest}/report"
    rows = report.select("cause", "downtime").toDF(*REPORT_HEADER)
    rows.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return path


def write_machine_reports(reports: DataFrame, dest: str) -> None:
    """Overwrite ``<dest>/machine_id=<id>/report.csv`` with each machine's single row.

    Tasks commit their own files, which avoids a driver-side rename per machine.
    A machine with an existing report but no current row gets a header-only report.
    """
    spark = reports.sparkSession
    csv_row = F.concat(
        F.to_csv(F.struct("cause", "downtime"), CSV_OPTIONS), F.lit("\n")
    )
    rows = reports.select("machine_id", csv_row.alias("row"))
    if HadoopPath(spark, dest).exists():
        existing_reports = scan_file_catalog(spark, dest).filter(
            F.col("file_name") == MACHINE_REPORT_NAME
        )
        rows = rows.join(existing_reports.select("machine_id"), "machine_id", "full")
    content = F.concat_ws("", F.lit(",".join(REPORT_HEADER) + "\n"), "row")
    land_files(
        rows.withColumns({"file_name": F.lit(MACHINE_REPORT_NAME), "content": content}),
        dest,
    )


def scan_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as string columns ``cause`` and ``downtime``; a header mismatch is an error."""
    schema = ", ".join(f"`{name}` string" for name in REPORT_HEADER)
    report = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(path, schema)
    return report.withColumnsRenamed(
        {name: name.strip() for name in REPORT_HEADER}
    ).fillna("")
