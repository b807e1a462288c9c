"""Migrate snapshots from the legacy `<root>/<year-day-month>/<entry>` layout into the lake.

These folder names don't sort chronologically, and many also parse as a different ISO date:
2021-08-05 means 8 May. The legacy folders are never modified.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, to_date
from pyspark.sql.types import StructType

from tillhouse.operators.type_inference import infer_column_casts
from tillhouse.runtime.files import FileSystem
from tillhouse.runtime.frames import create_literal_df, union_all
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.storage import formats
from tillhouse.storage.lake import Layer

OLD_LABEL_FORMAT = "%Y-%d-%m"


def migrate_snapshots(
    legacy_root: str,
    layer: Layer,
    table: str,
    entry_name: str | None = None,
    file_format: str = formats.PARQUET,
    schema: StructType | None = None,
) -> DataFrame:
    """Copy each legacy snapshot of a table, unchanged, to the partition for its ISO run date.

    `entry_name` is the table's file or folder inside each dated folder and defaults to the table
    name; for raw snapshots it may be "clients.csv" or "out_of_stock.json". Their types are
    inferred unless a `schema` is given. Dates that already exist in the layer are skipped.

    Returns one row per `old_label` with the actual `run_date`, the stored `row_count`, and a
    `misleading` flag for labels that also parse as a different ISO date.
    """
    entry_name = entry_name or table
    fs = FileSystem(layer.spark, legacy_root)
    dates_by_label = {
        label: day
        for label in fs.names(legacy_root)
        if (day := _parse_date_label(label, OLD_LABEL_FORMAT))
        and fs.exists(f"{legacy_root}/{label}/{entry_name}")
    }
    existing_dates = set(layer.dates(table))
    pending_labels = [
        label for label, day in dates_by_label.items() if day not in existing_dates
    ]
    if pending_labels:
        paths = [f"{legacy_root}/{label}/{entry_name}" for label in pending_labels]
        snapshots_df = _read_with_dates(layer.spark, paths, file_format, schema)
        written_dates = layer.write_dates(table, snapshots_df, regroup=False)
        for empty_date in {dates_by_label[label] for label in pending_labels} - set(
            written_dates
        ):
            layer.write(table, empty_date, snapshots_df.drop("run_date").limit(0))
    folders_df = create_literal_df(
        layer.spark,
        [
            (name, day, _parse_date_label(name, "%Y-%m-%d") not in (None, day))
            for name, day in dates_by_label.items()
        ],
        "old_label string, run_date date, misleading boolean",
    )
    report_df = folders_df.join(
        layer.row_counts(table, list(dates_by_label.values())), "run_date"
    )
    return report_df.select("old_label", "run_date", "row_count", "misleading")


def _read_with_dates(
    spark: SparkSession, paths: list[str], file_format: str, schema: StructType | None
) -> DataFrame:
    """Read all paths, adding a `run_date` column parsed from each dated folder's name."""
    is_csv = file_format == formats.CSV
    separators = run_concurrently(
        spark, lambda path: formats.line_end(spark, path) if is_csv else "", paths
    )
    date_label = regexp_extract("_metadata.file_path", r".*/(\d{4}-\d\d-\d\d)/", 1)

    def read_with_separator(line_separator: str) -> DataFrame:
        reader = formats.create_reader(
            spark, file_format, schema, line_separator
        ).option("mergeSchema", True)
        df = reader.load(
            [path for path, sep in zip(paths, separators) if sep == line_separator]
        )
        return df.withColumn("run_date", to_date(date_label, "yyyy-dd-MM"))

    snapshots_df = union_all(map(read_with_separator, set(separators)))
    if is_csv and schema is None:
        return snapshots_df.select(
            *infer_column_casts(snapshots_df.drop("run_date")), "run_date"
        )
    return snapshots_df


def _parse_date_label(label: str, date_format: str) -> date | None:
    """Parse a zero-padded date label, returning None if it does not match `date_format`."""
    try:
        parsed_date = datetime.strptime(label, date_format).date()
    except ValueError:
        return None
    return parsed_date if parsed_date.strftime(date_format) == label else None
