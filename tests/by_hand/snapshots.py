"""Row-by-row reference implementation of raw file parsing, cleaning and snapshot loading."""

import csv
import io
import math
import re
from datetime import datetime
from decimal import Decimal

from leaselake.functions.conversion import NA_VALUES
from leaselake.schema import CLEANED_SCHEMA, FIELDS
from tests.support import records


def parse_number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return (
        value
        if math.isfinite(value) and text.strip().isascii() and "_" not in text
        else None
    )


def parse_compact_date(text):
    try:
        return (
            datetime.strptime(text, "%Y%m%d").date()
            if re.fullmatch("[0-9]{8}", text or "")
            else None
        )
    except ValueError:
        return None


def _cast_field(field, text):
    data_type = CLEANED_SCHEMA[field]
    value = parse_number(text)
    if text is None or text in NA_VALUES:
        return None
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_compact_date(text.strip().split(".")[0])
    if value is None:
        return None
    if data_type == "int":
        return int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None
    return float(round(Decimal(text.strip()), 2)) if field == "unit_price" else value


def clean_rows(raw_rows):
    """Cast and deduplicate raw rows, which must already be in source order."""
    distinct_rows = {}
    for row in raw_rows:
        raw_values = {
            field: None if row[field] is None else str(row[field]) for field in FIELDS
        }
        typed_row = {"snapshot_date": row["snapshot_date"]} | {
            f: _cast_field(f, raw_values[f]) for f in FIELDS
        }
        distinct_rows.setdefault(
            tuple(typed_row.values()), {"row_id": len(distinct_rows), **typed_row}
        )
    return list(distinct_rows.values())


def select_effective_uploads(files):
    """Return the latest upload per path as (file ID, snapshot date, header, records).

    Uploads with no records or no valid date in their path are ignored.
    """
    latest_by_path = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        text = file["csv_text"].removeprefix("\N{BYTE ORDER MARK}")
        csv_rows = [
            cells for cells in csv.reader(io.StringIO(text, newline="")) if cells
        ]
        snapshot_date = parse_compact_date([*file["file_path"].split("/"), ""][1])
        if snapshot_date and len(csv_rows) > 1:
            latest_by_path[file["file_path"]] = (
                file["file_id"],
                snapshot_date,
                csv_rows[0],
                csv_rows[1:],
            )
    return sorted(latest_by_path.values())


def read_raw_rows(files):
    """Return the uploads' raw rows in order, and the positions of records with too many fields."""
    rows, malformed_positions = [], []
    for file_id, snapshot_date, header, csv_rows in select_effective_uploads(files):
        for record_no, cells in enumerate(csv_rows, 1):
            record = {
                name: cell for name, cell in zip(header, cells) if cell not in NA_VALUES
            }
            position = {"file_id": file_id, "record_no": record_no}
            if len(cells) > len(header):
                malformed_positions.append(position)
            else:
                rows.append(
                    {
                        **position,
                        "snapshot_date": snapshot_date,
                        **{f: record.get(f) for f in FIELDS},
                    }
                )
    return rows, malformed_positions


def overwrite_date_partitions(existing_rows, new_rows):
    overwritten_dates = {row["snapshot_date"] for row in new_rows}
    next_row_id = max(row["row_id"] for row in existing_rows) + 1
    renumbered_rows = [
        row | {"row_id": next_row_id + row["row_id"]} for row in new_rows
    ]
    return [
        row for row in existing_rows if row["snapshot_date"] not in overwritten_dates
    ] + renumbered_rows
