"""Plain Python reference implementation of upload validation and loading, for the Spark tests."""

import csv
import io
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime

from tests.support import collect_rows, run_sql
from tillroll.functions.cells import MISSING_MARKERS
from tillroll.schemas import DATASET_SCHEMAS


@dataclass
class Upload:
    upload_id: int
    received_at: datetime
    dataset: str | None
    verdict: str
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def too_long(self) -> int:
        return sum(len(record) > len(self.header) for record in self.records)

    def too_short(self) -> int:
        return sum(len(record) < len(self.header) for record in self.records)

    def loaded(self) -> list[tuple]:
        valid_records = [
            dict(zip(self.header, r))
            for r in self.records
            if len(r) <= len(self.header)
        ]
        return [
            tuple(
                _parse_cell(name, record.get(name, ""))
                for name in DATASET_SCHEMAS[self.dataset].names
            )
            for record in valid_records
        ]


def read_uploads(data_dir: str) -> list[Upload]:
    rows = collect_rows(run_sql(data_dir, "FROM csv_uploads"))
    return [Upload(*row[:3], *_parse_upload(*row[2:])) for row in rows]


def expected_loaded_rows(uploads: list[Upload], dataset: str) -> list[tuple]:
    dataset_uploads = [upload for upload in uploads if upload.dataset == dataset]
    return [
        (upload.upload_id, *row)
        for upload in dataset_uploads
        for row in upload.loaded()
    ]


def expected_intake_log(uploads: list[Upload]) -> list[tuple]:
    log = defaultdict(Counter)
    for upload in uploads:
        key = upload.received_at.date(), upload.dataset, upload.verdict
        log[key].update(
            files=1, loaded=len(upload.loaded()), rejected=upload.too_long()
        )
    return [
        (*key, counts["files"], counts["loaded"], counts["rejected"])
        for key, counts in log.items()
    ]


def _parse_upload(dataset: str | None, content: str | None) -> tuple:
    if dataset not in DATASET_SCHEMAS:
        return ("unknown_dataset",)
    if content is None:
        return ("missing",)
    buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
    records = [record for record in csv.reader(buffer) if record]
    if len(records) < 2:
        return ("header_only" if records else "empty",)
    if not set(DATASET_SCHEMAS[dataset].names) <= set(records[0]):
        return ("missing_columns",)
    return "ok", records[0], records[1:]


def _parse_cell(column_name: str, cell: str) -> str | float | None:
    if cell in MISSING_MARKERS:
        return None
    if column_name not in ("amount", "unit_price"):
        return cell
    try:
        number = float(cell)
    except ValueError:
        return None
    return number if math.isfinite(number) else None
