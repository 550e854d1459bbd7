"""Batch ingestion of a table of uploaded CSV files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import DATASET_SCHEMAS
from tillroll.sources.folders import join_path
from tillroll.sources.uploads import (
    get_valid_records,
    get_rejected_records,
    parse_upload_records,
)

log = logging.getLogger(__name__)


def load_uploads(uploads: DataFrame, dataset: str, out_dir: str) -> DataFrame:
    """Return a dataset's valid uploaded records in its raw schema, each with its `upload_id`.

    Rejected files with their rejection reason, and records with too many fields, are written to
    `refused_<dataset>` so that the shops can be asked to resend them.
    """
    records = parse_upload_records(uploads.filter(F.col("dataset") == dataset))
    path = join_path(out_dir, f"refused_{dataset}")
    get_rejected_records(records).write.parquet(path, mode="overwrite")
    log.info("Refused %s files and records are in %s", dataset, path)
    return get_valid_records(records, dataset).select(
        "upload_id", *DATASET_SCHEMAS[dataset].names
    )
