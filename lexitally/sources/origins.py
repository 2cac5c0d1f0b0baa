"""Provenance metadata stored in an output directory so that a restarted job can recognize it."""

import json

from pyspark.sql import SparkSession

from lexitally.sources import filesystem

_PROVENANCE_FILE = "_origin.json"


def write_provenance(
    spark: SparkSession, directory: str, **metadata: str | int
) -> None:
    """Write provenance `metadata` to a newly written output directory."""
    with filesystem.atomic_output_path(
        spark, f"{directory}/{_PROVENANCE_FILE}"
    ) as staging_path:
        filesystem.write_text(spark, staging_path, json.dumps(metadata))


def read_provenance(spark: SparkSession, directory: str) -> dict[str, str | int]:
    """Return the provenance metadata in `directory`, or an empty dict if there is none."""
    path = f"{directory}/{_PROVENANCE_FILE}"
    return (
        json.loads(filesystem.read_text(spark, path))
        if filesystem.exists(spark, path)
        else {}
    )
