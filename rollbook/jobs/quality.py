"""Quarantine rows with values that would silently be cast to null."""

import posixpath

from pyspark.sql import DataFrame

from rollbook import storage
from rollbook.plans.audits import count_invalid_values, quarantine_invalid_rows
from rollbook.schemas import KINDS, Extracts
from rollbook.sinks.publish import publishing


def publish_quarantine(extracts: Extracts, output: str) -> DataFrame:
    """Split each extract into `<output>/checked/<kind>/clean` and `.../quarantine`.

    A row is cast and written to `clean` if all its values are castable or blank; otherwise it is
    written raw to `quarantine`. Returns invalid value counts from the stored quarantine tables.
    """
    location = posixpath.join(output, "checked")
    tables = {}
    for kind, extract in zip(KINDS, extracts):
        tables[f"{kind}/clean"], tables[f"{kind}/quarantine"] = quarantine_invalid_rows(
            extract
        )
    with publishing(extracts.fees.sparkSession, location) as staging_dir:
        storage.write_tables(tables, staging_dir)

    def read_table(name: str) -> DataFrame:
        return storage.read_materialized(tables[name], posixpath.join(location, name))

    return count_invalid_values(
        {kind: read_table(f"{kind}/quarantine") for kind in KINDS}
    )
