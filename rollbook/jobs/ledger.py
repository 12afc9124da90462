"""Remove reversed charges from the fee ledger before it is used for reporting."""

import posixpath

from pyspark.sql import DataFrame

from rollbook import storage
from rollbook.plans.reversals import (
    NettedLedger,
    net_out_reversals,
    compute_overstated_commission,
)
from rollbook.rules import TUITION_ENTRY
from rollbook.schemas import ESSENTIAL_CELLS
from rollbook.sinks.publish import publishing

LEDGER_FOLDER = "cleared_ledger"
REQUIRED_COLUMNS = (
    *ESSENTIAL_CELLS["fees"],
    "enrolment_status",
    *TUITION_ENTRY,
    "program_code",
)


def publish_cleared_ledger(fees: DataFrame, output: str) -> DataFrame:
    """Publish `<output>/cleared_ledger` and return its `overstated` commission table.

    The directory also contains the input split into `standing` and `cancelled` entries. Any report
    can use the `standing` table as its fees input.
    """
    spark = fees.sparkSession
    location = posixpath.join(output, LEDGER_FOLDER)
    with publishing(spark, location) as staging_dir, storage.workspace(
        spark
    ) as materialize:
        storage.write_tables(
            net_out_reversals(fees, materialize)._asdict(), staging_dir
        )
        ledger_tables = (
            storage.read_materialized(fees, f"{staging_dir}/{name}")
            for name in NettedLedger._fields
        )
        overstated = compute_overstated_commission(NettedLedger(*ledger_tables))
        overstated.write.parquet(f"{staging_dir}/overstated")
    return storage.read_materialized(overstated, f"{location}/overstated")
