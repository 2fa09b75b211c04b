"""Recovery of parseable records from a corrupt CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillbook.frames import union_all
from tillbook.functions.parsing import parse_field
from tillbook.plans.quarantine import quarantine_table_name
from tillbook.schema import CORRUPT_RECORD_COLUMN, Table
from tillbook.sources.records import detect_corruption, read_records, split_fields
from tillbook.sources.scratch import materialize, work_folder
from tillbook.sources.store import publish


def recover_csv(spark: SparkSession, path: str, table: Table, target: str) -> DataFrame:
    """Publish a file's well-formed records as a typed table and quarantine the rest unchanged.

    Returns one row per record with its key (the first field), its ``outcome`` and, if the outcome
    is ``sound``, its remaining values. Column constraints and foreign keys are not checked.
    """
    raw_record = col(CORRUPT_RECORD_COLUMN)
    classified_df = split_fields(read_records(spark, path), table).select(
        *[parse_field(field).alias(field.name) for field in table.fields],
        detect_corruption(raw_record, table).alias("outcome"),
        raw_record.alias("record"),
    )
    with work_folder(spark, "recovery") as scratch:
        classified_df = materialize(classified_df, f"{scratch.path}/records")
        valid_df = classified_df.filter(isnull("outcome")).select(*table.columns)
        corrupt_df = classified_df.filter(isnotnull("outcome")).select(
            table.key, "outcome", "record"
        )
        store = publish(
            spark,
            target,
            {table.name: valid_df, quarantine_table_name(table): corrupt_df},
        )
    recovered_df = store.read(table.name).withColumn("outcome", lit("sound"))
    return union_all(
        [store.read(quarantine_table_name(table)).drop("record"), recovered_df]
    )
