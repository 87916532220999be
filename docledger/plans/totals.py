"""Control totals for reconciling tables across pipeline stages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from docledger.functions.measures import zero_if_null
from docledger.plans.tables import TABLES
from docledger.schema import MONEY_SUM_TYPE, VALID

_STATUS_COLUMNS = ("validation_status", "line_validation_status")


def control_totals(
    tables: Mapping[str, DataFrame], qualities: Mapping[str, str]
) -> DataFrame:
    """Compute one row of totals per table, including empty tables, in a single aggregation."""
    projections, metadata_structs = [], []
    for name, df in tables.items():
        table = TABLES[name]
        status_column = next(
            (column for column in _STATUS_COLUMNS if column in df.columns), None
        )
        projections.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"CAST({table.id_column or 'NULL'} AS string) AS document_id",
                f"CAST({table.amount_column or 'NULL'} AS {MONEY_SUM_TYPE}) AS amount",
                f"{status_column or 'NULL'} = '{VALID}' AS is_valid",
            )
        )
        metadata = (
            name,
            qualities[name],
            table.id_column is not None,
            status_column is not None,
        )
        metadata_structs.append(struct(*map(lit, metadata)))

    combined = reduce(DataFrame.union, projections)
    totals = combined.groupBy("table_name").agg(
        count("*").alias("rows"),
        count_distinct("document_id").alias("documents"),
        count_if("is_valid").alias("valid"),
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("amount_sum"),
    )
    table_metadata = combined.sparkSession.tvf.inline(array(*metadata_structs)).toDF(
        "table_name", "quality", "has_id", "has_status"
    )
    return table_metadata.join(totals, "table_name", "left").select(
        "table_name",
        "quality",
        zero_if_null("rows").alias("row_count"),
        when(col("has_id"), zero_if_null("documents")).alias("document_count"),
        when(col("has_status"), zero_if_null("valid")).alias("valid_count"),
        "amount_sum",
    )
