"""Register a folder of invoice files as a temporary view and report line counts by country in SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import exports
from patronage.sources.text_files import read_text_lines

logger = logging.getLogger(__name__)

DEFAULT_TABLE = "invoice_records"

COUNTRY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY country NULLS FIRST) AS position, country, line_count
FROM (
    SELECT country, count(invoice_no) AS line_count
    FROM IDENTIFIER(:table)
    GROUP BY country
    ORDER BY country NULLS FIRST
    LIMIT :countries
)
"""


def report_countries(
    spark: SparkSession,
    input_folder: str,
    view_name: str = DEFAULT_TABLE,
    max_countries: int = 10,
) -> DataFrame:
    """Count invoice lines for the first ``max_countries`` countries, ordered by name.

    The parsed records remain queryable in the session as the temporary view ``view_name``.
    """
    records = exports.records(
        read_text_lines(spark, input_folder), exports.INVOICE_EXPORT
    ).drop("line_id")
    records.createOrReplaceTempView(view_name)
    logger.info("%s has the schema %s", view_name, records.schema.simpleString())
    return spark.sql(
        COUNTRY_COUNTS_SQL, args={"table": view_name, "countries": max_countries}
    )
