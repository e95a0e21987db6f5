"""Exploratory profiling of contacts by subscription outcome."""

import logging

from pyspark.sql import DataFrame

from patronage.operators.contacts import SUBSCRIPTION, Outcome
from patronage.operators.profiling import profile_classes

logger = logging.getLogger(__name__)

EXAMPLE_ROWS = 8


def profile_outcomes(contacts: DataFrame, outcome: Outcome = SUBSCRIPTION) -> DataFrame:
    """Log the schema and sample rows, and return each class's size, age statistics and education distribution."""
    logger.info("Schema: %s", contacts.schema.simpleString())
    for row in contacts.take(EXAMPLE_ROWS):
        logger.info("Example: %s", row.asDict())
    return profile_classes(
        contacts.filter(outcome.is_decided()), outcome.column, "education", "age"
    )
