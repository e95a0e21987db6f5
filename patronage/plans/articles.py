"""Market basket and product return analyses."""

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.baskets import mine_baskets
from patronage.jobs.return_risk import train_return_risk_model
from patronage.jobs.returns import net_out_returns
from patronage.sources.tables import read_table
from patronage.workspace import new_scratch_path


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cross-sell association rules from frequent itemsets, with a minimum confidence of 0.25."""
    return mine_baskets(
        read_table(spark, data_dir, "invoice_lines"), new_scratch_path(spark, "baskets")
    ).rules


def return_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to sales in LIFO order, reporting the units and value of each match."""
    return net_out_returns(
        read_table(spark, data_dir, "invoice_lines"), new_scratch_path(spark, "returns")
    ).matches


def rfm_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and spend, excluding returned units."""
    return net_out_returns(
        read_table(spark, data_dir, "invoice_lines"), new_scratch_path(spark, "returns")
    ).customers


def return_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each invoice line is a return from its customer, article and country."""
    result = train_return_risk_model(
        read_table(spark, data_dir, "invoice_lines"),
        new_scratch_path(spark, "return-risk"),
    )
    return result.scored.drop("prediction")
