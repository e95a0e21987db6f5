"""Feature encoding for contact attributes."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import features
from patronage.operators.contacts import deduplicate_calls, with_month_numbers
from patronage.operators.features import (
    CAMPAIGN_FEATURES,
    CLIENT_FEATURES,
    FeatureLayout,
    CategoryOrder,
)
from patronage.sources.tables import read_table
from patronage.workspace import new_scratch_path


def category_index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical client columns and the decision by descending frequency, starting at 0."""
    columns = [*CLIENT_FEATURES.categories, "decision"]
    indexed_df = features.with_category_indexes(
        read_table(spark, data_dir, "campaign_contacts"),
        columns,
        CategoryOrder.FREQUENCY,
    )
    return indexed_df.select("contact_id", *(f"{column}_idx" for column in columns))


def category_index_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categorical client columns, the decision and the month number in lexicographic order."""
    columns = [*CLIENT_FEATURES.categories, "decision", "contact_month"]
    contacts_df = with_month_numbers(read_table(spark, data_dir, "campaign_contacts"))
    indexed_df = features.with_category_indexes(
        contacts_df, columns, CategoryOrder.TEXT
    )
    return indexed_df.select("contact_id", *(f"{column}_idx" for column in columns))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each categorical client column, dropping its least frequent category."""
    encoded_df = features.with_one_hot(
        read_table(spark, data_dir, "campaign_contacts"), CLIENT_FEATURES.categories
    )
    return encoded_df.select(
        "contact_id", *(f"{column}_vec" for column in CLIENT_FEATURES.categories)
    )


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector of client attributes and a label for each valid contact."""
    contacts_df = read_table(spark, data_dir, "campaign_contacts")
    encoded_df = features.build_feature_vectors(
        contacts_df, CLIENT_FEATURES, CategoryOrder.FREQUENCY
    )
    return encoded_df.select("contact_id", "features", "label")


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector of client and campaign attributes and a label for each valid contact."""
    contacts_df = with_month_numbers(read_table(spark, data_dir, "campaign_contacts"))
    return features.build_feature_vectors(
        contacts_df, CAMPAIGN_FEATURES, CategoryOrder.TEXT
    ).select("contact_id", "features", "label")


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new calls with the layout saved from the stored contacts, listing any columns that prevent encoding."""
    layout_path = f"{new_scratch_path(spark, 'client-layout')}/layout.json"
    examples_df = CLIENT_FEATURES.examples(
        read_table(spark, data_dir, "campaign_contacts")
    )
    FeatureLayout.learn(examples_df, CLIENT_FEATURES).save(spark, layout_path)

    layout = FeatureLayout.load(spark, layout_path)
    calls_df = deduplicate_calls(
        read_table(spark, data_dir, "contact_feed").select(
            "contact_id", *CLIENT_FEATURES.columns
        )
    )
    return calls_df.select(
        "contact_id",
        layout.vector().alias("features"),
        layout.problems().alias("problems"),
    )
