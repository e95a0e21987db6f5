"""Queries that run each corpus operator, with default settings, over the full tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    conversations,
    decontamination,
    exact_dedup,
    jaccard_join,
    language,
    quality,
    sharding,
    spelling,
    toxicity,
    unigram,
    url_filter,
    warc,
    word_pieces,
)
from patronage.llm.tables import is_in_fold, read_corpus_table
from patronage.llm.url_filter import ALLOW, BLOCK, Rule
from patronage.llm.vocabulary import read_vocabulary
from patronage.workspace import new_scratch_path

NUM_SHARDS = 40
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    counter = word_pieces.WordPieceCounter(
        word_pieces.to_word_pieces(read_vocabulary())
    )
    token_counts = word_pieces.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), counter
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return exact_dedup.deduplicate(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's position in the link graph."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among ``NUM_SHARDS`` shards, and its shard if one more were added."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        documents, sharding.build_uniform_topology(NUM_SHARDS)
    )
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key(
            F.col("doc_id"), sharding.build_uniform_topology(NUM_SHARDS + 1)
        ),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, and whether they decode back to the original text."""
    tokenizer = unigram.UnigramTokenizer(read_vocabulary())
    encoded = unigram.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's five-word shingles."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    model = quality.fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long word of the documents, with the much more frequent spelling that it is one edit away from, if any."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return spelling.group_variants(
        spelling.word_occurrences(documents, spelling.MIN_LENGTH)
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, and the minimum-cost edits that make its roles alternate."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.build_repair_report(conversations.repair_conversations(turns))
