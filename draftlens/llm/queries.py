"""Queries that run each operator on a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import (
    chat,
    extraction,
    hamming,
    near_duplicates,
    passages,
    pieces,
    posting_lists,
    quality,
    recipe,
    warc,
)
from draftlens.llm.recipe import read_table
from draftlens.sources.scratch import checkpoint, create_scratch_folder

NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20
# Matches any run of whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return the token count and SHA-256 digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return pieces.encode(
        docs, recipe.resolve_piece_model_path(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a model trained on the crawl itself."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.train_extractor(extraction.build_weakly_labelled_pages(pages))
    extracted = extraction.extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of its remaining words."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), _IRREGULAR_SPACE, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of another, along with their training spans."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return an inventory of the stored pages."""
    warc_dir = create_scratch_folder(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return warc.page_inventory(warc.read_warc(spark, warc_dir))


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 20 nearest neighbours of every 20th embedding by Hamming distance on sign bits."""
    codes = checkpoint(
        hamming.binarize_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    return hamming.find_nearest_codes(codes, _sample_query_rows(codes), NUM_NEIGHBOURS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate 20 nearest neighbours of every 20th embedding by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return posting_lists.find_nearest_vectors(
        posting_lists.build_index(vectors), _sample_query_rows(vectors), NUM_NEIGHBOURS
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a mixture balanced by source, language and topic."""
    mixture = recipe.apply_default_mixture(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", *recipe.MIXTURE, "n_tokens", "probability", "sampled"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, recipe.fit_quality_model(docs, data_dir)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "good_share",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def _sample_query_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
