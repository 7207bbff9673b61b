"""Corpus preparation pipeline: quality filtering, document and passage deduplication, sampling and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the
last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import near_duplicates, passages, pieces, quality, recipe
from draftlens.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and documents rejected by a classifier trained on the labels in ``sf_dir``."""
    return quality.drop_low_quality(docs, recipe.fit_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the smallest id (nulls last)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``.

    Documents with all their words removed are dropped. Documents with no words removed, including
    those with null text, are returned unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("doc")
    deduplicated = passages.remove_repeated_passages(
        docs.select("doc_id", "text", metadata)
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(F.length("text"))
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered.select(doc.alias("doc")).select("doc.*")


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, raking to temperature-scaled source, language and topic shares.

    Null is treated as its own category. The topic model is fitted on all distinct input texts.
    """
    mixture = recipe.apply_default_mixture(
        docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("doc"))
    )
    return mixture.filter("sampled").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and the token count ``n_tokens``.

    Every sequence ends with the EOS id, so null or empty text yields only that id. Existing ``ids``
    and ``n_tokens`` columns are overwritten.
    """
    encoded = pieces.encode(docs, recipe.resolve_piece_model_path())
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", sample_mixture),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
