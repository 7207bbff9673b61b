"""Corpus table access and settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.mixing import TemperedTarget, sample_mixture
from draftlens.llm.quality import QualityModel, train_quality_model
from draftlens.llm.topics import train_topics, with_topics

PIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5
MIXTURE = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.5),
    "topic": TemperedTarget(0.5),
}
TOKEN_SHARE = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_piece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def apply_default_mixture(docs: DataFrame) -> DataFrame:
    """Run ``sample_mixture`` targeting half the words, downweighting large sources, languages and topics."""
    return sample_mixture(with_topics(docs, train_topics(docs)), MIXTURE, TOKEN_SHARE)
