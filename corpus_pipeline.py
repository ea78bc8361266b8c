"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns and pass extra
columns through unchanged, regardless of their names. Texts are never truncated, and empty input
produces empty output. See the operators in ``aulario.llm`` for tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulario.llm.columns import unpack_passthrough_columns, pack_passthrough_columns
from aulario.llm.jobs import pack_for_training
from aulario.llm.language import filter_known_languages, fit_language_profiles
from aulario.llm.mixing import mix_sources
from aulario.llm.near_dedup import drop_near_duplicates
from aulario.operators.partitioning import repartition_if_few_files
from aulario.sources.scratch import checkpoint_and_count
from aulario.sources.tables import write_table

# Keep Arrow batches small: executors retain their buffers across stages, and the operators
# only process 1 MB of text at a time anyway.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def _repartition_for_python(docs: DataFrame) -> DataFrame:
    """Repartition to use all cores if needed, and cap the Arrow batch size unless the session already sets it."""
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_if_few_files(docs)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    If no document is labelled, there are no language profiles, so every text containing a letter is kept.
    Long texts are scored in full, and duplicate rows are either all kept or all dropped.
    """
    docs = _repartition_for_python(docs)
    profiles, ngram_count = checkpoint_and_count(fit_language_profiles(docs))
    return (
        filter_known_languages(docs, profiles)
        if ngram_count
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Null text is treated as empty and long texts are compared in full. Identical rows are kept once,
    and rows with a null ID are retained.
    """
    return drop_near_duplicates(
        _repartition_for_python(docs), threshold=0.8, shingle_words=5
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size.

    A row is emitted once each time it is sampled. Null is treated as a separate source, long texts
    are never split, and duplicate rows are sampled together.
    """
    packed_df = pack_passthrough_columns(
        _repartition_for_python(docs),
        doc_id=docs["doc_id"],
        text=docs["text"],
        source=docs["source"],
    )
    return unpack_passthrough_columns(mix_sources(packed_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their IDs, into 4,096-token sequences.

    Null text yields only the EOS token, long texts are split into chunks, and duplicate rows are each packed.
    Columns other than the ID and the text are ignored.
    """
    return pack_for_training(_repartition_for_python(docs))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), None, name)
    return docs
