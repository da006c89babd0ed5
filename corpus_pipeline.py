"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication and sequence packing.
Each stage's output is written to shared storage and read back by the next, so losing an executor
recomputes at most part of one stage. The first three stages preserve their input columns,
regardless of column names, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.llm.arrays import use_small_arrow_batches
from propensity.llm.digest_index import DigestIndex
from propensity.llm.documents import without
from propensity.llm.jobs import pack_with_checksums, toxicity_verdicts
from propensity.llm.near_duplicates import find_near_duplicates
from propensity.sources.storage import scratch_folder, create_session_dir, stored
from propensity.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table in ``sf_dir``.

    Each row is classified on its full text, with null treated as empty, so duplicate rows get the
    same result. Nothing is dropped unless the labelled documents cover both classes. If there is
    no ``lang`` column, a single threshold applies to all documents.
    """
    use_small_arrow_batches(spark)
    toxicity_df = toxicity_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, toxicity_df.where("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts are duplicates of each other. Ties on id and text are broken by
    keeping the row whose remaining columns sort first when serialised as JSON.
    """
    dedup_flags_df = DigestIndex.open(
        spark, create_session_dir(spark, "digest-index")
    ).add(docs)
    return without(docs, dedup_flags_df.where(~col("kept")), merge_repeats=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with no words or no id are not clustered and are kept. Ties on id and text are broken by
    keeping the row whose remaining columns sort first when serialised as JSON.
    """
    use_small_arrow_batches(spark)
    return without(
        docs, find_near_duplicates(docs).where(~col("kept")), merge_repeats=True
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the segments with their ids.

    A null or empty text yields only the end-of-document id. Long texts span multiple sequences.
    """
    use_small_arrow_batches(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus-pipeline") as scratch_dir:
        for _, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(last_stage(spark, docs, sf_dir))
