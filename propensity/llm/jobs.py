"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
)

from propensity.functions.literals import array_literal
from propensity.llm import bpe, sentence_pieces
from propensity.llm.arrays import use_small_arrow_batches
from propensity.llm.chat import expand_replies
from propensity.llm.clustering import (
    KMeansConfig,
    cluster_embeddings,
    sum_or_null_on_overflow,
)
from propensity.llm.digest_index import DigestIndex
from propensity.llm.fingerprints import fingerprint
from propensity.llm.near_duplicates import find_near_duplicates
from propensity.llm.packing import PackingConfig, assemble_sequences, pack_documents
from propensity.llm.prefix_trie import PrefixTrie, build_prefix_trie, end_digests
from propensity.llm.repeated_lines import RunRule, remove_repeated_runs
from propensity.llm.sharding import assign_shards, shard_of, write_shards
from propensity.llm.shingles import SimilarityConfig
from propensity.llm.tokens import count_ids, read_tokenizer_file
from propensity.llm.toxicity import DEFAULT_PERCENT, classify_toxicity, train_classifier
from propensity.llm.url_filter import ALLOW, UrlRule, apply_url_rules
from propensity.sources.storage import create_session_dir, stored
from propensity.sources.tables import read_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, using the preceding turns as context."""
    return expand_replies(read_table(spark, data_dir, "conversations"))


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = RunRule.min_lines,
    min_words: int = RunRule.min_words,
) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus and return the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, RunRule(min_lines, min_words)).select(
        "doc_id",
        "text",
        length("text").cast("long").alias("n_chars"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Flag the document to keep in each group of exact duplicates, ignoring whitespace.

    If ``index_dir`` is set, also deduplicate against texts indexed there by previous runs.
    """
    index = DigestIndex.open(
        spark, index_dir or create_session_dir(spark, "digest-index")
    )
    return index.add(read_table(spark, data_dir, "documents")).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation.

    ``predicted`` uses a global threshold, while ``rejected`` uses per-language thresholds.
    """
    use_small_arrow_batches(spark)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity_verdicts(docs, labels).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_PERCENT / 100).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SimilarityConfig.shingle_words,
    percent: int = SimilarityConfig.percent,
    n_bands: int = SimilarityConfig.n_bands,
    band_width: int = SimilarityConfig.band_width,
) -> DataFrame:
    """Group near-duplicates by word shingle similarity and flag the first of each group as kept.

    A lower ``percent`` threshold needs more or narrower LSH bands to achieve the same recall.
    """
    use_small_arrow_batches(spark)
    config = SimilarityConfig(shingle_words, percent, n_bands, band_width)
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, config).drop("row_key")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    capacity: int = PackingConfig.capacity,
    pad_id: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into token sequences and return each piece's position and checksum.

    If ``output_dir`` is set, write the padded sequences there. It must not already exist.
    """
    use_small_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_with_checksums(docs, tokenizer, end_id, capacity)
    if output_dir:
        pieces = stored(pieces)
        assemble_sequences(pieces, capacity, pad_id).write.parquet(output_dir)
    return pieces.drop("ids")


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    n_shards: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if there were ``n_shards + 1``.

    If ``output_dir`` is set, write the shards there. It must not already exist.
    """
    docs = read_table(spark, data_dir, "documents")
    if output_dir:
        write_shards(docs, output_dir, n_shards)
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_of(col("doc_id"), n_shards + 1)
    return assign_shards(manifest, n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str = RANKS
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the token IDs and decoded text."""
    use_small_arrow_batches(spark)
    vocabulary = bpe.parse_ranks(read_tokenizer_file(spark, ranks))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def sentencepiece_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PIECE_MODEL,
    checked: bool = True,
) -> DataFrame:
    """Encode each document with an EOS token, decode it, and return digests of both results.

    ``checked=False`` skips validation against the ``sentencepiece`` library, which roughly halves
    the runtime.
    """
    use_small_arrow_batches(spark)
    piece_model = sentence_pieces.PieceModel(read_tokenizer_file(spark, model))
    token_ids = sentence_pieces.encode(
        "text", piece_model, add_end=True, checked=checked
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", token_ids.alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(sentence_pieces.decode("ids", piece_model), 256).alias("decoded_sha256"),
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = KMeansConfig.n_clusters,
    n_rounds: int = KMeansConfig.n_rounds,
    n_dimensions: int = KMeansConfig.n_dimensions,
    scale: int = KMeansConfig.scale,
    seed: int = KMeansConfig.seed,
) -> DataFrame:
    """Run k-means and return each embedding's cluster and squared distance to its centroid.

    Each row also includes its cluster's inertia, the total inertia and a digest of its centroid.
    """
    config = KMeansConfig(n_clusters, n_rounds, n_dimensions, scale, seed)
    result = cluster_embeddings(read_table(spark, data_dir, "embeddings"), config)
    centroid_strings = array_literal(
        [",".join(map(str, centroid)) for centroid in result.centroids], "string"
    )
    cluster_stats = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(sum_or_null_on_overflow("inertia"))
        .scalar()
        .alias("inertia"),
        sha2(centroid_strings[col("cluster")], 256).alias("centroid_sha256"),
    )
    members_with_stats = result.members.join(broadcast(cluster_stats), "cluster")
    return members_with_stats.select(
        *result.members.columns, *cluster_stats.columns[1:]
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation prefix with its sharing statistics and token savings."""
    return trie_report(build_prefix_trie(read_table(spark, data_dir, "conversations")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document so that texts can be compared without rereading them."""
    use_small_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[str] = URL_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    use_small_arrow_batches(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, [UrlRule.parse(rule) for rule in rules], default
    ).drop("url")


def toxicity_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents for toxicity, using only labels outside the holdout set.

    Five sixths of those labels train the model, and the rest calibrate the thresholds.
    """
    non_holdout_labels = labels.where(~_is_held_out())
    is_calibration = pmod(F.hash("doc_id"), 6) == 0
    model = train_classifier(docs, non_holdout_labels.where(~is_calibration))
    return classify_toxicity(docs, non_holdout_labels.where(is_calibration), model)


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, with a digest of the conversations that end there.

    Each node is labelled with its smallest conversation ID.
    """
    return trie.nodes.join(
        end_digests(trie.ends).hint("merge"), "node_key", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def pack_with_checksums(
    docs: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    capacity: int = PackingConfig.capacity,
) -> DataFrame:
    """Pack ``docs`` and return each piece with its token IDs and a CRC-32 for verifying them."""
    tokenizer_definition = read_tokenizer_file(docs.sparkSession, tokenizer)
    return pack_documents(
        docs, tokenizer_definition, end_id, PackingConfig(capacity)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
