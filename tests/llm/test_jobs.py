"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, col, expr, lit

import corpus_pipeline
from propensity.cli import main
from propensity.llm import jobs, jobs_sql
from propensity.llm.documents import HASHED_BYTES_SETTING, row_key, without
from propensity.llm.fingerprints import fingerprint
from propensity.llm.tokens import read_tokenizer_file
from propensity.sources.storage import stored
from tests.comparing import assert_matches_sql, assert_same_rows, get_query_plan
from tests.llm import test_near_duplicates, test_packing, test_sharding, test_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table

SQL_BY_JOB = {
    jobs.line_dedup: jobs_sql.TEXTS_WITHOUT_REPEATED_RUNS,
    jobs.exact_dedup: jobs_sql.EXACT_DUPLICATES,
    jobs.near_dedup: jobs_sql.NEAR_DUPLICATES,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    data = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(data["doc_id"], data[column]))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


def test_shard_manifest_covers_all_documents(spark, data_dir, texts):
    rows = jobs.shard_documents(spark, data_dir).collect()
    test_sharding.assert_slots_are_contiguous(rows)
    assert_same_rows(
        [(*row[:5], row.grown_shard) for row in rows],
        [
            (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
            + (
                test_sharding.reference_shard_id(n, 16),
                test_sharding.reference_shard_id(n, 17),
            )
            for n, text in texts.items()
        ],
    )


def test_written_shards_match_manifest(spark, data_dir, texts, tmp_path):
    manifest = jobs.shard_documents(
        spark, data_dir, n_shards=4, output_dir=f"{tmp_path}/shards"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("shard", "slot", "text"),
        [(row.shard, row.slot, texts[row.doc_id]) for row in manifest.collect()],
    )
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/part*")
    ]
    assert slots and all(file_slots == sorted(file_slots) for file_slots in slots)


def test_written_sequences_match_piece_offsets_and_checksums(spark, data_dir, tmp_path):
    pieces = jobs.packed_pieces(
        spark, data_dir, output_dir=f"{tmp_path}/sequences"
    ).collect()
    written_df = spark.read.parquet(f"{tmp_path}/sequences")
    sequences = dict(written_df.select("sequence_id", "ids").collect())
    assert set(sequences) == {piece.sequence_id for piece in pieces}
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32


def test_cli_bpe_round_trip_restores_all_documents(spark, data_dir, texts, tmp_path):
    assert (
        main(["bpe_round_trip", data_dir, "--write", f"{tmp_path}/out.parquet"], [jobs])
        == 0
    )
    expected = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in texts.items()
    }
    assert read_column_by_id(str(tmp_path), "out", "decoded_sha256") == expected


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    large_data_dir = data_dir.removesuffix("sf0.001") + "sf0.1"
    rows = jobs.toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    toxic = read_column_by_id(large_data_dir, "labels", "toxic")
    outcomes = [
        (toxic[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in toxic
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.85
    assert true_pos / (true_pos + false_pos) > 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{large_data_dir}/documents.parquet")
    flipped = expr("if(crc32(binary(string(doc_id))) % 3 = 1, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{large_data_dir}/labels.parquet").withColumn(
        "toxic", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), rows)


@pytest.mark.parametrize(("size", "least"), [("sf0.001", 0.7), ("sf0.01", 0.9)])
def test_held_out_auc_exceeds_threshold_with_few_labels(spark, data_dir, size, least):
    dataset_dir = data_dir.removesuffix("sf0.001") + size
    labels = read_column_by_id(dataset_dir, "labels", "toxic")
    rows = jobs.toxicity_scores(spark, dataset_dir).where("held_out").collect()
    clean, toxic = (
        [r.score for r in rows if labels.get(r.doc_id) == label] for label in (0, 1)
    )
    concordant = [
        toxic_score > clean_score for toxic_score in toxic for clean_score in clean
    ]
    assert sum(concordant) / len(concordant) > least


def test_pipeline_drops_expected_rows_per_stage_and_packs_the_rest(
    spark, tmp_path, monkeypatch
):
    labelled_texts, labels = test_toxicity.generate_labelled_texts(150, 1)
    long_text = generate_text(30_000, "story")
    injected = [
        long_text,
        f" {long_text}\n",
        long_text.replace(" ", " x ", 50),
        "zorgle blatz",
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(enumerate(labelled_texts + injected)) | {None: "a text without an id"}
    rows = [(n, text, None) for n, text in texts.items()] + [(1, texts[1], None)]
    docs = table(spark, rows, test_toxicity.DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, enumerate(labels), test_toxicity.LABELS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_outputs = []

    def store_and_capture(stage_result, *args):
        stored_df = stored(stage_result, *args)
        stage_outputs.append(stored_df.collect())
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()

    clean_ids = set(texts) - {n for n, label in enumerate(labels) if label} - {153}
    deduped_ids = clean_ids - {150, 154, 155}
    groups = test_near_duplicates.reference_near_duplicates(
        [(n, texts[n]) for n in deduped_ids]
    )
    final_ids = [doc_id for doc_id, _, _, is_kept in groups if is_kept]
    assert deduped_ids - set(final_ids) == {152}
    for actual, ids in zip(stage_outputs, [[*clean_ids, 1], deduped_ids, final_ids]):
        assert_same_rows(actual, [(n, texts[n], None, *docs.columns[3:]) for n in ids])

    definition = read_tokenizer_file(spark, jobs.PACKING_TOKENIZER)
    tokens = test_packing.reference_token_ids(definition, [texts[n] for n in final_ids])
    test_packing.assert_packs_exactly(
        pieces, {n: [*t, 1] for n, t in zip(final_ids, tokens)}, 2048
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


@pytest.mark.parametrize("merge_repeats", [False, True])
def test_dropping_rejected_rows_shuffles_each_side_once(spark, data_dir, merge_repeats):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_query_plan(
        without(docs, stored(docs.select(row_key())), merge_repeats), "simple"
    )
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "n_rejected, n_numbers, join",
    [
        (0, 0, "ShuffledHash"),
        (5, 1, "ShuffledHash"),
        (90, 1, "SortMerge"),
        (5, 300, "SortMerge"),
    ],
)
def test_uses_hash_join_only_when_build_side_fits_size_limit(
    spark, n_rejected, n_numbers, join
):
    session = spark.newSession()
    session.conf.set(HASHED_BYTES_SETTING, 1000)
    docs = session.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    padding = array_repeat(lit(0), n_numbers).alias("numbers")
    result = without(
        docs, docs.where(col("doc_id") < n_rejected).select(row_key(), padding)
    )
    assert f"{join}Join" in get_query_plan(result, "simple")
    assert_same_rows(result, [(n, str(n)) for n in range(n_rejected, 100)])


@pytest.mark.parametrize(
    "job", [jobs.line_dedup, jobs.near_dedup], ids=lambda job: job.__name__
)
def test_sort_merge_joins_match_reference_sql(spark, data_dir, job):
    sort_merge_session = spark.newSession()
    sort_merge_session.conf.set(HASHED_BYTES_SETTING, 0)
    assert_matches_sql(job(sort_merge_session, data_dir), data_dir, SQL_BY_JOB[job])


def test_exact_dedup_breaks_id_and_text_ties_by_remaining_columns(spark, data_dir):
    docs = table(
        spark, [(1, "same", lang) for lang in ("fr", "de", "en")], test_toxicity.DOCS
    )
    assert corpus_pipeline.drop_exact_copies(spark, docs, data_dir).first().lang == "de"


def test_all_stages_handle_empty_input(spark, data_dir):
    empty_df = stored(table(spark, [], test_toxicity.DOCS))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, data_dir).collect() == []


def test_only_jobs_set_arrow_batch_size_and_only_when_unset(spark, data_dir):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    fingerprint("text")
    assert spark.conf.get(conf_key, None) is None
    jobs.document_fingerprints(spark, data_dir)
    assert spark.conf.get(conf_key) == str(4 << 20)

    tuned_session = spark.newSession()
    tuned_session.conf.set(conf_key, "1000000")
    jobs.document_fingerprints(tuned_session, data_dir)
    assert tuned_session.conf.get(conf_key) == "1000000"
