"""Tests that the predefined jobs have the expected schemas and that native jobs run no Python on executors."""

import zlib

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from wellspark.llm import queries

EXPECTED_SCHEMAS = {
    queries.sentence_piece_ids: "n_tokens:int,token_ids:array<int>,lossless:boolean",
    queries.texts_without_repeats: "text:string,removed:array<struct<start:int,end:int>>,removed_chars:bigint",
    queries.document_shards: "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int",
    queries.packed_pieces: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.quality_verdicts: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,char_distance:double,word_distance:double",
    queries.document_licences: "licence:string,licences:array<string>,"
    "notices:array<struct<paragraph:int,family:string,probability:double,similarity:double>>",
    queries.quality_scores: "content_score:double,metadata_score:double,quality_score:double,kept:boolean",
    queries.simhash_groups: "fingerprint:string,component_id:bigint",
}
NATIVE_QUERIES = (
    queries.document_shards,
    queries.quality_verdicts,
    queries.document_licences,
)


@pytest.fixture(scope="module")
def texts(small_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_job_covers_every_document(spark, small_dir, texts, capsys, job):
    result_df = job(spark, small_dir)
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[job]}>"
    )
    assert {row.doc_id for row in result_df.collect()} == set(texts)
    result_df.explain()
    plan = capsys.readouterr().out
    assert job not in NATIVE_QUERIES or not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_shard_rows_report_text_size_and_checksum(spark, small_dir, texts):
    rows = queries.document_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
