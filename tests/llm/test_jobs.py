"""Tests for the corpus jobs on sample tables against reference SQL, tokenizers and held-out labels."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from duetally.llm import bpe, jobs, jobs_sql
from duetally.llm.__main__ import main
from tests.llm.test_bpe import PATTERN
from tests.llm.test_packing import assert_gapless
from tests.support import to_multiset, sorted_tuples


@pytest.fixture(scope="module")
def docs(small) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def quality(small) -> dict[int, int]:
    labels = pq.read_table(f"{small}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in labels}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, jobs_sql.EXACT_COPIES),
        (jobs.near_copies, jobs_sql.NEAR_COPIES),
        (jobs.rule_verdicts, jobs_sql.BASE_STATISTICS),
        (jobs.filter_interactions, jobs_sql.FILTER_INTERACTIONS),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
    ],
    ids=[
        "exact_copies",
        "near_copies",
        "rule_verdicts",
        "filter_interactions",
        "url_verdicts",
    ],
)
def test_job_matches_reference_sql(spark, small, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "labels", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        expected = result.fetchall()
    assert to_multiset(job(spark, small).select(columns).collect()) == to_multiset(
        expected
    )


def test_token_round_trip(spark, small, docs, tokenizer_dir):
    ranks = bpe.read_ranks(tokenizer_dir / jobs.RANKS_FILE)
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, doc in docs.items():
        ids = np.array(encoding.encode_ordinary(doc["text"]), "<u4")
        digests = (
            sha256(content).hexdigest() for content in (ids, doc["text"].encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted_tuples(jobs.token_round_trip(spark, small)) == sorted(expected)


def test_packed_pieces(spark, small, docs, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER_FILE))
    expected = []
    for doc_id, doc in docs.items():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, len(piece), zlib.crc32(piece)) for n, piece in enumerate(pieces)
        ]
    packed = jobs.packed_pieces(spark, small)
    assert sorted_tuples(packed, "doc_id", "piece", "length", "ids_crc32") == sorted(
        expected
    )
    assert_gapless(packed, 4096)
    min_sequences = sum(length for _, _, length, _ in expected) / 4096
    assert packed.select("sequence_id").distinct().count() < min_sequences + 2


def test_quality_scores(spark, small, docs, quality):
    rows = jobs.quality_scores(spark, small).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 3) == 1 for n in docs
    }
    test_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert np.mean([row.predicted == quality[row.doc_id] for row in test_rows]) >= 0.97


def test_rule_verdicts(spark, samples):
    """Use the largest sample, the only one with enough labels to validate every language's cutoffs."""
    sample_dir = str(samples / "sf0.1")
    quality = dict(
        sorted_tuples(
            spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    passed_base = [
        row
        for row in jobs.rule_verdicts(spark, sample_dir).collect()
        if not row.base_failed
    ]
    bad_kept, good_kept = (
        [row.kept for row in passed_base if quality.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(good_kept) >= 0.95 and np.mean(bad_kept) <= 0.1


def test_page_texts(spark, small):
    expected = []
    for page in pq.read_table(f"{small}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_tuples(jobs.page_texts(spark, small)) == sorted(expected)


def test_texts_without_repeats(spark, small, docs):
    seen, remaining_duplicates = set(), 0
    for doc_id, text in sorted_tuples(
        jobs.texts_without_repeats(spark, small), "doc_id", "text"
    ):
        before, after = set(docs[doc_id]["text"].split("\n")), set(text.split("\n"))
        assert {line.strip() for line in before - after} <= seen | {""}
        remaining_duplicates += sum(len(line) >= 30 for line in after & seen)
        seen |= {line.strip() for line in before}
    assert remaining_duplicates < len(docs) / 100


def test_document_licenses(spark, small, docs):
    keywords = {
        "MIT": "MIT",
        "Apache-2.0": "Apache",
        "GPL-3.0-only": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
    }
    for doc_id, licenses in sorted_tuples(
        jobs.document_licenses(spark, small), "doc_id", "licenses"
    ):
        notices = [
            line for line in docs[doc_id]["text"].split("\n") if "icense" in line
        ]
        expected = {
            name
            for name, keyword in keywords.items()
            if any(keyword in line for line in notices)
        }
        assert set(licenses) - {"all-rights-reserved"} == expected


def test_document_languages(spark, small, docs):
    rows = jobs.document_languages(spark, small).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 4) == 2 for n in docs
    }
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(correct) >= 0.98


def test_cli_runs_job(spark, tiny, tmp_path):
    main(["document_licenses", tiny, str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(f"{tiny}/documents.parquet")
    )
