"""Every corpus job on tables with nulls, repeated rows and repeated texts."""

import os

import pytest

from petrel.llm import (decontamination, exact_copies, licenses, near_duplicates, packing, quality,
                        repeated_bytes, repeated_passages, secrets, token_alignment, token_counts, web_pages)
from petrel.sources.tables import read_table

PER_DOCUMENT = [
    quality.document_quality, repeated_bytes.documents_without_repeated_bytes,
    token_counts.document_token_counts, repeated_passages.documents_without_repeated_passages,
    secrets.document_secrets, near_duplicates.document_near_duplicates, licenses.document_licenses,
    exact_copies.document_exact_copies, token_alignment.document_token_alignment]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, folder, job):
    ids = sorted(r.doc_id for r in read_table(spark, folder, "documents").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, folder).collect()) == ids


def test_other_tables(spark, folder):
    documents = read_table(spark, folder, "documents")
    packed = packing.packed_documents(spark, folder)
    assert packed.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert web_pages.page_articles(spark, folder).count() == read_table(spark, folder, "pages").count()
    found = decontamination.contaminated_documents(spark, folder)
    assert found.join(documents.select("doc_id"), "doc_id", "left_anti").count() == 0
