import pytest

from aulario.llm import jobs
from tests.llm.corpus import documents
from tests.support import values


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_duplicates,
        jobs.language_predictions,
        jobs.license_report,
        jobs.packing_manifest,
        jobs.shard_manifest,
        jobs.source_mix,
        jobs.token_report,
    ],
)
def test_returns_one_row_per_id_when_other_columns_are_null(spark, tmp_path, job):
    documents(spark, [None] * 3).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(job(spark, str(tmp_path)), "doc_id") == [0, 1, 2]
