import pytest

from lossbook import InputRejected
from lossbook.llm.simhash import link_near_duplicates
from lossbook.llm.token_counts import count_document_tokens
from tests.llm.corpora import make_documents


@pytest.mark.parametrize("job", [count_document_tokens, link_near_duplicates])
def test_rejects_input_when_one_file_lacks_text_column(spark, tmp_path, job):
    docs_df = make_documents(spark, ["one", "two"], 1)
    for part_df in (docs_df, docs_df.drop("text")):
        part_df.write.parquet(f"{tmp_path}/documents.parquet", "append")
    with pytest.raises(InputRejected, match="lacks the columns text"):
        job(spark, str(tmp_path))
