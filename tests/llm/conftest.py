import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Write small corpus tables into a new folder and return its path."""
    def write(documents=(), **others):
        folder = tmp_path_factory.mktemp("corpus")
        rows = [(*r, "en", "web", len(r[1] or ""))[:5] if len(r) == 2 else r for r in documents]
        spark.createDataFrame(rows, DOC_SCHEMA).write.parquet(f"{folder}/documents.parquet")
        for name, (rows, schema) in others.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return write
