"""Corpus fixture for each test dataset."""

import duckdb
import pytest


class Corpus:
    """A test dataset's documents and labels, loaded with DuckDB."""

    def __init__(self, folder):
        self._database = duckdb.connect()
        for name in ("documents", "labels"):
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )
        self.documents = self.sql("FROM documents ORDER BY doc_id")
        self.texts = {row["doc_id"]: row["text"] for row in self.documents}
        self.labels = {row["doc_id"]: row for row in self.sql("FROM labels")}

    def sql(self, text):
        return self._database.sql(text).to_arrow_table().to_pylist()


@pytest.fixture(scope="session")
def corpus(tables):
    return Corpus(tables.folder)
