import pandas as pd
import pytest

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from ``(doc_id, text)`` rows.

    Metadata columns are null, and extra columns are added to test for name collisions.
    """

    def build_documents(rows):
        extra_columns = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        return frame(
            [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
        ).selectExpr("*", *extra_columns)

    return build_documents


@pytest.fixture(scope="session")
def odd_docs(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def corpus(data_dir) -> pd.DataFrame:
    """Return the realistic documents left-joined to their labels, indexed by ``doc_id``."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").set_index("doc_id").sort_index()
