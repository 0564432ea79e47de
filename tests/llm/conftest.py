from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or (text, source) pairs; ids count from 0."""

    def make(rows, start=0):
        rows = [r if isinstance(r, tuple) else (r, "a") for r in rows]
        return spark.createDataFrame(
            [(start + i, text, "en", source, 7) for i, (text, source) in enumerate(rows)],
            "doc_id long, text string, lang string, source string, size long",
        )

    return make
