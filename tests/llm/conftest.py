import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from garoa.llm import packets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    make_arrow_table,
)


@pytest.fixture
def fan_out(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the shuffle fan-out so that small inputs need as many hops as a large corpus."""
    monkeypatch.setattr(packets, "FAN_OUT", request.param)


@pytest.fixture(scope="session")
def corpus(dataset: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The dataset's documents and pages plus synthetic edge cases, duplicates and a long text."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 60_000),
        *["é" * 500, "e" * 999] * 11,
    ]
    indexed_texts = list(enumerate(texts, 2**40))
    extra_tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, indexed_texts),
        "pages": make_arrow_table(
            PAGES_SCHEMA, [(page_id, None, text) for page_id, text in indexed_texts]
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, extra_table in extra_tables.items():
        base_table = pq.read_table(
            f"{dataset}/{name}.parquet", schema=extra_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
