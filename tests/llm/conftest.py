"""Shared fixtures for corpus directories and the BPE vocabulary."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.support import make_arrow_table
from vacantia.llm.bpe import SPLIT_PATTERN, read_ranks
from vacantia.llm.corpus import TABLES


@pytest.fixture
def corpus_folder(tmp_path: Path):
    """Return a function that writes corpus tables as Parquet. Unspecified tables are empty."""

    def write_tables(**tables) -> str:
        for name, schema in TABLES.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def ranks(spark) -> dict[bytes, int]:
    return read_ranks(spark)


@pytest.fixture(scope="session")
def expected_ids(ranks):
    """Return a function that computes reference token IDs with tiktoken."""
    encoding = tiktoken.Encoding(
        "50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
