import pytest

from tests.llm.builders import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def sample_corpus(sample) -> str:
    """A thousand documents in four languages, with labels and web pages."""
    return sample.folder


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    labels = [(100 + i, i % 2, 0) for i in range(20)]
    duplicate_labels = [(100, 1, 0), (101, 1, 0)]
    edge_case_labels = [
        *duplicate_labels,
        (0, 0, None),
        (1, 1, 1),
        (102, None, 0),
        (None, 1, 0),
        (9999, 0, 0),
        (4, 7, 0),
    ]
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        corpus_dir,
        documents=make_edge_case_documents(),
        labels=labels + edge_case_labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_corpus", "odd_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(configure, monkeypatch):
    """Force multiple partitions. By default, Spark would coalesce or broadcast these small tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("leashline.operators.ordering.MIN_INPUT_BYTES_PER_RUN", 1)
