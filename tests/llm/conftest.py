import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# These extra columns deliberately collide with the operators' intermediate and output column names.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "words",
    "spans",
    "cuts",
    "count",
    "fingerprint",
    "n_words",
    "kept",
    "ids",
    "score",
]
DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", "int64"),
        ("text", "string"),
        ("lang", "string"),
        ("source", "string"),
        ("n_chars", "int64"),
    ]
    + [(name, "string") for name in CONFLICTING_COLUMNS]
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema(
        [("item_id", "int64"), ("text", "string"), ("window", "string")]
    ),
    "labels": pa.schema([("doc_id", "int64"), ("toxic", "int32"), ("word", "string")]),
    "conversations": pa.schema(
        [
            ("conv_id", "int64"),
            ("turn", "int64"),
            ("role", "string"),
            ("text", "string"),
        ]
    ),
}


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
