"""Small test corpora. All prose, offensive language and malformed text here is synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score kept row _row _group measured position shard piece length ids key words bucket group digest".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def replace_every_nth_word(text: str, n: int, seed: object = 0) -> str:
    """Return ``text`` with every n-th word replaced by a new one."""
    tokens = text.split()
    return " ".join(
        f"x{seed}y{i}" if i % n == n - 1 else word for i, word in enumerate(tokens)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE\nfour",
    "same line\nsame line\n \n \nsame line \nsame line",
    "É é İ K ß 日本語 🙂\u00a0x\u2003 y\u0085 z\u00a0 \u3000 à é  \n\n b\x00c \x1c d",
    "it's 'S we'll a.b, c!!! #$%&*<|> 12345 e\u0301. \u0301x ΣΑΣ. ",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> A<|startoftext|>. <s> </s>",
    "go " * 30,
    "x" * 20_000,
    generate_text(30_000, "long"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding columns that collide with internal names."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], DOCUMENTS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def write_table(output_dir: Path, name: str, table: pa.Table) -> str:
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_corpus_with_edge_cases(
    data_dir: str, output_dir: Path, *extra_texts: str | None
) -> str:
    """Write the documents from ``data_dir``, the edge-case texts and ``extra_texts``, and return the output directory."""
    base_docs = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names
    ).cast(DOCUMENTS_SCHEMA)
    texts = [*EDGE_CASE_TEXTS, *extra_texts]
    edge_case_docs = pa.table(
        {"doc_id": range(-len(texts), 0), "text": texts}, DOCUMENTS_SCHEMA
    )
    return write_table(
        output_dir, "documents", pa.concat_tables([base_docs, edge_case_docs])
    )


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


def assert_leading_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``df`` match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(df.select(df.columns[: expected.num_columns]).toArrow(), expected)


def encode_with_reference_tokenizer(filename: str, texts) -> list[list[int]]:
    """Return the token IDs of each full text, as encoded by the tokenizer's native library."""
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], filename), [
        text or "" for text in texts
    ]
    if filename.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
