"""Small synthetic corpora and related test helpers."""

import os
import random
import re
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.tables import make_dataframe

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block bucket bytes component_id copies group id ids keep_id kept length n_bytes n_words "
    "offset pattern piece quality row size start words"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of random words mixed with English stop words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(4, 9)))
        word = rng.choice("the of and to in is".split()) if rng.random() < 0.3 else word
        word = word.capitalize() if i % 12 == 0 else word
        words.append(word + (" " if i % 12 < 11 else ". " if i % 36 < 35 else ".\n"))
    return "".join(words).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "two words",
    "É é ß İ 語語 😀 é \x00 nul",
    "é é ß İ 語語 😀 é \x00 NUL",
    "same " * 300,
    "x" * 3000,
    "line one\nline one\n\n \nline one\r\n#$ <b> | 42",
    generate_text(0, 24_000),
]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, adding columns with conflicting names."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    docs = make_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))


def write_corpus(docs: DataFrame, tmp_path) -> str:
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def with_bad_ids(texts: list) -> list:
    """Append rows to be ignored: a duplicate, a null text for an existing ID, and a null ID."""
    return [*texts, (3, texts[3]), (5, None), (None, texts[3])]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def query_documents(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement over a folder's ``documents`` table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return pa.table(connection.sql(statement))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_reference(name: str, text: str | None, end_id: int) -> np.ndarray:
    """Encode the full text directly with the tokenizer and append ``end_id``."""
    token_ids = _tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, end_id], "<u4")
