"""Small test corpora and helpers. All texts, ids and labels here are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"document row line place node bucket fingerprint component_id segment term label".split(),
    *"score n_words kept failed_rules ids n_tokens numbers removed_lines draw rank a.b".split(),
)

_SYLLABLES = "ka lo mi ne ru sa te vo zu pri sto gla fen dor wix".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate a line of synthetic words with enough stop words to resemble prose."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else w for w in words
    )


def replace_random_words(text: str, seed: int, n_edits: int = 1) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


BENCHMARK_PASSAGE = prose(900, 30)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "One two",
    "one  TWO three\tfour",
    "12345 67.89 !!!",
    "\x00 \x1f\x7f nul\x00inside",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße ǅ ﬁn",
    "no break line　wide \u0085 next    end   ",
    "配達員は東へ向かう。🛵🛵 👩‍👩‍👧",
    "it's THEY'RE 'll <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "same line\r\nsame line\r\n\r\nsame line\nab\nab\nabc",
    "again " * 300,
    "MIT License, mit-license; permit license. The Apache\nLICENSE, General Public Licence",
    "q" * 30_000,
    prose(1, 15_000) + " " + BENCHMARK_PASSAGE + " mit license",
    BENCHMARK_PASSAGE.upper(),
    prose(2),
    prose(2),
    replace_random_words(prose(2), 1),
]

# Covers negative, very large and null ids, and duplicate ids with different or identical text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-5, prose(3)),
    (2**62, prose(3)),
    (None, prose(4)),
    (None, None),
    (100, prose(5)),
    (100, BENCHMARK_PASSAGE),
    (101, prose(6)),
    (101, prose(6)),
]

EDGE_CASE_ITEMS = [
    (2, BENCHMARK_PASSAGE),
    (10, " ".join(BENCHMARK_PASSAGE.split()[5:20])),
    (10, "same line"),
    (3, "one, two"),
    (4, None),
    (5, "?!"),
    (None, "again " * 14),
]


def documents_table(
    rows: Iterable[tuple], languages: Iterable = ("en", "de", None)
) -> pa.Table:
    rows, languages = list(rows), list(languages)
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [languages[i % len(languages)] for i in range(len(rows))], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    clashing = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return pa.table(columns | clashing)


def _table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def benchmark_table(rows: Iterable[tuple]) -> pa.Table:
    return _table(rows, item_id=pa.int64(), text=pa.string())


def labels_table(rows: Iterable[tuple]) -> pa.Table:
    return _table(rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def to_dataframe(table: pa.Table) -> DataFrame:
    return SparkSession.active().createDataFrame(table)


def documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return to_dataframe(documents_table(enumerate(texts)))


def write_corpus(output_dir: Path, rows: list, items: list, labels: list) -> str:
    pq.write_table(documents_table(rows), output_dir / "documents.parquet")
    pq.write_table(benchmark_table(items), output_dir / "benchmark.parquet")
    pq.write_table(labels_table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter for order-independent comparison, preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
