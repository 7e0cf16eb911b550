"""Small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import goalmouth.llm
from tests.compare import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "ble", "wh", "ly"),
    "bb": ("sch", "ung", "ä", "keit", "pf", "ß", "ei"),
    "cc": ("ción", "ñ", "ado", "rr", "ll", "ue", "os"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count copies digest document fingerprint id kept label lane metadata part position score "
    "shard size spans target weight _route _version"
).split()


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build clean rows plus nulls, blanks, duplicate texts and rows, extreme IDs and long texts."""
    rng = Random(5)
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(rng, rng.randint(20, 90), languages[n % 3]),
            languages[n % 3],
            f"s{n % 4}",
        )
        for n in range(60)
    ]
    rows += [
        (100, None, "aa", "s0"),
        (101, "", None, None),
        (102, " \t\r\n\x0b\x0c", "bb", "s1"),
        (103, "12 + 34 = 46!", "aa", None),
        (104, rows[0][1], "aa", "s2"),
        (105, rows[0][1].upper(), None, "ß"),
        (106, "ther\x00on ing \U0001f600 é   bleer  \n on's", "aa", ""),
        (107, generate_text(rng, 70_000), "aa", "s3"),
        (108, "a" * 30_000, "aa", "s3"),
        (109, "a" * 20_000, "aa", "s3"),
        (-(2**63), rows[1][1] + " ung", "bb", "s0"),
        (2**63 - 1, rows[2][1], "cc", "s0"),
        (None, rows[3][1], "aa", "s0"),
        rows[4],
        rows[4],
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_edge_case_rows_with_ids() -> list[tuple]:
    """Return the edge-case rows with a non-null ``doc_id``."""
    return [row for row in make_edge_case_rows() if row[0] is not None]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("x") for name in CONFLICTING_COLUMN_NAMES})


def run_duckdb_statement(name: str, **tables: pa.Table) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB against the given tables."""
    statement = (
        Path(goalmouth.llm.__file__).parent / "sql" / f"{name}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(statement).to_arrow_table()
