"""Small test corpora. All text and languages are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cellcohort.workspace import create_parameter_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Related languages share most of their syllables.
SYLLABLES = {
    "en": "th er on an re he in ed nd wh ly".split(),
    "de": "th er on an re he in ed sch ung ü".split(),
    "fr": "la que mi to sa vi po lu eau é ç".split(),
    "es": "la que mi to sa vi po lu ción ñ rr".split(),
    "zz": "ка ро ми ну ле то жи бы".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "a",
    "A",
    "É é",
    "😀 😀",
    "a\0b \0",
    "no\xa0break\x1fhere",
    "x" * 70_000,
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase and split the text as bytes, so only ASCII case and whitespace rules apply."""
    return (text or "").encode().lower().split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_parameter_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def run_corpus_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages", "labels"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()
