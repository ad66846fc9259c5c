"""Helpers for building small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobsieve.workspace import scratch_folder
from tests.support import create_df, collect_records

SYLLABLES = {
    "north": "ka ri to mu sen ya ko shi na ru",
    "south": "que lla ción es ar ñe mos de la ía",
    "east": "sch ung ein ver keit ü pf ach der zu",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "a",
    "😀 日本語 İß\r\n \xa0x",
    "12 34",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row line lines score anchor kept removed start _word _spread".split()
)


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random single-character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("x", 0), ("", 1), ("x", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs from 0, plus a null-ID row and conflicting dummy columns."""
    df = create_df([*enumerate(texts), (None, "no id")], "doc_id bigint, text string")
    return with_conflicting_columns(df).coalesce(3)


def create_empty_documents() -> DataFrame:
    return create_df(
        [], "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def scratch_bytes(spark: SparkSession) -> int:
    """Return the size in bytes of the intermediate tables in the current scratch directory."""
    fs, scratch_path = scratch_folder(spark).hadoop()
    return fs.getContentSummary(scratch_path).getLength()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
