"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.sources.small_tables import create_small_table

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row row_key digest salt n_salts lines removed position score threshold rejected kept keep_id "
    "node parent pivot size count sketch bands ids pool start length cell draw outcome a.b c`d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "\x00\x1f\x85\xa0\u2003 \u3000x",
    "Ünïcödé 漢字 😀😀 e\u0301 it's they'll 12ab34 ...!!",
    "<|endoftext|> </turn> \\",
    "z" * 5000,
]
# Characters and words that exercise the boundary cases of the byte-level split pattern.
EDGE_CASE_FRAGMENTS = [*"aZsté漢😀'1².  \n\t\x1c\x85\xa0 ́", "'ll", " the", "'s"]


def generate_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(generate_words(n_words, seed))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame, adding any ``CLASHING_NAMES`` columns not in the schema."""
    base_df = create_small_table(spark, list(rows), schema).repartition(3)
    extra_cols = [
        lit(name).alias(name) for name in CLASHING_NAMES if name not in base_df.columns
    ]
    return base_df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
