"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row count ids score kept n_words length offset fingerprint word words position spans "
    "copies measures prediction labels plain rule start end node cells host path links"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "two words",
    "ÉCOLE İstanbul ΟΔΟΣ ß ǅ é ́a",
    "no break em\u0085next line\x1cfile\x00nul᠎ ",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 𝒜𝒷 \U00031350\U0001e4d0 new letters",
    "it's we'll 'S '' a<|endoftext|>b <|endoftext|> <|startoftext|>. 12,345.6",
    "a  b   \n\n c\r\nd \n",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    vocab_rng = random.Random(0)
    text_rng = random.Random(seed)
    syllables = "ka lo mi ne su tar vin ol e qué ba ris".split()
    syllable_counts = (vocab_rng.randint(1, 4) for _ in range(vocab_size))
    vocab = [
        "".join(vocab_rng.choices(syllables, k=count)) for count in syllable_counts
    ]
    weights = [1 / (rank + 10) for rank in range(vocab_size)]
    return " ".join(text_rng.choices(vocab, weights, k=num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return with_conflicting_columns(docs.repartition(partitions))


def reference_connected_components(nodes: list, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
