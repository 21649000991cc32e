"""Small synthetic corpora with duplicates, shared passages and edge cases."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "marks",
    "found",
    "start",
    "score",
    "spans",
    "kept",
    "words",
    "shard",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  padded  words\there \n",
    "naïve café 東京 😀😀 \x00 nul joined ▁mark",
    "a" * 900,
    "ab " * 400,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words):
    syllables = ["ka", "lo", "mi", "ré", "su", "to", "na", "vi", "ßo", "de"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def build_edge_case_corpus(seed=0):
    """Return (doc_id, text) rows with null and duplicate IDs, duplicate rows and one long text."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 120)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(30)]
    for _ in range(25):
        texts.append(
            f"{generate_text(rng, rng.randint(1, 30))} {passage} {generate_text(rng, 20)}"
        )
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(40)]
    texts += [
        texts[3],
        texts[3].upper(),
        texts[4].replace(" ", "\n"),
        f"{texts[5]} x {texts[5]}",
    ]
    texts += [
        f"{generate_text(rng, 40_000)} {passage}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 80)
    return [
        *rows,
        (900, duplicate_text),
        (900, duplicate_text),
        (901, base_text),
        (901, generate_text(rng, 50)),
        (None, base_text),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame with extra columns whose names collide with operator columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return docs_df.withColumns({name: lit("caller's") for name in CONFLICTING_COLUMNS})


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
