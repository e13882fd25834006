"""Small tables with every kind of odd row. All texts, and the personal data in them, are made up for the tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "start",
    "copies",
    "first",
    "_salt",
    "shard",
    "keep",
    "fingerprint",
    "positions",
    "rate",
)
TABLE_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ü ra su Ti"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table to `folder` as Parquet. Omitted tables are written with no rows."""
    for name, columns in TABLE_COLUMNS.items():
        rows = [
            dict(zip(columns, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "x")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(
            columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def create_documents_df(spark, texts):
    """Return the texts as a DataFrame with three partitions and sequential document IDs starting at 0."""
    table = pa.table(
        {"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


PASSAGE = generate_text(1, 70)
QUESTION = generate_text(2, 30)
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one TWO",
    "no break\x1cand\x00null 😀 é ΟΔΟΣ <|endoftext|> # it's",
    f"{generate_text(3, 25_000)}\n{PASSAGE}",
    f"{generate_text(4, 3)} {PASSAGE}\t{generate_text(5, 9)}",
    PASSAGE,
    PASSAGE,
    PASSAGE.replace(" ", "\n"),
    f"{generate_text(6, 50)} {QUESTION}",
    generate_text(7, 900),
    generate_text(7, 901),
    "la " * 400,
    "x" * 3000,
    "😀 é lo.bre@mail.test_a@b.test, 010.0.0.255.7 1.2.3.256",
    "😀 4111 1111-1111 1111 4111111111111112 +1 (555) 010-0000.",
    "7" * 3000 + " +12 34 a@" + "b." * 3000 + "c 4111111111111111x",
]
EDGE_CASE_DOCUMENTS = [
    *[
        (index - 2, text, ("en", "de", None)[index % 3])
        for index, text in enumerate(TEXTS)
    ],
    (1 << 62, generate_text(8, 60), "en"),
    (1 << 62, generate_text(8, 60), "en"),
    (80, "di " * 90, "en"),
    (81, "dum " * 30, "de"),
    (70, "the lesser text", "de"),
    (70, "z " + generate_text(9, 40), "de"),
    (None, generate_text(9, 40), "en"),
]
# The classifier needs three examples to learn a type of low-quality text.
LOW_QUALITY_DOC_IDS = (12, 13, 80, 81)
# Expected text for each document ID after deduplication.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, _ in EDGE_CASE_DOCUMENTS if doc_id is not None
}
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": [
        *[
            (doc_id, int(doc_id not in LOW_QUALITY_DOC_IDS), 0)
            for doc_id in EDGE_CASE_TEXTS
        ],
        (70, None, 1),
        (None, 1, 1),
        (99, 0, None),
    ],
    "benchmark": [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (None, generate_text(10, 20)),
        (4, "One"),
    ],
    "embeddings": [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1, -0.0]),
        (3, [9, 1]),
        (3, None),
        (4, [0, 1]),
        (5, [1, 0, 0]),
        (None, [1, 0]),
        *enumerate(
            [None, [], [0, 0], [1, None], [1, float("nan")], [float("inf"), 0]] * 2, 10
        ),
    ],
}
