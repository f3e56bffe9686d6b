"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "version",
    "key",
    "node",
    "size",
    "result",
    "salt",
    "shares",
    "position",
]
CONFLICTING_COLUMNS += [
    "bytes",
    "count",
    "shard",
    "copies",
    "score",
    "kept",
    "n_tokens",
    "topic",
    "a.dot",
]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "sur", "tan", "ver", "zü", "pol", "dre"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return (doc_id, text) rows with nulls, blanks, ties, duplicate texts/rows/ids and a huge text."""
    base = generate_text(1, 200)
    passage = generate_text(2, 90)
    footer = "Sign up for our Made-Up Newsletter"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ONE",
        "two words",
        "É é   \x1c \x00",
    ]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\t"),
        base + " ",
        base.replace(" ", ""),
    ]
    texts += [mutate_text(base, seed, seed % 12) for seed in range(30)]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(-seed, 5)}"
        for seed in range(100, 106)
    ]
    texts += [
        f"{generate_text(seed, 30)}\n  {footer}\r\n\n{footer.lower()}"
        for seed in range(200, 206)
    ]
    texts += [footer, "é" * 19, "é" * 19, "é" * 19, "ü" * 20, "ü" * 20, "ü" * 20]
    texts += [
        "a" * 400,
        "b" * 401,
        "xy" * 900,
        "日本語のテキスト 🙂 it's <|endoftext|> done",
    ]
    texts += [
        "\n".join([*(generate_text(seed, 400) for seed in range(300, 700)), passage])
    ]
    records = list(enumerate(texts, -3))
    duplicate_record = (900, generate_text(3, 120))
    id_edge_cases = [
        (901, generate_text(4, 99)),
        (901, footer),
        (None, base),
        (None, generate_text(5, 80)),
        (None, None),
    ]
    return [
        *records,
        duplicate_record,
        duplicate_record,
        *id_edge_cases,
        (2**62, f"{footer}\nlast"),
    ]


def write_corpus(folder, records):
    """Write all three input tables, adding columns with conflicting names to `documents`."""
    num_rows = len(records)
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": pa.array([text for _, text in records], pa.string()),
        "lang": pa.array(
            [["en", "de", None][i % 3] for i in range(num_rows)], pa.string()
        ),
        "source": pa.array(
            [["a", "a", "b", None][i % 4] for i in range(num_rows)], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in records], pa.int64()
        ),
    }
    documents |= {
        name: pa.array(["extra"] * num_rows, pa.string())
        for name in CONFLICTING_COLUMNS
    }
    quality_labels = [
        None if text is None else int(len(text.split()) > 3) for _, text in records
    ]
    vectors = [[1.0, i] for i in range(num_rows)]
    tables = {
        "documents": documents,
        "labels": {
            "doc_id": documents["doc_id"],
            "quality": pa.array(quality_labels, pa.int32()),
        },
        "embeddings": {
            "vec_id": documents["doc_id"],
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "node": documents["node"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet", row_group_size=16)
    return str(folder)


def read_documents(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_documents_df(spark, records):
    return create_df(spark, records, "doc_id long, text string")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def find_connected_components(num_nodes, edges):
    """Return the smallest node id in each node's connected component."""
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
