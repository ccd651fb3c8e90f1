"""Small test corpora and plain-Python reference implementations for the corpus operators."""

import random
import re
import string
from itertools import combinations

import pyarrow.parquet as pq

from tests.helpers import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, texts, lang="en", source="site"):
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that collide with internal column names, plus a dotted name and a map column."""
    extra_cols = [
        f"'mine' AS `{name}`"
        for name in ("row", "result", "id", "count", "a.b", *names)
    ]
    return df.selectExpr("*", *extra_cols, "map(1, 2) AS pairs")


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def table(input_dir, name):
    return pq.read_table(input_dir / f"{name}.parquet").to_pylist()


def generate_text(seed, n_words=80):
    """Generate random words with almost no vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghklmnprstuvwz", k=6)) for _ in range(n_words))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its component by checking all pairs."""
    roots = {node: node for node in nodes}
    for a, b in combinations(nodes, 2):
        if roots[a] != roots[b] and is_linked(a, b):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
