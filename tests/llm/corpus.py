"""Small test corpora. All texts, pages and vectors are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that collide with the operators' output and internal columns.
CONFLICTING_COLUMNS = (
    "host path rule verdict held_out lang_pred score fingerprint component_id n_words n_hit contaminated hash doc keep "
    "version n_lines n_dropped token_ids decoded n_tokens id vector cell rank start key payload digest page others "
    "_computed _version _keep _lines _salt _table_doc_id"
).split()
SYLLABLES = {
    "en": "th he in er an ing ou wh sh ly".split(),
    "de": "sch ung ei ch ß pf zu au ö keit".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "12345 !!! ...",
    "one",
    "two words",
    "It's THEY'RE we'll 'S don't",
    "tabs\tand\x0bfeeds\x0c\r\n  trailing   ",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 J\u030c \u0301mark",
    "漢字かなカナ 한국어 \U0001f600\U0001f1e9\U0001f1ea \U00010940\U000105c0x",
    "nul\x00byte \ufeff \ufffd \u2581 \u0100\u0120",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|startoftext|>. <unk>",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ......... 0000000 =======-------",
    "end.Start, a.b.c?! x:y;z",
]

edge_case_texts_strategy = st.lists(
    st.text(st.characters(codec="utf-8"), max_size=6)
    | st.text("ab AB.,'st\n\t1é\u0301\u00a0", max_size=12)
    | st.sampled_from([text for text in EDGE_CASE_TEXTS if text]),
    max_size=5,
).map("".join)


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words from the language's syllables, 12 words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def make_documents_df(texts: Iterable[str | None], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_df("doc_id long, text string", list(enumerate(texts))).repartition(
        partitions
    )


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def write_corpus(
    folder: Path, extra_columns: Sequence[str] = (), **tables: Iterable[tuple]
) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        for column in extra_columns:
            table = table.append_column(column, [["theirs"] * len(table)])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows, IDs and content, and one very long text."""
    licence = "This text is offered under the Invented Public Licence, version 7."
    question = generate_text(900, 30)
    texts = [
        (generate_text(seed, 80, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 12)
    ]
    texts += [
        (f"{generate_text(seed, 60)}\n{licence}", "en") for seed in range(100, 107)
    ]
    texts += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (None, "en"),
        (generate_text(1, 30_000), "en"),
        texts[0],
        texts[0],
    ]
    texts += [
        (f"{generate_text(200, 40)} {question.upper()}", "en"),
        (f"{generate_text(201, 2000)} {question}", "en"),
    ]
    docs = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, (text, lang) in enumerate(texts)
    ]
    docs += [
        docs[3],
        docs[37],
        (5, licence, "en", "s", 1),
        (None, generate_text(300, 50), "en", "s", None),
        (None,) * 5,
    ]

    body = f"<p>{generate_text(7, 400)}</p>"
    urls = [
        "https://A.Example.ORG/es/1?x#y",
        "http://example.org/en/12",
        "ftp://b.com/de/",
        "x.org/",
        "a://org",
    ]
    urls += [None, ""]
    pages = [
        (page_id, url, body if page_id % 2 else f"<b>é{page_id % 4}</b>")
        for page_id, url in enumerate(urls)
    ]
    pages += [pages[1], pages[5], (1, "http://x.net/\r\n\r\nWARC/1.1", None)]
    pages += [(None, "s://c.com/fr/", body), (None,) * 3]

    rng = random.Random(0)
    vectors = [
        (vec_id, [rng.choice([-1, 0, 0.5, 1]) for _ in range(3)])
        for vec_id in range(130)
    ]
    vectors += [
        (150, None),
        (200, [None, 1, 1]),
        (250, [float("nan"), 1, 1]),
        (251, [float("inf"), 1, 1]),
    ]
    vectors += [(300, [0, 0, 0]), (None, [9, 9, 9]), vectors[50], vectors[7]]
    benchmark_items = [
        (1, question),
        (1, question),
        (10, "two words"),
        (2, question),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    return {
        "documents": docs,
        "benchmark": benchmark_items,
        "pages": pages,
        "embeddings": vectors,
    }
