"""Small test corpora for the text operators. All text is synthetic."""

import random
import re

from meterlake.llm.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from tuples. ``lang`` and ``source`` default to null."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(spark, padded, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\v\f", "en", None),
    (4, "One", "en", "b"),
    (5, "oNE", "en", "b"),
    (6, "École \u00a0naïve\x1c 日本語 😀 #a|b\n\n \nx\nx\nx ", "fr", "É"),
    (7, "école \u00a0naïve\x1c 日本語 😀 #a|b\n\n \nx\nx\nx ", "fr", "b"),
    (8, generate_text(8, 80), "en", "a"),
    (8, generate_text(8, 80), "en", "a"),
    (9, generate_text(9, 90), "en", None),
    (9, generate_text(10, 70), "fr", "b"),
    (None, generate_text(9, 90), "en", "a"),
    (None, generate_text(11, 60), None, None),
    (-(2**63), generate_text(12, 60), "en", "a"),
    (2**63 - 1, generate_text(12, 60), "en", "a"),
    (10, "spam " * 400, "en", "b"),
    (11, generate_text(13, 130_000, 10**6), "en", "c"),
    (None, None, None, None),
]
