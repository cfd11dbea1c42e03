"""Synthetic test texts and pure-Python reference implementations for the operators."""

import os
import random
import re
import string

DOCS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: unusual whitespace, multiple scripts, and the tokenizers' special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "x",
    "  leading and trailing  ",
    "it's  they're\n\n\nwe'll I'd, o'clock...!",
    "a\xa0 b \xa0c\u2003 d \u3000e\x85 f \n g\n \n h",
    "Привіт, світе! 你好，世界。 مرحبا 😀👍🏽 \U000e0041",
    "<|endoftext|> a\n <|endoftext|>b <s> </s> <unk> <0x41>",
    "3.14159 1,000,000 x.y,z!w",
    "nul\x00byte " + " " * 37 + "=" * 70 + "a" * 90,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(seed, count):
    """Generate random words that are effectively unique across seeds."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_prose(seed, syllables, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def get_shingles(text):
    words = split_words(text)
    return set(get_ngrams(words, min(5, len(words)))) if words else set()


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find(src), find(dst)])
        parent[high] = low
    return {node: find(node) for node in nodes}


def with_conflicting_columns(df, *names):
    """Add columns to `df` whose names collide with an operator's intermediate or output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))
