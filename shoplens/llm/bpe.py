"""Token ids of a byte-level BPE vocabulary file, computed inside Spark tasks.

``load`` reads a ``tokenizers`` JSON file and gives the same ids as that library
with ``add_special_tokens=False``, several times faster. The strings of special
tokens are ordinary text here: a document that mentions one is not cut by it.
"""

from __future__ import annotations

import json
import os

import tiktoken

# The byte-level BPE split: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes_of_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load(vocabulary: str) -> tiktoken.Encoding:
    """An encoding from the JSON text of a byte-level BPE tokenizer whose ids rise in merge order."""
    content = json.loads(vocabulary)
    special = {t["content"] for t in content.get("added_tokens", [])}
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not rise in merge order")
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def read_vocabulary(path: str) -> str:
    """The file's text, to be sent with the tasks: executors need not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
