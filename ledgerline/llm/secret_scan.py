"""Secrets in texts: fixed formats, plus random strings that a tokenizer finds hard to shorten.

A vocabulary learned from ordinary text covers words with few tokens, and random characters with many.  Long
strings with few characters per token are therefore reported as ``random``, unless they have the form of a
digest or an identifier, which look random but open nothing.
"""

from __future__ import annotations

import base64
import bisect
import functools
import hashlib
import itertools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
#: Characters per token up to which a string is random: with letters and digits, and with letters alone.
MIXED_RATIO, LETTERS_RATIO = 2.0, 1.5

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text into words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# A failing match of these two leaves nothing in its run of characters that could still match.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Bare digests by their length in hexadecimal, digests with the name of their function, UUIDs, numbers and times.
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|(?:md5|sha[0-9]+)[-_=][A-Za-z0-9+/=_-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9+/_=-]+|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9-]+Z?)",
    re.I | re.A,
)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of the three exact kinds, by start and then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=_order)


def _order(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def random_spans(text: str, taken: list[tuple[str, int, int]], tokenizer: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Long strings with few characters per token that touch no span of ``taken`` (by start) and have no known form."""
    found = []
    starts, ends = [a for _, a, _ in taken], list(itertools.accumulate((b for _, _, b in taken), max))
    for m in _LONG.finditer(text):
        string, before = m[0], bisect.bisect_left(starts, m.end())
        if _KNOWN.fullmatch(string) or (before and ends[before - 1] > m.start()):
            continue
        limit = MIXED_RATIO if any(c.isdigit() for c in string) else LETTERS_RATIO
        if len(string) <= limit * len(tokenizer.encode_ordinary(string)):
            found.append(("random", *m.span()))
    return found


@functools.lru_cache(maxsize=2)
def tokenizer_of(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content: a token in base 64 and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Counts, digest and list of the secrets in every whole text.

    ``vocabulary`` is the path of a tiktoken rank file that this process can open; by default
    ``VOCABULARY`` in the folder that the environment variable ``TOKENIZER_DIR`` names.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex`` (exact kinds), ``base_sha256`` (SHA-256 of the
    exact spans as listed) and ``spans`` (those and the random strings), each as ``kind:start:end`` in code
    points, by start.  A NULL text is empty and has none; repeated rows give repeated results; an empty table gives an
    empty result; other columns are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(ranks.value)
        for texts in batches:
            rows = []
            for text in texts:
                base = base_spans(text)
                counts = Counter(kind for kind, _, _ in base)
                every = sorted(base + random_spans(text, base, tokenizer), key=_order)
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((*(counts[kind] for kind in BASE_KINDS), digest, _listed(every)))
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    scanned = F.pandas_udf(scan, f"{counts}, base_sha256 string, spans string")
    return docs.select("doc_id", scanned(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
