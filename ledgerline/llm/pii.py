"""Personal data: fixed formats, plus spans that boosted trees pick from overlapping candidates.

Four kinds have exact definitions (e-mail address, IPv4 address, payment card, international
phone number) and are always reported.  For looser kinds, generous generators propose
overlapping spans; gradient-boosted trees score each from its format and the words around it;
a threshold per kind, calibrated on held-out examples, selects the spans to redact.

The trees are trained when the job starts, on examples that ``training_examples`` makes up
from templates: personal data beside look-alikes such as order numbers, dates and versions.
"""

from __future__ import annotations

import functools
import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.boosting import BoostedTrees, fit

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that the trees decide on.
SCORED_KINDS = ("secret", "account", "local_phone", "masked_email")
#: Share of selected spans that must be right on the held-out examples.
PRECISION = 0.98
EXAMPLES = 6000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits cannot match from its middle if it did not match from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}(?![A-Za-z0-9_/+-])"),
    "account": re.compile(r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{2,4}(?:[ ./-][0-9]{2,4}){1,3}(?![\w-])"),
    "masked_email": re.compile(
        r"\b[A-Za-z0-9._-]{1,64}(?: at | AT | ?[\[({] ?(?:at|AT|@) ?[\])}] ?)[A-Za-z0-9-]{1,63}"
        r"(?: dot | DOT | ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?|\.)[A-Za-z]{2,6}\b"
    ),
}
_HINTS = {
    "secret": re.compile(r"token|secret|passw|api.?key|access.?key|bearer|credential", re.I),
    "account": re.compile(r"iban|account|konto|compte|cuenta|ssn|social|insurance", re.I),
    "local_phone": re.compile(r"phone|tel|call|fax|mobil|ring|cell", re.I),
    "masked_email": re.compile(r"mail|contact|write|reach|kontakt|address", re.I),
}
_AGAINST = re.compile(r"order|invoice|version|commit|build|isbn|date|page|price|sha|checksum|http|www|file", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The part before the ``@`` is the longest run of its characters since the last match."""
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start() and m.start() >= end:
            yield start, m.end()
            end = m.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of the four exact kinds, by kind and then start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format of the span and evidence in the 40 characters before and 20 after it."""
    span, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 20]
    n = len(span)
    counts = Counter(span)
    digits = sum(c.isdigit() for c in span)
    upper = sum(c.isupper() for c in span)
    groups = re.findall(r"[0-9]+", span)
    return [
        float(SCORED_KINDS.index(kind)),
        float(n),
        digits / n,
        upper / n,
        -sum(k / n * math.log2(k / n) for k in counts.values()),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(len(re.findall(r"[A-Za-z][0-9]|[0-9][A-Za-z]", span))) / n,
        float(bool(re.fullmatch(r"[0-9a-fA-F]+", span))),
        float(sum(span.count(c) for c in "/.")),
        float(sum(span.count(c) for c in "[](){}@")),
        float(" " in span),
        float(bool(_HINTS[kind].search(before))),
        float(bool(_AGAINST.search(before))),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(after[:1] in "\"'"),
        float(bool(re.match(r"\s*(?:EUR|USD|%|kg|km)", after))),
    ]


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Every span a generator proposes; spans of different kinds may overlap."""
    found = []
    for kind, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            if kind != "secret" or any(c.isdigit() for c in m[0]):
                found.append((kind, *m.span()))
    return found


def training_examples(count: int = EXAMPLES, seed: int = 7) -> tuple[list[tuple[str, str, int, int]], list[int]]:
    """Made-up sentences ``(kind, text, start, end)`` with one candidate each, and whether it is personal."""
    rng = random.Random(seed)

    def digits(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    def chars(k: int, alphabet: str) -> str:
        return "".join(rng.choice(alphabet) for _ in range(k))

    def word() -> str:
        return "".join(rng.choice(["ba", "ten", "or", "li", "sha", "ment", "qui", "der"]) for _ in range(rng.randint(1, 4)))

    alphanumeric = "ABCDEFGHJKMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789"

    def made(kind: str, personal: bool) -> tuple[str, str, str]:
        """Text before, span, text after."""
        if kind == "secret":
            value = rng.choice([chars(rng.choice([32, 40, 64]), "0123456789abcdef"), chars(rng.randint(20, 48), alphanumeric)])
            if personal:
                name = rng.choice(["token", "api_key", "secret", "password", "access key", "API token", "bearer", "credential"])
                return name + rng.choice([" = \"", ": ", "=", " = ", "='"]), value, rng.choice(["\"", "", "'"])
            plain = rng.choice([value, "/".join(word() for _ in range(4)) + digits(2), "-".join(word() for _ in range(5)) + digits(1), digits(rng.randint(16, 24))])
            return rng.choice(["commit ", "sha256: ", "checksum ", "build ", "file ", "see ", "http://x/", "version "]), plain, " "
        if kind == "account":
            iban = rng.choice(["DE", "FR", "ES", "GB"]) + digits(2) + "".join(" " + digits(4) for _ in range(4)) + " " + digits(2)
            ssn = f"{digits(3)}-{digits(2)}-{digits(4)}"
            if personal:
                return rng.choice(["IBAN ", "account ", "SSN: ", "my social security number is ", "Konto ", "compte "]), rng.choice([iban, iban.replace(" ", ""), ssn]), " "
            return rng.choice(["order ", "invoice ", "part ", "version ", "page ", "ISBN "]), rng.choice([ssn, "AB12" + digits(12), iban]), " "
        if kind == "local_phone":
            phone = rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(3)} {digits(2)} {digits(2)}"])
            if personal:
                return rng.choice(["phone ", "call me at ", "tel. ", "Tel: ", "mobile ", "fax "]), phone, rng.choice([" ", "."])
            date = f"{rng.randint(1, 28):02}.{rng.randint(1, 12):02}.{rng.randint(1990, 2030)}"
            return rng.choice(["date ", "on ", "order ", "from ", "pages ", "price "]), rng.choice([date, date.replace(".", "/"), f"{digits(2)} {digits(3)} {digits(3)}", phone]), rng.choice([" ", " EUR", " km"])
        name, host = f"{word()}.{word()}", word()
        if personal:
            return rng.choice(["mail ", "contact: ", "write to ", "reach me: ", ""]), name + rng.choice([" at ", " [at] ", "(at)", " AT "]) + host + rng.choice([" dot ", " [dot] ", "(dot)", " DOT "]) + rng.choice(["com", "org", "net"]), " "
        return rng.choice(["we met ", "look ", "", "write "]), f"{word()} at {word()}.{word()[:5]}", " "

    examples, labels = [], []
    for i in range(count):
        kind, personal = SCORED_KINDS[i % len(SCORED_KINDS)], rng.random() < 0.5
        before, span, after = made(kind, personal)
        lead = " ".join(word() for _ in range(6)) + " "
        text = lead + before + span + after + " ".join(word() for _ in range(4))
        examples.append((kind, text, len(lead + before), len(lead + before + span)))
        labels.append(int(personal))
    return examples, labels


@functools.lru_cache(maxsize=1)
def trained_model() -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and per kind the lowest score that keeps ``PRECISION`` on held-out examples."""
    examples, labels = training_examples()
    x, y = np.array([_features(*e) for e in examples]), np.array(labels, float)
    split = len(y) * 3 // 4
    model = fit(x[:split], y[:split])
    scores, truth, kind = model.predict(x[split:]), y[split:], x[split:, 0]
    thresholds = {}
    for i, name in enumerate(SCORED_KINDS):
        order = np.argsort(-scores[kind == i], kind="stable")
        ranked, right = scores[kind == i][order], truth[kind == i][order]
        good = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= PRECISION)
        thresholds[name] = max(0.5, float(ranked[good[-1]])) if len(good) else 1.1
    return model, thresholds


def find_spans(texts: list[str], model: BoostedTrees, thresholds: dict[str, float]) -> list[tuple[list, list]]:
    """Per text its exact spans, and the selected further spans that touch none of them."""
    proposed, rows, exact = [], [], []
    for i, text in enumerate(texts):
        exact.append(base_spans(text))
        for c in candidates(text):
            proposed.append((i, c))
            rows.append(_features(c[0], text, c[1], c[2]))
    added: list[list] = [[] for _ in texts]
    if rows:
        ranked = sorted(zip(-model.predict(np.array(rows)), proposed, strict=True))
        taken = [[(a, b) for _, a, b in spans] for spans in exact]
        for score, (i, (kind, start, end)) in ranked:
            if -score >= thresholds[kind] and all(end <= a or b <= start for a, b in taken[i]):
                taken[i].append((start, end))
                added[i].append((kind, start, end))
    return list(zip(exact, [sorted(a, key=lambda s: (SCORED_KINDS.index(s[0]), s[1])) for a in added], strict=True))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts, digest and list of the personal data in every whole text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (exact kinds),
    ``base_sha256`` (SHA-256 of the exact spans as listed) and ``spans`` (those and the added
    ones), each span as ``kind:start:end`` in code points.  A NULL text is empty and has none;
    repeated rows give repeated results; other columns are ignored.
    """
    model, thresholds = trained_model()

    def scan(texts: pd.Series) -> pd.DataFrame:
        found = find_spans(texts.tolist(), model, thresholds)
        counts = [Counter(kind for kind, _, _ in base) for base, _ in found]
        return pd.DataFrame(
            {f"n_{kind}": [c[kind] for c in counts] for kind in BASE_KINDS}
            | {
                "base_sha256": [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found],
                "spans": [_listed(base + more) for base, more in found],
            }
        )

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    scanned = F.pandas_udf(scan, f"{counts}, base_sha256 string, spans string")
    return docs.select("doc_id", scanned(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, such as ``[EMAIL]``.

    Keeps all columns; ``n_chars``, if present, is counted anew.  A NULL text stays NULL.
    """
    model, thresholds = trained_model()

    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        known = [t or "" for t in texts]
        for original, text, (base, more) in zip(texts, known, find_spans(known, model, thresholds), strict=True):
            pieces, at = [], 0
            for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
                if end > at:
                    pieces += [text[at : max(at, start)], f"[{kind.upper()}]" if start >= at else ""]
                    at = end
            out.append(None if original is None else "".join([*pieces, text[at:]]))
        return pd.Series(out, dtype=object)

    result = docs.withColumn("text", F.pandas_udf(cleaned, "string")("text"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)
